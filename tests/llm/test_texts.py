"""Text operators against brute force on small made-up texts, odd rows included."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from curricula.llm import exact, licenses, lines, mixing, packing, quality, repeats, setsketch
from curricula.llm.components import connected_components
from curricula.llm.words import grams, split_words, within

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Columns whose names the operators use themselves.
CLASHING = ["host", "x", "score", "bands", "group", "side", "taken", "positions", "size", "task", "owner", "row", "level", "training_position"]


def made_up_texts() -> list[str | None]:
    """Invented texts: copies, near copies, shared passages, white space, junk and no text."""
    r = random.Random(5)
    vocabulary = ["".join(r.choice("abcdeéßfghin") for _ in range(r.randint(1, 12))) for _ in range(300)]

    def prose(n):
        return [r.choice(vocabulary) + r.choice(["", "", ",", ".\n", "!"]) for _ in range(n)]
    passage, base = prose(60), prose(200)
    out = [" ".join(prose(r.randint(1, 300))) for _ in range(40)]
    out += [" ".join(prose(30) + passage + prose(20)) for _ in range(4)]
    for k in range(8):
        near = list(base)
        for at in r.sample(range(200), k):
            near[at] = "changed%d" % at
        out.append(" ".join(near))
    out += [out[0], out[0].replace(" ", "  \t"), out[1].upper(), "a " * 500, "one", "One", "two words", "   ", "x" * 5000,
            " lead", "lead ", "", None, None, "### &&& a$ <b> | %", " ".join(prose(9000)),
            "end <|endoftext|> next", "in<|startoftext|>side <|ENDOFTEXT|> <|endoftext", "<|endoftext|>"]
    return out


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts(), 1))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 4}", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_words_and_runs(texts):
    column = pa.array(list(texts.values()))
    words = split_words(column)
    assert words.counts.tolist() == [len(words_of(t)) for t in texts.values()]
    codes = words.codes()
    plain = [w for t in texts.values() for w in words_of(t)]
    assert len(set(zip(plain, codes.tolist()))) == len(set(plain)) == len(set(codes.tolist()))
    for n in (1, 2, 5, 18, 35):
        runs = [tuple(plain[i:i + n]) for i in range(len(plain) - n + 1)]
        assert len(set(zip(runs, grams(codes, n).tolist()))) == len(set(runs))
        assert within(words.first, n).sum() == sum(max(0, c - n + 1) for c in words.counts)


def test_exact_groups(docs, texts):
    groups = {}
    for i, t in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = {i: (min(g), len(g), i == min(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    for limit in (exact.TRIE_BYTES, 500):
        assert {r[0]: tuple(r)[1:] for r in exact.exact_groups(docs, limit).collect()} == want
    assert sorted(r.doc_id for r in exact.drop_exact_copies(docs).collect()) == sorted(min(g) for g in groups.values())


def test_trie_splits_edges_and_gives_back_all_texts():
    trie = exact.Trie()
    given = [b"", b"romane", b"romanus", b"romulus", b"rom", b"romane", b"rubens"]
    for i, t in enumerate(given):
        trie.insert(t, 10 - i, 1)
    assert {t: (o, n) for t, o, n in trie.drain()} == {t: (min(10 - i for i, g in enumerate(given) if g == t), given.count(t)) for t in given}


def shingles(text):
    w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in words_of(text)]
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set()


@pytest.mark.parametrize("percent", [85, 80])
def test_near_duplicates(docs, texts, percent):
    sets = {i: shingles(t) for i, t in texts.items()}
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if j < i and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if v == high else v for k, v in root.items()}
    found = setsketch.near_duplicates(docs, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert len(set(root.values())) < len(root) - 5


def test_pipeline_drops_copies_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(104)]
    rows = [(1, " ".join(words)), (2, " ".join(["new" if i in (20, 60) else w for i, w in enumerate(words)]))]  # 90 of 110 shingles
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert [r.doc_id for r in corpus_pipeline.near_deduplicate(spark, docs, "").collect()] == [1]
    assert setsketch.drop_near_copies(docs).count() == 2


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    want = sorted(setsketch.near_duplicates(docs).collect())
    monkeypatch.setattr(setsketch, "BLOCK_SHINGLES", 400)
    assert sorted(setsketch.near_duplicates(docs).collect()) == want


@pytest.fixture()
def compared(monkeypatch):
    """The ``doc_id, visits`` rows of each pass that compares sets."""
    passes, compare = [], setsketch._compare

    def spy(sets, percent):
        passes.append(sets.select("doc_id", "visits").collect())
        return compare(sets, percent)
    monkeypatch.setattr(setsketch, "_compare", spy)
    return passes


def test_connected_documents_are_not_compared_again(spark, monkeypatch, compared):
    monkeypatch.setattr(setsketch, "BLOCK_SHINGLES", 300)
    words = [f"w{i}" for i in range(100)]
    copies = [(k, " ".join([*words, f"end{k}"])) for k in range(1, 31)]
    found = setsketch.near_duplicates(spark.createDataFrame(copies, "doc_id bigint, text string")).collect()
    assert {r.component_id for r in found} == {1}
    first, *rounds = compared
    assert len(first) == 30 and sum(map(len, rounds)) < 30
    assert all(r.visits is None for rows in compared for r in rows)


def test_documents_that_visit_other_blocks_find_their_links(spark, monkeypatch, compared):
    monkeypatch.setattr(setsketch, "BLOCK_SHINGLES", 150)
    words = [f"w{i}" for i in range(120)]
    # Made-up chains: every text shares over 85% with the next one of its chain only; the chains share half of their words.
    chains = [(100 * c + k, " ".join(words[:60] + [f"c{c}n{i}" for i in range(4 * k, 4 * k + 60)])) for c in range(3) for k in range(1, 13)]
    found = setsketch.near_duplicates(spark.createDataFrame(chains, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(i, i // 100 * 100 + 1) for i, _ in chains}
    assert any(r.visits for r in compared[-1])


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 120)}


@pytest.mark.parametrize("window", [35, 6])
def test_repeats(docs, texts, window):
    words = {i: words_of(t) for i, t in texts.items()}
    seen = Counter(tuple(w[k:k + window]) for w in words.values() for k in range(len(w) - window + 1))
    want = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - window + 1) if seen[tuple(w[k:k + window])] > 1 for j in range(window)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert {r[0]: tuple(r)[1:] for r in repeats.remove_repeats(docs, window).collect()} == want


def test_line_rules(docs, texts, monkeypatch):
    for r in lines.judge_lines(docs).collect():
        t = texts[r.doc_id] or ""
        w = words_of(t)
        runs = Counter(zip(w, w[1:], w[2:]))
        covered = {k + j for k in range(len(w) - 2) if runs[tuple(w[k:k + 3])] > 1 for j in range(3)}
        full = [x for x in t.split("\n") if words_of(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(full) - len(set(full)), len(covered))
        assert r.base_failed == (len(w) < 50 or 100 * len(covered) > 50 * len(w))


def test_frequent_lines_deplete_documents(spark, monkeypatch):
    monkeypatch.setattr(lines, "MIN_DOCUMENTS", 3)
    menu = " ".join(f"menu{i}" for i in range(60))
    own = [" ".join(f"own{k}x{i}" for i in range(n)) for k, n in enumerate((10, 10, 10, 100, 100, 100, 100, 100))]
    rows = [(k, (menu.upper() if k == 1 else menu) + "\n" + o if k < 4 else o, "en", "a", 0) for k, o in enumerate(own)]
    rows += [(20 + k, menu + "\n" + "same", "en", "b", 0) for k in range(5)]  # copies count as one document
    got = {r.doc_id: (r.n_frequent_words, r.kept) for r in lines.judge_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {k: (60, k == 3) if k < 4 else (0, True) for k in range(8)} | {20 + k: (0, True) for k in range(5)}


@pytest.mark.parametrize("sent", [lines.SENT_LINES, 0])
def test_kept_documents_and_texts_equal_a_plain_count(spark, monkeypatch, sent):
    monkeypatch.setattr(lines, "MIN_DOCUMENTS", 4)
    r = random.Random(8)
    known = [" ".join(f"l{k}w{i}" for i in range(r.randint(1, 40))) for k in range(12)]
    rows = [(k, "\n".join([r.choice([x, x.upper(), f" {x}  "]) for x in r.choices(known, range(12), k=r.randint(0, 5))] + ["", " "]
                          + [" ".join(f"own{k}w{i}" for i in range(r.randint(1, 90)))]), r.choice(["a", "b", None]), "x") for k in range(60)]
    rows += [(100, None, "a", "x"), (101, "", None, "x"), rows[0], rows[1]]

    def norm(line):
        return " ".join(words_of(line.lower()))
    holders = Counter((host, line) for host, text in {(h, t) for _, t, h, _ in rows if t} for line in {norm(x) for x in text.split("\n")} if line)
    want = []
    for i, text, host, _ in rows:
        parts = (text or "").split("\n")
        left = [x for x in parts if holders[host, norm(x)] < 4]
        n, gone = len(words_of(text)), len(words_of(text)) - len(words_of(" ".join(left)))
        want.append((i, "\n".join(left) if text else text, gone, n >= 50 and gone <= 0.5 * n))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, host string")
    got = [(x.doc_id, x.text, x.n_frequent_words, x.kept) for x in lines.remove_frequent_lines(docs, sent_lines=sent).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert {k for *_, k in want} == {True, False} and any(g and k for _, _, g, k in want)


def test_a_notice_is_frequent_in_a_large_host_too(spark):
    rows = [(k, f"own text {k}" + ("\nShared notice" if k < 20 else "\nRare notice" if k < 39 else ""), "a") for k in range(1000)]
    found = lines.judge_lines(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).where("n_frequent_words > 0")
    assert {(r.doc_id, r.n_frequent_words) for r in found.collect()} == {(k, 2) for k in range(20)}


def test_frequent_lines_are_taken_out_of_texts(spark):
    rows = [(k, f"Menu  one\n\nown text {k}\n menu ONE\nend {k}", None) for k in range(20)] + [(20, "other\n", None), (21, None, None), (22, "menu one", "b")]
    found = lines.remove_frequent_lines(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert {r.doc_id: (r.text, r.n_frequent_words) for r in found} == {
        k: (f"\nown text {k}\nend {k}", 4) for k in range(20)} | {20: ("other\n", 0), 21: (None, 0), 22: ("menu one", 0)}


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer
    path = packing.default_vocabulary()
    tokenizer = Tokenizer.from_file(path)
    rows = packing.packed_documents(docs, path).collect()
    want, total = {}, 0
    for i, t in texts.items():
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [1]
        total += len(ids)
        for k in range(0, len(ids), 4096):
            want[i, k // 4096] = (k, len(ids[k:k + 4096]), zlib.crc32(np.array(ids[k:k + 4096], "<u4").tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 4096
    assert len(sequences) <= total / 4096 + 2


def test_sequences_follow_the_training_order(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_TASK", 100)
    r = random.Random(2)
    rows = [(k, "word " * r.randint(1, 2500), k / 1000) for k in r.sample(range(1000), 1000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, training_position double").repartition(4)
    got = corpus_pipeline.pack_sequences(spark, docs, "").orderBy("sequence_id", "offset").collect()
    assert sorted(r.doc_id for r in got) == list(range(1000))
    assert max(abs(place - r.doc_id) for place, r in enumerate(got)) < 150


def test_training_sequences_hold_few_documents_and_bounded_attention(spark):
    rows = [(k, "word " * (3 if k < 290 else 3540 if k < 300 else 500), k / 310) for k in range(310)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, training_position double")
    sequences = {}
    for r in corpus_pipeline.pack_sequences(spark, docs, "").collect():
        sequences.setdefault(r.sequence_id, []).append(r.length)
    assert max(map(len, sequences.values())) == packing.SEQUENCE_DOCUMENTS
    assert all(sum(n * n for n in own) <= packing.SEQUENCE_ATTENTION for own in sequences.values())


def test_best_fit_keeps_every_capacity():
    r = np.random.default_rng(3)
    lengths = r.integers(1, 60, 500)
    bins = packing.best_fit(lengths, tokens=100, documents=4, attention=5000)
    for b in np.unique(bins):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 4 and (own ** 2).sum() <= 5000


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix(docs).collect()
    size = {i: len(words_of(t)) for i, t in texts.items()}
    source = {i: None if i % 7 == 0 else f"s{i % 4}" for i in texts}
    names = ["s0", "s1", "s2", "s3", None]
    held = {s: sum(n for i, n in size.items() if source[i] == s) for s in names}
    weight, left, target = dict(zip(names, (5, 2, 1, 5, 2))), 1.5 * sum(size.values()), {}
    while len(target) < len(names):
        rest = [s for s in names if s not in target]
        share = {s: left * weight[s] / sum(weight[x] for x in rest) for s in rest}
        over = [s for s in rest if share[s] > 2 * held[s]]
        target |= {s: 2 * held[s] for s in over} or share
        left -= sum(2 * held[s] for s in over)
    taken = Counter()
    for r in rows:
        s = source[r.doc_id]
        assert (r.size, r.source_size) == (size[r.doc_id], held[s]) and r.target == pytest.approx(target[s])
        assert r.taken == len(r.positions) * r.size <= 2 * r.size and all(0 <= p <= 1 for p in r.positions)
        taken[s] += r.taken
    for s in names:
        assert abs(taken[s] - target[s]) <= max(n for i, n in size.items() if source[i] == s)
    assert sorted(mixing.mix(docs.repartition(3)).collect()) == sorted(rows)
    assert mixing.mixed_documents(docs).count() == sum(len(r.positions) for r in rows)


def test_rows_without_an_id_and_repeated_rows_are_kept_once(spark):
    rows = [(1, "a b", "s"), (1, "a b", "s"), (None, "a  b", "s"), (None, "c d", "s"), (None, "c d", "s"), (3, "a b", "s"), (3, "e f", "s")]
    odd = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    assert Counter((r.doc_id, r.text) for r in exact.drop_exact_copies(odd).collect()) == {(1, "a b"): 1, (None, "c d"): 1, (3, "e f"): 1}
    copies = sum(len(r.positions) for r in mixing.mix(odd).collect())
    mixed = Counter((r.doc_id, r.text) for r in mixing.mixed_documents(odd).collect())
    assert sum(mixed.values()) == copies == 11 and mixed[None, "c d"] >= 2
    assert all(n <= 2 * rows.count((*row, "s")) for row, n in mixed.items())


def test_licenses(spark):
    body = " ".join(f"word{i}" for i in range(50))
    rows = [(1, f"{body} Released under the MIT License. {body}"), (2, f"{body}\nLICENSED under CC BY-NC 4.0."), (3, body), (4, None), (5, ""),
            (6, f"x {licenses.NOTICES['GPL-3.0'][1].replace('redistribute', 'share')} y")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(1, "MIT"), (2, "CC-BY-NC-4.0"), (6, "GPL-3.0")}
    assert {r.containment for r in found if r.doc_id < 3} == {1.0} and {r.first_word for r in found if r.doc_id < 3} == {50}


def test_license_scan_equals_a_search_of_all_windows(monkeypatch):
    r, notices = random.Random(4), [t for texts in licenses.NOTICES.values() for t in texts]
    texts = []
    for _ in range(150):
        words = " ".join(r.choices(notices, k=2)).split()
        texts.append(" ".join(x for x in [*(f"w{i}" for i in range(r.randint(0, 30))), *words, "end"] if r.random() > 0.02))
    scanner, column = licenses.Scanner(licenses.NOTICES), pa.array([*texts, None, ""], pa.string())
    found = scanner.scan(column)
    monkeypatch.setattr(scanner, "candidates", lambda values: [np.arange(-(-len(values) // licenses.STEP))] * len(scanner.sets))
    monkeypatch.setattr(scanner, "filled", lambda values, notice, windows, size: windows)
    assert sorted(found) == sorted(scanner.scan(column)) and len(found) > 150


def test_usual_wordings_of_notices(spark):
    said = {
        "All rights reserved": "all-rights-reserved", "Licensed under CC BY 4.0": "CC-BY-4.0", "Licensed under the MIT License.": "MIT",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0", "under a Creative Commons Attribution 4.0 International License": "CC-BY-4.0",
        "see https://creativecommons.org/licenses/by-sa/4.0/": "CC-BY-SA-4.0", "CC0 1.0 Universal": "CC0-1.0",
        "This work is licensed under the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "under the terms of the Mozilla Public License, v. 2.0": "MPL-2.0", "SPDX-License-Identifier: BSD-2-Clause": "BSD-2-Clause",
        licenses.NOTICES["GPL-3.0"][1].replace("version 3", "version 2"): "GPL-2.0",
        licenses.NOTICES["GPL-3.0"][1].replace("GNU", "GNU Lesser").replace("version 3", "version 2.1"): "LGPL-2.1",
        licenses.NOTICES["ISC"][0]: "ISC", "all the rights are reserved under the license": None,
    }
    rows = [(i, f"some words before {text} and after") for i, text in enumerate(said)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, name in enumerate(said.values()) if name]


def test_quality_on_held_out_documents(spark, data_dir):
    rows = quality.score_corpus(spark, f"{data_dir}/sf0.1").join(quality.read_labels(spark, f"{data_dir}/sf0.1"), "doc_id")
    held = rows.where("held_out").select("predicted", "quality").collect()
    assert len(held) > 500 and sum(r.predicted == r.quality for r in held) > 0.97 * len(held)


OPERATORS = {
    "exact": exact.exact_groups, "near": setsketch.near_duplicates, "repeats": repeats.remove_repeats, "lines": lines.judge_lines,
    "licenses": licenses.scan_licenses, "mix": mixing.mix, "packing": lambda d: packing.packed_documents(d, packing.default_vocabulary()),
    "quality": lambda d: quality.score_quality(d, d.sparkSession.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id bigint, quality int")),
    "keep exact": exact.drop_exact_copies, "keep near": setsketch.drop_near_copies, "keep mixed": mixing.mixed_documents,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_null_rows_repeated_rows_clashing_columns_and_empty_tables(spark, name):
    rows = [(1, "some words here"), (1, "some words here"), (None, "some words here"), (None, None), (2, None), (3, "")]
    odd = spark.createDataFrame([(i, t, None, None, None, *("c",) * len(CLASHING)) for i, t in rows],
                                SCHEMA + "".join(f", `{c}` string" for c in CLASHING))
    count = OPERATORS[name](odd).count()
    assert count == len(rows) if not name.startswith(("keep", "lic")) else count <= 2 * len(rows)
    assert OPERATORS[name](odd.limit(0)).count() == 0
