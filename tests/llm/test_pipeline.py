"""The quality discriminant against its formula, and the whole pipeline on made-up documents."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from curricula.llm import packing, quality

# Made-up rows: even ids are prose, odd ones junk.
RNG = random.Random(11)
VOCABULARY = ["".join(RNG.choice("abcdefghiklmnoprstu") for _ in range(RNG.randint(2, 9))) for _ in range(400)]


def prose(n):
    return " ".join(RNG.choice(VOCABULARY) + RNG.choice(["", "", "", ",", ".\n"]) for _ in range(n))


def junk(n):
    return " ".join(RNG.choice(["$$", "CLICK", "99", "###", "a", "BUY|NOW", "%"]) for _ in range(n))


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    held, some = max(sum(len(w.encode()) for w in words), 1), max(len(words), 1)

    def share(characters):
        return math.sqrt(sum(text.count(c) for c in characters) / held)
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + j for k in range(len(words) - 2) if runs[tuple(words[k:k + 3])] > 1 for j in range(3)}
    return [math.log1p(len(words)), math.log(held / some), share("!\"'()+,-./:;=?@[\\]^_`{}~"), share("#*$%&|<>"), share("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
            share("0123456789"), math.log1p(len(words)) - math.log1p(len(set(words))), math.sqrt(len(repeated) / some),
            math.log1p(len(words) / (1 + text.count("\n"))), math.sqrt(sum(len(w) == 1 for w in words) / some)]


def test_scores_equal_the_discriminant_formula(spark):
    rows = [(i, (junk if i % 2 else prose)(RNG.randint(1, 120)), "x") for i in range(120)] + [(200, None, "x"), (201, "", "x"), (None, "a b", "x")]
    labels = [(i, 1 - i % 2) for i in range(120)] + [(200, 0), (3, None), (5, 7)]
    got = {r.doc_id: r for r in quality.score_quality(spark.createDataFrame(rows, "doc_id bigint, text string, score string"),
                                                      spark.createDataFrame(labels, "doc_id bigint, quality int")).collect()}
    x = {i: np.array(plain_statistics(t or "")) for i, t, _ in rows}
    own = [np.array([x[i] for i, label in labels if label == c and not got[i].held_out]) for c in (0, 1)]
    n, total = [len(o) for o in own], sum(map(len, own))
    pooled = sum(np.cov(o.T, bias=True) * len(o) for o in own) / total
    pooled = 0.9 * pooled + 0.1 * np.diag(np.diag(pooled))
    for i, value in x.items():
        logs = []
        for c in (0, 1):
            cov = 0.9 * np.cov(own[c].T, bias=True) + 0.1 * pooled + 1e-3 * np.eye(len(value))
            gap = value - own[c].mean(axis=0)
            logs.append(math.log((n[c] + 1) / (total + 2)) - 0.5 * np.linalg.slogdet(cov)[1] - 0.5 * gap @ np.linalg.solve(cov, gap))
        want = 1 / (1 + math.exp(min(max(logs[0] - logs[1], -500), 500)))
        assert got[i].score == pytest.approx(want, rel=1e-5, abs=1e-9) and got[i].predicted == (want >= 0.3)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Prose, junk, exact copies in other white space, near copies, and odd rows; most of them labelled."""
    root = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: (junk if i % 2 else prose)(RNG.randint(80, 300)) for i in range(200)}
    texts |= {300 + i: texts[0].replace(" ", "  ") for i in range(5)}
    texts |= {400 + i: texts[2] + f" further{i} words{i}" for i in range(5)}
    rows = [(i, t, "en", f"s{i % 6 // 2}", len(t)) for i, t in texts.items()] + [(500, None, "en", None, 0), (None, texts[4], "en", "s0", 0)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(0, 180)], "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_good_documents_stay_whole(spark, corpus):
    docs = quality.read_documents(spark, corpus)
    kept = {r.doc_id: r for r in quality.keep_good(docs, quality.read_labels(spark, corpus)).collect()}
    given = {r.doc_id: r for r in docs.collect()}
    assert {i for i in kept if i is not None and i < 200} == set(range(0, 200, 2))
    assert all(kept[i] == given[i] for i in kept) and None in kept


def test_pipeline_from_end_to_end(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    taken = Counter((r.doc_id, r.piece) for r in pieces)
    ids = {i for i, _ in taken}
    # Junk is rejected, of copies one stays, and each document is taken twice at most.
    assert ids <= {i for i in range(0, 200, 2)} | {None} and len(ids) > 60 and not ids & {*range(300, 305), *range(401, 405)}
    assert max(taken.values()) <= 2
    sequences = {}
    for r in pieces:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= packing.SEQUENCE_TOKENS
