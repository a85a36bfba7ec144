"""Token alignment against the tokenizers' own libraries and a comparison of all token pairs, on made-up texts."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from curricula.llm import alignment

TEXTS = [
    "Naïve café — 3.14 tokens don't align!\n\n  twice", "the end <|endoftext|> next </s> <s>", None, "", " ", "\t\n", "日本語 and 🎉🎉 emoji",
    "x" * 900, " " * 50 + "y", "Überraschung für die Straßenbahn", "the end of the end of the end", "the end of the end of the end",
    "ｆｕｌｌ ｗｉｄｔｈ ﬁ", "under▁score", " nbsp　wide", "null\x00byte \x7f",
]


def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, alignment.BYTE_VOCABULARY), os.path.join(folder, alignment.PIECE_VOCABULARY)


def plain_alignment(texts):
    """``(a ids, b ids, links, groups)`` of each text by comparing all pairs of tokens."""
    a = Tokenizer.from_file(paths()[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=paths()[1])
    letters = alignment._byte_letters()
    for text in texts:
        whole = (" " + (text or "")).encode()
        left = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        right = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                 for i in b.encode(text or "")]
        if not text or b"".join(x for _, x in left) != whole or b"".join(x for _, x in right) != whole:
            yield [], [], [], ""
            continue
        spans = []
        for side in (left, right):
            at, found = 0, []
            for i, token in side:
                found.append((i, at, at + len(token)))
                at += len(token)
            spans.append(found)
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups, low = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, s, e in side if low <= s and e <= cut) for side in spans))
            low = cut
        yield [i for i, *_ in spans[0]], [i for i, *_ in spans[1]], links, ";".join(groups)


@pytest.mark.parametrize("chunk", [alignment.CHUNK_BYTES, 40])
def test_link_support_equals_a_comparison_of_all_tokens(spark, monkeypatch, chunk):
    monkeypatch.setattr(alignment, "CHUNK_BYTES", chunk)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, pair string").coalesce(2)
    want = list(plain_alignment(TEXTS))
    counts = Counter(link for _, _, links, _ in want for link in links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    got = {r["doc_id"]: tuple(r)[1:] for r in alignment.link_support(docs, *paths()).collect()}
    for i, (a, b, links, groups) in enumerate(want):
        assert got[i] == (len(a), len(b), groups.count(";") + 1 if groups else 0, len(links), sum(counts[k] == most[k[1]] for k in links),
                          sum(counts[k] for k in links), hashlib.sha256(groups.encode()).hexdigest() if groups else ""), TEXTS[i]
    assert {r["doc_id"]: r["groups"] for r in alignment.align_tokens(docs, *paths()).collect()} == {i: w[3] for i, w in enumerate(want)}
    assert sum(not w[0] for w in want) > 2 and sum(w[3].count(";") > 2 for w in want) > 5


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert alignment.link_support(none, *paths()).count() == 0
