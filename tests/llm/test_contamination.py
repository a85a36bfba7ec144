"""Benchmark passages against a plain search on small made-up texts."""

import random
import re

import pytest

from curricula.llm.contamination import find_benchmark_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_search(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, body in items:
        own = words_of(body)
        size = min(10, len(own))
        for k in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[k:k + size]:
                    hit |= set(range(at, at + size))
                    found |= {str(item)} - {"None"}
    return len(words), hit, sorted(found)


def rows_of(rng):
    """Texts over few words, so that parts of patterns are frequent."""
    vocabulary = ["a", "b", "c", "über", "x" * 300, "Zeit", "7"]

    def some(n):
        return rng.choice([" ", ", ", "-"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(k, some(rng.choice([1, 5, 9, 10, 14, 30]) if k else 2)) for k in range(8)] + [(3, None), (None, some(12)), (9, " ?! "), (1, "one two"), (1, "one two")]
    docs = []
    for k in range(120):
        parts = [some(rng.randint(0, 12))]
        for _ in range(rng.randint(0, 3)):
            source = words_of(rng.choice(items)[1])
            cut = rng.randint(0, max(len(source) - 10, 0))
            parts += [" ".join(source[cut:cut + rng.randint(8, 20)]).upper().replace("ÜBER", "über"), some(rng.randint(0, 9))]
        docs.append((k, ". ".join(parts)))
    return docs + [(500, None), (501, ""), (502, "One. TWO"), (502, "One. TWO"), (None, "one two")], items


@pytest.mark.parametrize("table_bytes", [1 << 20, 400])
def test_passages_equal_a_plain_search(spark, table_bytes):
    docs, items = rows_of(random.Random(3))
    rows = spark.createDataFrame([(*d, "x", "y") for d in docs], "doc_id bigint, text string, items string, row string")
    found = find_benchmark_passages(rows, spark.createDataFrame(items, "item_id bigint, text string"), table_bytes).collect()

    def key(row):
        return str(row)
    got = [(r["doc_id"], r["n_words"], sorted(w for p in r["passages"] for w in range(p["first_word"], p["last_word"] + 1)), r["items"]) for r in found]
    want = []
    for doc, text in docs:
        n, hit, names = plain_search(text, items)
        want.append((doc, n, sorted(hit), names))
    assert sorted(got, key=key) == sorted(want, key=key)
    assert any(r["passages"] for r in found) and not all(r["passages"] for r in found)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert find_benchmark_passages(none, items).count() == 0
    docs = spark.createDataFrame([(1, "some words")], "doc_id bigint, text string")
    assert [tuple(r) for r in find_benchmark_passages(docs, items).collect()] == [(1, 2, [], [])]
