"""The three order-sensitive dedupe rules against plain sequential models."""

from hypothesis import given, settings
from hypothesis import strategies as st

from curricula.operators import dedupe as D

ROWS = [(0, "a", "u1"), (1, "b", "u1"), (2, "b", "u2")]


def frame(spark, rows):
    return spark.createDataFrame([("p", *r) for r in rows], "page string, pos int, name string, url string")


def kept(df):
    return sorted(r["pos"] for r in df.collect())


def either_model(rows):
    names, urls, out = set(), set(), []
    for pos, n, u in rows:
        if n not in names and u not in urls:
            names.add(n)
            urls.add(u)
            out.append(pos)
    return out


def both_model(rows):
    names, urls, out = set(), set(), []
    for pos, n, u in rows:
        if not (n in names and u in urls):
            out.append(pos)
        names.add(n)
        urls.add(u)
    return out


def test_three_rules_disagree(spark):
    df = frame(spark, ROWS)
    assert kept(D.dedupe_first(df, ["page"], ["name"], ["pos"])) == [0, 1]
    assert kept(D.dedupe_either_key(df, ["page"], "pos", "name", "url")) == [0, 2]
    assert kept(D.dedupe_both_seen(df, ["page"], ["pos"], "name", "url")) == [0, 1, 2]


pairs = st.lists(st.tuples(st.sampled_from("abc"), st.sampled_from(["u1", "u2", "u3"])), min_size=0, max_size=9)


@settings(max_examples=15, deadline=None)
@given(pairs)
def test_either_key_matches_greedy_model(spark, items):
    rows = [(i, n, u) for i, (n, u) in enumerate(items)]
    if not rows:
        return
    assert kept(D.dedupe_either_key(frame(spark, rows), ["page"], "pos", "name", "url")) == either_model(rows)


@settings(max_examples=15, deadline=None)
@given(pairs)
def test_both_seen_matches_model(spark, items):
    rows = [(i, n, u) for i, (n, u) in enumerate(items)]
    if not rows:
        return
    assert kept(D.dedupe_both_seen(frame(spark, rows), ["page"], ["pos"], "name", "url")) == both_model(rows)
