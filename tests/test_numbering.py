"""Row numbers within groups match a per-group window, whatever the partitioning."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from curricula.operators.numbering import number_rows


def _rows():
    rnd = random.Random(7)
    out = []
    for i in range(600):
        # One hot group holds most rows; NULL groups, NULL order values and exact copies occur.
        group = 4 if rnd.random() < 0.6 else rnd.choice([1, 2, 3, None])
        seq = rnd.choice([None, rnd.randrange(50)])
        out.append((group, seq, f"name{rnd.randrange(30)}"))
    out += out[:40]
    return out


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_number_rows_matches_window(spark, partitions):
    df = spark.createDataFrame(_rows(), "g int, seq int, name string")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        got = number_rows(df, ["g"], ["seq", "name"], "n", first=0)
        got_rows = sorted(tuple(r) for r in got.select("g", "seq", "name", "n").fillna(-1).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    w = Window.partitionBy("g").orderBy("seq", "name")
    want = df.withColumn("n", F.row_number().over(w) - 1)
    want_rows = sorted(tuple(r) for r in want.select("g", "seq", "name", "n").fillna(-1).collect())
    assert got_rows == want_rows
    assert len(got_rows) == len(_rows())


def test_number_rows_without_groups(spark):
    df = spark.createDataFrame([(i % 5, i) for i in range(100)], "a int, b int")
    got = number_rows(df, [], ["a", "b"], "n")
    assert sorted(r["n"] for r in got.collect()) == list(range(1, 101))
    firsts = got.where(F.col("n") <= 20).select("a").distinct().collect()
    assert [r["a"] for r in firsts] == [0]
