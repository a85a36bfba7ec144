"""Snapshot merges and partition replacement on small tables."""

import pytest
from pyspark.sql import functions as F

from curricula.operators import store
from curricula.plans import store as jobs

COURSES = "course string, program string, university_id bigint, description string, short_des string, seq bigint"
BRIDGE = "program string, course string, university_id bigint, seq bigint"


def test_merge_snapshots_nulls_and_multiplicity(spark):
    new = spark.createDataFrame([("a", None), ("a", None), ("b", "x")], "k string, v string")
    old = spark.createDataFrame([("a", None, "s1"), ("a", None, "s2"), ("c", "y", "s3")],
                                "k string, v string, short_des string")
    rows = sorted((tuple(r) for r in store.merge_snapshots(new, old).collect()), key=str)
    assert [r[3] for r in rows].count("both") == 4
    assert ("b", "x", None, "left_only") in rows and ("c", "y", "s3", "right_only") in rows


def test_merge_courses(spark):
    old = spark.createDataFrame([("c1", "p", 1, "same", "sum1", 5), ("c2", "p", 1, "old", "sum2", 7),
                                 ("c3", "p", 1, "gone", "sum3", 9), ("c9", "p", 2, "t", None, 3)], COURSES)
    new = spark.createDataFrame([("c1", "p", 1, "same", 1), ("c2", "p", 1, "changed", 2), ("n2", "p", 1, "x", 4),
                                 ("n1", "p", 1, "y", 3), ("n3", "q", 3, "z", 1)],
                                "course string, program string, university_id bigint, description string, pos int")
    got = {r["course"]: (r["description"], r["short_des"], r["seq"]) for r in store.merge_courses(new, old).collect()}
    assert got["c1"] == ("same", "sum1", 5)
    assert got["c2"] == ("changed", None, 7)
    assert got["c3"] == ("gone", "sum3", 9)
    assert got["n1"] == ("y", None, 10) and got["n2"] == ("x", None, 11)
    assert got["n3"] == ("z", None, 1)


def test_merge_bridge_max_counts(spark):
    old = spark.createDataFrame([("p", "thesis", 4, i) for i in range(5)] + [("p", "a", 4, 9)], BRIDGE)
    new = spark.createDataFrame([("p", "thesis", 4, 1), ("p", "thesis", 4, 2), ("p", "b", 4, 3)],
                                "program string, course string, university_id bigint, pos int")
    counts = {r["course"]: r["n_rows"] for r in store.merge_bridge(new, old).collect()}
    assert counts == {"thesis": 5, "a": 1, "b": 1}
    rows = store.expand_bridge(store.merge_bridge(new, old), old, new).collect()
    assert len(rows) == 7 and len({r["seq"] for r in rows}) == 7


def test_replace_university(spark):
    catalog = f"{store.shared_dir(spark)}/test-catalog-replace"
    df = spark.createDataFrame([("p", "a", 1, 1), ("p", "b", 4, 2), ("p", "b", 4, 3), ("q", "c", 5, 1)], BRIDGE)
    store.write_table(df, catalog, "programs_courses")
    out = jobs.replace_university(catalog, "programs_courses", 4,
                                  spark.createDataFrame([("z", "y", 4, 8)], BRIDGE))
    assert sorted(tuple(r) for r in out.collect()) == [("p", "a", 1, 1), ("q", "c", 5, 1), ("z", "y", 4, 8)]
    out = jobs.replace_university(catalog, "programs_courses", 4, spark.createDataFrame([], BRIDGE))
    assert sorted(r["university_id"] for r in out.collect()) == [1, 5]


def test_validation_rejects_duplicate_keys(spark):
    catalog = f"{store.shared_dir(spark)}/test-catalog-validate"
    df = spark.createDataFrame([("c", "p", 1, "d", None, 1)], COURSES)
    store.write_table(df, catalog, "courses_info")
    bad = spark.createDataFrame([("c", "p", 1, "d", None, 1), ("c", "p", 1, "e", None, 2)], COURSES)
    with pytest.raises(ValueError):
        store.replace_university(catalog, "courses_info", 1, bad)
    assert store.read_catalog(spark, catalog, "courses_info").count() == 1


def test_apply_summaries_last_wins(spark):
    catalog = f"{store.shared_dir(spark)}/test-catalog-apply"
    store.write_table(spark.createDataFrame([("c", "p1", 1, "d", "old", 1), ("c", "p2", 1, "d", None, 2),
                                             ("x", "p1", 2, "d", "keep", 1)], COURSES), catalog, "courses_info")
    summaries = spark.createDataFrame([(1, "c", "s-early", 1), (1, "c", "s-late", 2)],
                                      "university_id bigint, course string, summary string, seq bigint")
    out = {(r["course"], r["program"]): r["short_des"] for r in jobs.apply_summaries(catalog, summaries).collect()}
    assert out == {("c", "p1"): "s-late", ("c", "p2"): "s-late", ("x", "p1"): "keep"}


def test_summarize_university_touches_one_partition(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    catalog = store.new_catalog(spark, root, ["courses_info"])
    before = store.read_catalog(spark, catalog, "courses_info").where(F.col("university_id") != 4).collect()
    rows = jobs.summarize_university(spark, root, 4, catalog=catalog).collect()
    after = store.read_catalog(spark, catalog, "courses_info").where(F.col("university_id") != 4).collect()
    assert sorted(map(tuple, before), key=str) == sorted(map(tuple, after), key=str)
    by_course = {}
    for r in rows:
        by_course.setdefault(r["course"], set()).add(r["short_des"])
    assert all(len(v) == 1 for v in by_course.values())
