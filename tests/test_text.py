"""Name, label, period and mask rules as column expressions."""

import pytest
from pyspark.sql import functions as F

from curricula.functions import text as T


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize("raw,want", [
    ("Co-Design & Globalization*, 15 ECTS", "co-design and globalisation"),
    ("Second Year Project: Software 7.5", "software .5"),
    ("  Visualizing\u00a0Data  ", "visualisingdata"),
])
def test_canonical_course_name(spark, raw, want):
    assert one(spark, T.canonical_course_name, raw) == want


def test_strip_annotations(spark):
    assert one(spark, T.au_program_name, "Finance, MSc (Herning)") == "finance"


@pytest.mark.parametrize("raw,want", [
    ("master of science in economics", "msc economics"),
    ("bachelor of science in physics", "bsc science physics"),
    ("english studies", "ma english studies"),
])
def test_canonical_degree_name(spark, raw, want):
    assert one(spark, T.canonical_degree_name, raw) == want


@pytest.mark.parametrize("name,grade", [("bsc x", "bsc"), ("ma x", "ma"), ("msc x", "msc"), ("xy", "msc")])
def test_grade_from_name(spark, name, grade):
    assert one(spark, T.grade_from_name, name) == grade


def test_card_program(spark):
    assert one(spark, T.card_program, "ProgrammeMSc in Games & Play  ") == "msc games and play"


@pytest.mark.parametrize("label,key", [("Autumn 2021", 202101), ("spring 2021", 202102), ("Summer 2021", None),
                                       ("Autumn 21", None), (None, None)])
def test_period_key(spark, label, key):
    assert one(spark, T.period_key, label) == key


def test_normalize_label(spark):
    assert one(spark, lambda c: T.normalize_label(c, "delete", True), "\n Applied\nChemistry\t") == "appliedchemistry"


def test_mask_digits_keeps_other_digits(spark):
    assert one(spark, T.mask_digits, "7.5 ECTS in 2021 ٣") == "X.X ECTS in XXXX ٣"


def test_py_strip_matches_python(spark):
    samples = ["  x  ", "\x1c\x1dx\x1e\x1f", "​x​", "﻿x", " \t\nx y\r\n", ""]
    rows = spark.createDataFrame([(s,) for s in samples], "v string").select(T.py_strip(F.col("v")).alias("o"))
    assert [r["o"] for r in rows.collect()] == [s.strip() for s in samples]


def test_grade_from_url_order_and_null(spark):
    urls = ["https://x/109/108/a", "https://x/108/a", "https://x/112/a", "https://x/a"]
    out = (spark.createDataFrame([(u,) for u in urls], "v string")
           .select(T.grade_from_url(F.col("v")).alias("o")).collect())
    assert [r["o"] for r in out] == ["beng", "bsc", "msc", None]


def test_program_from_url(spark):
    href = "https://www.cbs.example/en/study/graduate/master-in-data-science"
    assert one(spark, T.program_from_url, href) == "msc data science"


def test_period_sequence_guards_empty_range(spark):
    df = spark.createDataFrame([(2022, 1, False), (2022, 2, False), (2020, 1, True)], "y int, h int, a boolean")
    out = [r["o"] for r in df.select(T.period_sequence(F.col("y"), F.col("h"), F.col("a")).alias("o")).collect()]
    assert out == [[20221, 20212, 20211], [20222, 20221], [20201, 20192, 20191]]
