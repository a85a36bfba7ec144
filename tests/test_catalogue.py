"""Catalogue queries against DuckDB statements of the same results."""

import os
import sys
import types
import uuid

import pytest

from curricula.operators import browse
from curricula.plans import catalogue

from conftest import duck, same_rows

CASES = {
    "list_universities": browse.LIST_UNIVERSITIES_SQL,
    "list_programs": browse.LIST_PROGRAMS_SQL,
    "list_courses": browse.LIST_COURSES_SQL,
    "validate_requests": browse.VALIDATE_REQUESTS_SQL,
    "select_courses": browse.SELECT_COURSES_SQL,
    "concat_descriptions": browse.CONCAT_DESCRIPTIONS_SQL,
    "count_courses": browse.COUNT_COURSES_SQL,
    "catalogue_quality_report": browse.CATALOGUE_QUALITY_SQL,
    "scan_university": browse.SCAN_UNIVERSITY_SQL,
    "first_description": browse.FIRST_DESCRIPTION_SQL,
    "mask_digits": browse.MASK_DIGITS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_against_duckdb(spark, data_dir, name):
    root = f"{data_dir}/sf0.01"
    got, want = same_rows(getattr(catalogue, name)(spark, root), duck(root), CASES[name])
    assert got == want


def test_list_universities_by_id(spark, data_dir):
    rows = catalogue.list_universities(spark, f"{data_dir}/sf0.001", [1, 3, 999]).collect()
    assert sorted(r["id"] for r in rows) == [1, 3]


def test_summarize_selection_one_row_per_course(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    sel = catalogue.select_courses(spark, root)
    out = catalogue.summarize_selection(spark, root)
    want = {(r["request_id"], r["course"]) for r in sel.collect()}
    got = [(r["request_id"], r["course"]) for r in out.collect()]
    assert len(got) == len(set(got)) and set(got) == want
    firsts = {}
    for r in sel.collect():
        key = (r["request_id"], r["course"])
        firsts[key] = min(firsts.get(key, r["pos"]), r["pos"])
    assert all(r["pos"] == firsts[(r["request_id"], r["course"])] for r in out.collect())


def test_write_report_lines(spark, data_dir, scratch):
    lines = catalogue.write_report(spark, f"{data_dir}/sf0.001", f"{scratch}/reports")
    rows = lines.collect()
    assert all(r["line"] == "" for r in rows if r["line_no"] % 5 == 4)
    assert all(r["line"].startswith("University: ") for r in rows if r["line_no"] % 5 == 0)
    written = spark.read.text(f"{scratch}/reports").count()
    assert written == len(rows)
