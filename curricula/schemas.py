"""Declared schemas of the stored tables and the intermediate element rows."""

from __future__ import annotations

from pyspark.sql import types as T

UNIVERSITY_INFO = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("university", T.StringType()),
])

PROGRAMS_INFO = T.StructType([
    T.StructField("program", T.StringType()),
    T.StructField("university_id", T.LongType()),
    T.StructField("grade", T.StringType()),
    T.StructField("seq", T.LongType()),
])

COURSES_INFO = T.StructType([
    T.StructField("course", T.StringType()),
    T.StructField("program", T.StringType()),
    T.StructField("university_id", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("short_des", T.StringType()),
    T.StructField("seq", T.LongType()),
])

PROGRAMS_COURSES = T.StructType([
    T.StructField("program", T.StringType()),
    T.StructField("course", T.StringType()),
    T.StructField("university_id", T.LongType()),
    T.StructField("seq", T.LongType()),
])

SITE_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("university_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("variant", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

SUMMARY_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("university_id", T.LongType()),
    T.StructField("program_ordinal", T.IntegerType()),
    T.StructField("course_ordinals", T.ArrayType(T.IntegerType())),
    T.StructField("requested_at", T.TimestampType()),
])

REGISTRATIONS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

TABLES: dict[str, T.StructType] = {
    "university_info": UNIVERSITY_INFO,
    "programs_info": PROGRAMS_INFO,
    "courses_info": COURSES_INFO,
    "programs_courses": PROGRAMS_COURSES,
    "site_pages": SITE_PAGES,
    "curriculum_pages": SITE_PAGES,
    "summary_requests": SUMMARY_REQUESTS,
    "registrations": REGISTRATIONS,
}

# The three catalogue tables that are stored partitioned by university.
CATALOG_TABLES = ("programs_info", "courses_info", "programs_courses")

NODE = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("text", T.StringType()),
])

# One row per HTML element that matched a named selector. ``start``/``stop`` are the
# pre-order numbers of the element and of its last descendant, so containment is a
# range test; ``scopes`` holds the starts of the enclosing elements that matched the
# selector's scope step. Every parsed page also gets one marker row (selector
# ``PAGE_MARK``, start -1) carrying its fetch identity.
PAGE_MARK = "__page__"
ELEMENTS = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("variant", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("selector", T.StringType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("stop", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
    T.StructField("abs_href", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("nodes", T.ArrayType(NODE)),
    T.StructField("scopes", T.ArrayType(T.IntegerType())),
])
# Element rows of several page layouts in one table.
LAYOUT_ELEMENTS = T.StructType([T.StructField("layout", T.StringType()), *ELEMENTS.fields])
