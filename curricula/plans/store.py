"""Jobs that change the stored catalogue: registrations, merges and summaries.

The catalogue lives in the shared folder named by ``spark.checkpoint.dir``. A job
given only the folder of flat stored tables builds a fresh catalogue from them
first (``store.new_catalog``); a job given a catalogue works on it in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curricula.operators import registry, store
from curricula.operators import summarize as sm
from curricula.sources.tables import read_table


def register_universities(spark: SparkSession, root: str, catalog: str | None = None) -> DataFrame:
    """Apply the stored registrations in order and return the resulting registry.

    Accepted pairs are appended to the catalogue's ``university_info``; existing rows
    are never rewritten.
    """
    catalog = catalog or store.new_catalog(spark, root, ["university_info"])
    existing = store.read_catalog(spark, catalog, "university_info")
    accepted = registry.accept_pairs(existing, registry.submitted_pairs(read_table(spark, root, "registrations")))
    result = (existing.select("id", "university", F.lit(None).cast("bigint").alias("batch_id"))
              .unionByName(accepted)).checkpoint()
    store.validate(result.select("id", "university"), "university_info")
    store.append_rows(catalog, "university_info", accepted.select("id", "university"))
    return result


def summarize_university(spark: SparkSession, root: str, university_id: int = 4,
                         backend: sm.Summarizer | None = None, catalog: str | None = None) -> DataFrame:
    """Summarize every stored course row of one university and store the summaries.

    Each row's own description is summarized (each distinct text once); every row of
    a course then gets the summary of its highest-``seq`` row, replacing any earlier
    one. Only that university's partition is rewritten. Returns its rows afterwards.
    """
    catalog = catalog or store.new_catalog(spark, root, ["courses_info"])
    courses = store.read_catalog(spark, catalog, "courses_info").where(F.col("university_id") == university_id)
    rows = sm.summarize_rows(courses, backend or sm.ExtractiveSummarizer())
    latest = sm.latest_summaries(rows)
    updated = (courses.drop("short_des").join(latest, ["university_id", "course"], "left")
               .select("course", "program", "university_id", "description", "short_des", "seq"))
    store.replace_university(catalog, "courses_info", university_id, updated)
    return store.read_catalog(spark, catalog, "courses_info").where(F.col("university_id") == university_id)


def apply_summaries(catalog: str, summaries: DataFrame) -> DataFrame:
    """Set each summarized course's ``short_des`` on all its stored rows; the
    highest-``seq`` summary wins. Rewrites the partitions of the universities touched
    and returns the whole table afterwards."""
    spark = summaries.sparkSession
    courses = store.read_catalog(spark, catalog, "courses_info")
    touched = summaries.select("university_id").distinct()
    updated = sm.apply_summaries(courses.join(touched, "university_id", "left_semi"), summaries)
    store.replace_partitions(catalog, {"courses_info": updated})
    return store.read_catalog(spark, catalog, "courses_info")


def store_course_snapshot(catalog: str, new: DataFrame) -> DataFrame:
    """Merge a new course snapshot into the catalogue: one row per key, new text, old
    position, summary cleared when the text changed. The merged rows are validated
    (unique keys, filled columns) before the partitions are replaced."""
    spark = new.sparkSession
    old = store.read_catalog(spark, catalog, "courses_info")
    store.replace_partitions(catalog, {"courses_info": store.merge_courses(new, old)})
    return store.read_catalog(spark, catalog, "courses_info")


def replace_university(catalog: str, table: str, university_id: int, df: DataFrame) -> DataFrame:
    """Replace one university's rows of a catalogue table and return the table."""
    store.replace_university(catalog, table, university_id, df)
    return store.read_catalog(df.sparkSession, catalog, table)
