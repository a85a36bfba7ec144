"""Jobs over the stored catalogue: browse, select, count, summarize and report.

Each job takes a session and the folder holding the stored tables and returns a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curricula.operators import browse, report
from curricula.operators import summarize as sm
from curricula.operators.dependencies import dependency_levels
from curricula.operators.mentions import named_courses
from curricula.operators.retrieval import best_texts
from curricula.session import shared_dir
from curricula.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def list_universities(spark: SparkSession, root: str, ids: Iterable[int] | None = None) -> DataFrame:
    """Registered universities, all or those with the given ids."""
    return browse.list_universities(_t(spark, root, "university_info"), ids)


def list_programs(spark: SparkSession, root: str) -> DataFrame:
    """Each registered university's programs numbered in visit order."""
    return browse.list_programs(_t(spark, root, "programs_info"), _t(spark, root, "university_info"))


def list_courses(spark: SparkSession, root: str) -> DataFrame:
    """The courses of every listed program numbered in bridge order."""
    return browse.list_courses(_t(spark, root, "programs_courses"), list_programs(spark, root))


def requested_bridge(spark: SparkSession, root: str, programs: DataFrame) -> DataFrame:
    """Bridge rows of the programs some request names (by ordinal, also from the end).

    The requested programs are a small set, so the semi-join is planned as a
    broadcast and later numbering and counting see only these programs' rows.
    """
    req = _t(spark, root, "summary_requests").select("university_id", "program_ordinal")
    n = programs.groupBy("university_id").agg(F.count(F.lit(1)).alias("n"))
    p = F.col("program_ordinal")
    idx = req.join(n, "university_id").select(
        "university_id", F.when(p < 0, p + F.col("n")).otherwise(p).cast("int").alias("ordinal"))
    wanted = (idx.join(programs.select("university_id", "ordinal", "program"), ["university_id", "ordinal"])
              .select("university_id", "program").distinct())
    return _t(spark, root, "programs_courses").join(wanted, ["university_id", "program"], "left_semi")


def resolved_requests(spark: SparkSession, root: str, programs: DataFrame | None = None,
                      bridge: DataFrame | None = None) -> DataFrame:
    programs = programs if programs is not None else list_programs(spark, root)
    bridge = bridge if bridge is not None else requested_bridge(spark, root, programs)
    counts = browse.course_counts(bridge, programs)
    return browse.resolve_requests(_t(spark, root, "summary_requests"), _t(spark, root, "university_info"),
                                   programs, counts)


def validate_requests(spark: SparkSession, root: str) -> DataFrame:
    """Why each summary request cannot be answered (``error`` NULL when it can)."""
    return browse.validate_requests(resolved_requests(spark, root))


def concat_descriptions(spark: SparkSession, root: str) -> DataFrame:
    """Every course's stored descriptions within its university joined into one text."""
    return browse.concat_descriptions(_t(spark, root, "courses_info"))


def requested_courses(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The requested courses of every valid request, and the joined descriptions to look them up in.

    Only the requested programs' bridge rows are numbered, and only their courses'
    descriptions are joined.
    """
    programs = list_programs(spark, root)
    bridge = requested_bridge(spark, root, programs)
    numbered = browse.list_courses(bridge, programs)
    courses = _t(spark, root, "courses_info").join(
        bridge.select("university_id", "course").distinct(), ["university_id", "course"], "left_semi")
    return (browse.pick_courses(resolved_requests(spark, root, programs, bridge), numbered),
            browse.concat_descriptions(courses))


def select_courses(spark: SparkSession, root: str) -> DataFrame:
    """The requested courses of every valid request, in request order, with their texts."""
    return browse.select_courses(*requested_courses(spark, root))


def search_courses(spark: SparkSession, root: str, queries: DataFrame | None = None) -> DataFrame:
    """``query, rank, university_id, course, score``: the ten courses that best match each text query.

    A course's text is its name and its joined descriptions. ``queries`` has a column ``query``;
    by default the names of all stored programs are searched for.
    """
    if queries is None:
        queries = _t(spark, root, "programs_info").select(F.col("program").alias("query")).distinct()
    texts = concat_descriptions(spark, root).select(F.struct("university_id", "course").alias("doc"), F.concat_ws(" ", "course", "description").alias("text"))
    return best_texts(queries, texts).select("query", "rank", "doc.university_id", "doc.course", "score")


def study_order(spark: SparkSession, root: str) -> DataFrame:
    """``university_id, course, builds_on, level, circle``: in which order each university's courses can be taken.

    A course builds on the other courses that its description names. ``level`` is 0 for those that
    build on none, else one more than the highest level they build on. Courses that build on
    each other form a ``circle``, told by its least name, and share their level.
    """
    shared_dir(spark)
    key = ["university_id", "course"]
    texts = concat_descriptions(spark, root).select(*key, "description").checkpoint()
    named = named_courses(texts).checkpoint()
    placed = dependency_levels(named.select(F.struct(*key).alias("a"), F.struct("university_id", F.col("other").alias("course")).alias("b")))
    builds_on = named.groupBy(*key).agg(F.array_sort(F.collect_set("other")).alias("builds_on"))
    return (texts.select(*key).join(builds_on, key, "left").join(placed.select("node.*", "level", F.col("circle.course").alias("circle")), key, "left")
            .select(*key, F.coalesce("builds_on", F.array().cast("array<string>")).alias("builds_on"), F.coalesce("level", F.lit(0)).alias("level"), "circle"))


def count_courses(spark: SparkSession, root: str) -> DataFrame:
    """Stored course rows per university."""
    return browse.count_courses(_t(spark, root, "courses_info"))


def catalogue_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per university: row counts and catalogue gaps."""
    return browse.catalogue_quality_report(_t(spark, root, "university_info"), _t(spark, root, "programs_info"),
                                           _t(spark, root, "courses_info"), _t(spark, root, "programs_courses"))


def scan_university(spark: SparkSession, root: str, university_id: int = 4) -> DataFrame:
    """Rows and programs one university holds in each catalogue table."""
    return browse.scan_university_counts(_t(spark, root, "programs_info"), _t(spark, root, "courses_info"),
                                         _t(spark, root, "programs_courses"), university_id)


def first_description(spark: SparkSession, root: str) -> DataFrame:
    """Per course and university, the first successful description in visit order."""
    return browse.first_description(_t(spark, root, "programs_courses"), _t(spark, root, "courses_info"))


def mask_digits(spark: SparkSession, root: str) -> DataFrame:
    """Stored descriptions with ASCII digits masked."""
    return browse.mask_digits_rows(_t(spark, root, "courses_info"))


def summarize_texts(spark: SparkSession, root: str, backend: sm.Summarizer | None = None) -> DataFrame:
    """A summary of every stored course description."""
    return sm.summarize_texts(_t(spark, root, "courses_info"), backend or sm.ExtractiveSummarizer())


def summarize_selection(spark: SparkSession, root: str, backend: sm.Summarizer | None = None) -> DataFrame:
    """Answers to the stored summary requests: one summary per distinct requested course."""
    return sm.summarize_selection(*requested_courses(spark, root), backend or sm.ExtractiveSummarizer())


def student_profiles(spark: SparkSession, root: str, backend: sm.Summarizer | None = None) -> DataFrame:
    """One profile text per answered request, from all of its courses."""
    return sm.student_profiles(*requested_courses(spark, root), backend or sm.ExtractiveSummarizer())


def write_report(spark: SparkSession, root: str, out_dir: str | None = None,
                 backend: sm.Summarizer | None = None) -> DataFrame:
    """Write one text report per answered request and return its numbered lines.

    Reports go to ``out_dir`` (default: ``reports`` in the shared folder) and replace
    earlier reports of the same requests.
    """
    target = out_dir or f"{shared_dir(spark)}/reports"
    return report.write_reports(summarize_selection(spark, root, backend), target)
