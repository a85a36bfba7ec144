"""Jobs that tie courses to their pages: where each course is described, and how its page looked at a given time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curricula.functions import rules as R
from curricula.functions import text as T
from curricula.operators import dedupe as D
from curricula.operators import extract as X
from curricula.operators.asof import as_of_join
from curricula.operators.html import Step, select
from curricula.operators.spelling import similar_names
from curricula.plans import catalogue, crawl
from curricula.plans import pages as P
from curricula.session import shared_dir
from curricula.sources.tables import read_table, successful_fetches

# The layouts that name courses, by what a course's name and address are read from.
COURSE_LAYOUTS = ("itu_cards", "dtu_course", "au_diagram", "au_search", "ku_structure", "sdu_table")
CBS_TABLE_LINK = select(Step("tbody"), Step("td"), Step("a", attrs=(("href", None),)))


def itu_course_links(spark: SparkSession, root: str, parsed: DataFrame) -> DataFrame:
    cards = P.known_cards(P.not_danish(P.zip_card_fields(spark, root, parsed)), read_table(spark, root, "programs_info"))
    return cards.select(T.canonical_course_name(T.card_title(F.col("title"))), "link")


def au_course_links(spark: SparkSession, root: str, parsed: DataFrame) -> DataFrame:
    """A study diagram links to a search for the course, whose newest result is the course's page."""
    diagram, search = [P.elements_of(spark, root, name, parsed) for name in ("au_diagram", "au_search")]
    listed = D.dedupe_both_seen(P.au_diagram_links(diagram), ["url"], ["variant", "pos"], "name", "href").select("name", "href").distinct()
    newest = (P.newest_card(spark, root, parsed).join(P.pages_of(search), "page_id").select(F.col("url").alias("href"), "link"))
    return listed.join(newest, "href").select("name", "link")


def course_pages(spark: SparkSession, root: str) -> DataFrame:
    """``university_id, course, url, page_id``: the address of every course that the six sites list.

    ``page_id`` is the latest good fetch of the address, NULL while it was never fetched. A course
    may have several addresses. Each page is parsed once for all sites but University 6, whose
    course tables may stand on any page.
    """
    parsed = P.parse_layouts(spark, root, COURSE_LAYOUTS)
    dtu, ku, sdu = [P.elements_of(spark, root, name, parsed) for name in ("dtu_course", "ku_structure", "sdu_table")]
    cbs = X.links(P.parse(P.site_fetches(spark, root, 6), {"link": CBS_TABLE_LINK}))
    found = {
        1: itu_course_links(spark, root, parsed),
        2: P.dtu_course_sections(dtu).select("course", "url"),
        3: au_course_links(spark, root, parsed),
        4: P.course_links(X.links(ku)).select("text", "abs_href"),
        5: X.table_rows(sdu, "row", "cell", 2).select("course", "url"),
        6: cbs.select(T.cbs_course_name(F.col("text")), "abs_href"),
    }
    named = [df.toDF("course", "url").select(F.lit(uid).cast("bigint").alias("university_id"), T.py_strip(F.lower("course")).alias("course"), "url")
             for uid, df in found.items()]
    placeholder = (F.col("university_id") == 6) & F.col("course").isin(R.CBS_PLACEHOLDER_COURSES)
    courses = reduce(DataFrame.union, named).where((F.col("course") != "") & F.col("url").isNotNull() & ~placeholder).distinct()
    return courses.join(P.page_index(spark, root).where("variant = 0").select("url", "page_id"), "url", "left").select(
        "university_id", "course", "url", "page_id")


def page_versions_at_request(spark: SparkSession, root: str) -> DataFrame:
    """``request_id, pos, url, page_id, fetched_at, version, changed``: each requested course's page when the request came in.

    The page is the latest good fetch up to the moment of the request; ``version`` numbers its
    text as ``page_history`` does, and ``changed`` tells whether a later text is stored. All four
    are NULL if the page had not been fetched by then.
    """
    shared_dir(spark)
    picked, _ = catalogue.requested_courses(spark, root)
    asked = read_table(spark, root, "summary_requests").select("request_id", "requested_at")
    urls = course_pages(spark, root).select("university_id", "course", "url")
    latest = F.lit(2 ** 63 - 1)
    rows = (picked.select("request_id", "pos", "university_id", "course").join(asked, "request_id").join(urls, ["university_id", "course"])
            .select("request_id", "pos", "url", F.struct(F.col("requested_at").alias("at"), latest.alias("id")).alias("moment")).checkpoint())
    fetch = F.struct(F.col("fetched_at").alias("at"), F.col("page_id").alias("id"))
    fetches = successful_fetches(read_table(spark, root, "site_pages")).where("variant = 0").select("url", fetch.alias("moment"), fetch.alias("event"))
    traced = as_of_join(rows, fetches, "url").select("request_id", "pos", "url", F.col("event").alias("moment"))
    versions = crawl.page_history(spark, root).where("variant = 0").select(
        "url", F.struct(F.col("valid_from").alias("at"), F.col("page_id").alias("id")).alias("moment"),
        F.struct("version", F.col("valid_to").isNotNull().alias("changed")).alias("event"))
    return as_of_join(traced.checkpoint(), versions.checkpoint(), "url").select(
        "request_id", "pos", "url", F.col("moment.id").alias("page_id"), F.col("moment.at").alias("fetched_at"), "event.version", "event.changed")


def same_course_names(spark: SparkSession, root: str) -> DataFrame:
    """``university_id, course, stored_course, distance``: course names on pages that miss a stored one by up to two typing errors."""
    shared_dir(spark)
    key = ["university_id", "course"]
    stored = (read_table(spark, root, "courses_info").select(*key).union(read_table(spark, root, "programs_courses").select(*key))
              .where("course is not null").distinct().checkpoint())
    unknown = course_pages(spark, root).select(*key).distinct().join(stored, key, "left_anti").checkpoint()
    return similar_names(unknown, stored, "university_id", "course").withColumnRenamed("other", "stored_course")


def catalogue_periods(spark: SparkSession, root: str, year: int = 2026, half: int = 2) -> DataFrame:
    """``pos, period, n_pages, n_cards, n_unfetched``: the semesters of University 1's catalogue that a full crawl visits.

    They run from the given semester back to the first half of 2019. ``n_pages`` are stored
    catalogue pages, ``n_cards`` their courses, and ``n_unfetched`` those whose page is not stored.
    """
    shared_dir(spark)
    parsed = P.parse_layouts(spark, root, ["itu_cards"])
    # Both the pages and their cards are read from the written element rows.
    pages = P.pages_of(P.elements_of(spark, root, "itu_cards", parsed)).select(F.regexp_extract("url", "period=([0-9]+)", 1).try_cast("int").alias("period"))
    cards = P.zip_card_fields(spark, root, parsed)
    known = P.page_index(spark, root).select(F.col("url").alias("link")).distinct().withColumn("fetched", F.lit(1))
    counted = cards.join(known, "link", "left").groupBy("period").agg(F.count("*").alias("n_cards"), (F.count("*") - F.count("fetched")).alias("n_unfetched"))
    visited = spark.range(1).select(F.posexplode(T.period_sequence(F.lit(year), F.lit(half), F.lit(True))).alias("pos", "period"))
    return (visited.join(pages.groupBy("period").agg(F.count("*").alias("n_pages")), "period", "left").join(counted, "period", "left")
            .select("pos", "period", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_pages", "n_cards", "n_unfetched")]))
