"""Jobs over the crawl itself: pages it still lacks, and curricula spread over several hops."""

from __future__ import annotations

import hashlib
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curricula.functions import rules as R
from curricula.functions import text as T
from curricula.operators import dedupe as D
from curricula.operators import extract as X
from curricula.operators.html import ship_package, visible_text
from curricula.operators.pagerank import page_scores
from curricula.plans import hops as H
from curricula.plans import pages as P
from curricula.schemas import PAGE_MARK
from curricula.session import shared_dir
from curricula.sources.tables import read_table, successful_fetches

HOST = r"(?i)^https?://([^/?#]*)"
# The listing page of each site's programs.
LISTINGS = ("itu_listing", "dtu_listing", "au_listing", "ku_listing", "sdu_listing", "cbs_listing")


def missing_pages(spark: SparkSession, root: str) -> DataFrame:
    """``url, n_links, n_pages, last_status`` of linked pages that were never fetched well.

    Only links to hosts of the crawl count, without their fragment. ``last_status`` is that
    of the URL's latest fetch, NULL if there was none. Links are counted per target before
    any join, so a link that every page carries is one row there.
    """
    fetches = read_table(spark, root, "site_pages")
    host = F.lower(F.regexp_extract("url", HOST, 1))
    targets = (P.extract_links(spark, root).select(F.substring_index("abs_href", "#", 1).alias("url"), "page_id")
               .groupBy("url", "page_id").agg(F.count("*").alias("n"))
               .groupBy("url").agg(F.sum("n").alias("n_links"), F.count("*").alias("n_pages"))
               .withColumn("host", host).where("host <> ''"))
    hosts = fetches.select(host.alias("host")).distinct()
    last = fetches.groupBy("url").agg(F.max_by("status", F.struct("fetched_at", "page_id")).alias("last_status"))
    return (targets.join(hosts, "host", "left_semi")
            .join(successful_fetches(fetches).select("url"), "url", "left_anti")
            .join(last, "url", "left").select("url", "n_links", "n_pages", "last_status"))


def crawl_priority(spark: SparkSession, root: str) -> DataFrame:
    """``url, score`` of the pages that the crawl lacks: how prominently the stored pages link to them.

    Scores are those of random surfing over all stored and missing pages.
    """
    shared_dir(spark)
    missing = missing_pages(spark, root).select("url").checkpoint()
    index = P.page_index(spark, root)
    pages = index.select("url").union(missing).distinct().checkpoint()
    links = (P.extract_links(spark, root).select("page_id", F.substring_index("abs_href", "#", 1).alias("target"))
             .distinct().join(index.select("page_id", "url"), "page_id").select("url", "target").where("url <> target").distinct()
             .join(pages.withColumnRenamed("url", "target"), "target", "left_semi"))
    return page_scores(pages, links).join(missing, "url", "left_semi")


def text_digests(html: pd.Series) -> pd.Series:
    """SHA-256 of each page's visible text."""
    return html.map(lambda page: hashlib.sha256(visible_text(page).encode()).digest())


def text_runs(fetches: DataFrame, keys: list[str]) -> DataFrame:
    """Runs of consecutive rows with one ``digest``, numbered by ``run`` from 1 within ``keys``.

    Rows are ordered by ``since``; a run has its first row's, and the sum of ``n_fetches``.
    """
    order = Window.partitionBy(*keys).orderBy("since")
    starts = F.lag("digest").over(order).eqNullSafe(F.col("digest"))
    return (fetches.withColumn("starts", F.when(starts, 0).otherwise(1)).withColumn("run", F.sum("starts").over(order))
            .groupBy(*keys, "run").agg(F.min("since").alias("since"), F.first("digest").alias("digest"), F.sum("n_fetches").alias("n_fetches")))


def page_history(spark: SparkSession, root: str) -> DataFrame:
    """``url, variant, version, page_id, valid_from, valid_to, n_fetches``: when each page's text changed.

    Successive good fetches with the same visible text are one version, which holds until the
    next one is fetched. Texts are compared by digest, so no page body is shuffled. Runs are
    joined within months first, which spreads a URL that is fetched very often over tasks.
    """
    ship_package(spark)
    digest = F.pandas_udf(text_digests, "binary")
    fetches = successful_fetches(read_table(spark, root, "site_pages")).select(
        "url", "variant", F.date_trunc("month", "fetched_at").alias("month"), F.struct("fetched_at", "page_id").alias("since"),
        digest("html").alias("digest"), F.lit(1).cast("bigint").alias("n_fetches"))
    versions = text_runs(text_runs(fetches, ["url", "variant", "month"]).drop("month", "run"), ["url", "variant"])
    order = Window.partitionBy("url", "variant").orderBy("run")
    return versions.select("url", "variant", (F.col("run") - 1).cast("int").alias("version"), "since.page_id",
                           F.col("since.fetched_at").alias("valid_from"), F.lead("since.fetched_at").over(order).alias("valid_to"), "n_fetches")


def in_order(courses: DataFrame) -> DataFrame:
    """``program, program_url, pos, course, url``: each program's courses numbered by ``place``."""
    order = Window.partitionBy(*H.KEY).orderBy("place")
    return courses.select(*H.KEY, (F.row_number().over(order) - 1).cast("int").alias("pos"), "course", "url")


def ku_curricula(spark: SparkSession, root: str) -> DataFrame:
    """``program, program_url, pos, course, url`` of every University 4 program's courses.

    They are on the program's structure page or, where it has specialisations, on all of
    their pages. Every page is parsed once; the element rows are checkpointed for the hops.
    """
    shared_dir(spark)
    fetches = read_table(spark, root, "curriculum_pages").where("university_id = 4")
    elements = P.parse(fetches, {"box": P.KU_BOXLINK, **P.KU_MENUS}).checkpoint()
    programs = X.of(elements, "box").select(F.lower("text").alias("program"), T.structure_url(F.col("abs_href")).alias("program_url")).distinct()
    return in_order(H.ku_courses(elements, H.ku_course_pages(elements, programs, P.pages_of(elements))))


def aarhus_curricula(spark: SparkSession, root: str) -> DataFrame:
    """``program, program_url, pos, course, url`` of every University 3 program's courses.

    A study diagram has a variant for each option; a link is dropped if both its name and
    its URL were seen earlier in any of them. Some programs count in their first variant only.
    """
    shared_dir(spark)
    fetches = read_table(spark, root, "curriculum_pages").where("university_id = 3")
    elements = P.parse(fetches, {"block": P.AU_PROGRAM_BLOCK, "link": P.AU_PROGRAM_LINK, "course": P.AU_DIAGRAM_LINK}).checkpoint()
    listing = F.coalesce(F.regexp_extract("url", "page=([0-9]+)", 1).try_cast("bigint"), F.lit(0))
    programs = (P.au_programs(elements)
                .where(~F.col("name").isin(R.AU_BLOCKED_PROGRAMS) & ~F.col("name").contains(R.AU_DANISH_ONLY))
                .select(F.col("name").alias("program"), F.col("abs_href").alias("program_url"), listing.alias("listing"), "pos"))
    programs = (D.dedupe_first(programs.where("program_url is not null"), [], ["program_url"], ["listing", "pos"])
                .select("program", "program_url", F.concat("program_url", F.lit(P.AU_DIAGRAM_SUFFIX.lstrip("/"))).alias("url")))
    links = (P.au_diagram_links(elements, "course").join(programs, "url")
             .where((F.col("variant") == 0) | ~F.col("program").isin(R.AU_ONE_VARIANT_PROGRAMS)))
    order = Window.partitionBy("program_url").orderBy("variant", "pos")
    return (D.dedupe_both_seen(links, ["program_url"], ["variant", "pos"], "name", "href")
            .select("program", "program_url", (F.row_number().over(order) - 1).cast("int").alias("pos"),
                    F.col("name").alias("course"), F.col("href").alias("url")))


def sdu_curricula(spark: SparkSession, root: str) -> DataFrame:
    """``program, program_url, pos, course, url`` of every University 5 program's courses.

    They are in all course tables behind the program's menu, the next period's included.
    Every page is parsed once; the element rows are checkpointed for the hops.
    """
    shared_dir(spark)
    fetches = read_table(spark, root, "curriculum_pages").where("university_id = 5")
    elements = P.parse(fetches, {"listed": P.SDU_LIST_LINK, **P.SDU_MENUS}).checkpoint()
    programs = (X.of(elements, "listed").where("abs_href is not null")
                .select(T.canonical_degree_name(T.collapse_spaces(F.lower("text"))).alias("program"), F.col("abs_href").alias("program_url")).distinct())
    return in_order(H.sdu_courses(elements, programs, P.pages_of(elements)))


def listed_programs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``university_id, program`` that the sites' listings name now."""
    parsed = P.parse_layouts(spark, root, LISTINGS)
    itu, au, ku, cbs = [P.elements_of(spark, root, f"{site}_listing", parsed) for site in ("itu", "au", "ku", "cbs")]
    dtu_labels = P.dtu_banner_labels(spark, root, parsed)
    names = {
        1: P.itu_programs(itu).select("program"),
        2: dtu_labels.select(T.prefixed_program(T.grade_from_url(F.col("abs_href"), R.DTU_GRADE_MARKERS), F.col("label"))),
        3: P.au_programs(au).select("name"),
        4: P.ku_programs(ku).select("program"),
        5: P.union_listings(spark, root, parsed).select(T.canonical_degree_name(F.col("name"))),
        6: cbs.where(F.col("selector") != PAGE_MARK).select(T.program_from_url(F.col("attrs")["href"])),
    }
    found = [df.toDF("program").select(F.lit(uid).cast("bigint").alias("university_id"), T.py_strip(F.col("program")).alias("program"))
             for uid, df in names.items()]
    return reduce(DataFrame.union, found).where("program is not null").distinct()


def discontinued_programs(spark: SparkSession, root: str) -> DataFrame:
    """``university_id, program, n_orphans`` of stored programs that their site no longer lists.

    ``n_orphans`` counts the program's courses that no listed program has. A site without
    any listed program was not crawled, so its programs are not reported.
    """
    shared_dir(spark)
    key = ["university_id", "program"]
    listed = listed_programs(spark, root).checkpoint()
    gone = (read_table(spark, root, "programs_info").select(*key).where("program is not null").distinct()
            .join(listed.select("university_id").distinct(), "university_id", "left_semi").join(listed, key, "left_anti"))
    bridge = read_table(spark, root, "programs_courses").select(*key, "course").where("course is not null").distinct()
    taught = bridge.join(listed, key, "left_semi").select("university_id", "course").distinct()
    orphans = bridge.join(taught, ["university_id", "course"], "left_anti").groupBy(*key).agg(F.count("*").alias("n"))
    return gone.join(orphans, key, "left").select(*key, F.coalesce("n", F.lit(0)).alias("n_orphans"))
