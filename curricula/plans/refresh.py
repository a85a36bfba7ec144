"""Refresh the stored catalogue from the stored crawl.

For each chosen registered university with a site recipe, the site's pages are
turned into the three tables, merged with the stored rows (stored rows are kept,
positions stay, summaries survive unchanged texts, repeated bridge rows do not
multiply) and written back one university partition at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curricula.operators import store
from curricula.operators.html import extract_layouts
from curricula.plans import pages as P
from curricula.plans import sites
from curricula.schemas import LAYOUT_ELEMENTS, PAGE_MARK
from curricula.session import shared_dir
from curricula.sources.tables import read_table, stream_table


def exported_sites(spark: SparkSession, root: str, university_ids: Sequence[int], parsed: DataFrame | None = None) -> DataFrame:
    """The chosen sites' exported rows of all three tables in one frame, numbered by one job."""
    return sites.number_exports(sites.staged_sites(spark, root, university_ids, parsed), materialize=False)


def _table_counts(spark: SparkSession, catalog: str, ids: list[int], name: str) -> DataFrame:
    """``(table_name, university_id, name)``: stored rows per chosen university and table."""
    out = None
    for table in store.CATALOG_TABLES:
        part = (store.read_catalog(spark, catalog, table).where(F.col("university_id").isin(ids))
                .groupBy("university_id").agg(F.count(F.lit(1)).alias(name))
                .withColumn("table_name", F.lit(table)))
        out = part if out is None else out.unionByName(part)
    return out


def refresh_universities(spark: SparkSession, root: str, catalog: str, university_ids: Sequence[int],
                         parsed: DataFrame | None = None) -> DataFrame:
    """Rebuild, merge and replace the partitions of the given universities.

    All universities go through one extraction, one merge per table and one
    partition-replacing write per table; the merges key and number per university,
    so universities never mix. Returns ``(table_name, university_id, n_before,
    n_after)`` with a row per university and table. ``parsed`` has the sites' element rows,
    if their pages were parsed before.
    """
    ids = [int(i) for i in university_ids]
    exported = exported_sites(spark, root, ids, parsed)

    def new(table: str) -> DataFrame:
        return exported.where(F.col("table_name") == table).withColumnRenamed("seq", "pos")

    def old(table: str) -> DataFrame:
        return store.read_catalog(spark, catalog, table).where(F.col("university_id").isin(ids))

    # One row per chosen university and table; read before the partitions change.
    before_rows = _table_counts(spark, catalog, ids, "n_before").collect()
    merged = {
        "programs_info": store.merge_programs(new("programs_info"), old("programs_info")),
        "courses_info": store.merge_courses(new("courses_info"), old("courses_info")),
        "programs_courses": store.expand_bridge(store.merge_bridge(new("programs_courses"), old("programs_courses")),
                                                old("programs_courses"), new("programs_courses")),
    }
    store.replace_partitions(catalog, merged)
    after_rows = _table_counts(spark, catalog, ids, "n_after").collect()
    before = {(r["table_name"], r["university_id"]): r["n_before"] for r in before_rows}
    after = {(r["table_name"], r["university_id"]): r["n_after"] for r in after_rows}
    counts = [(t, u, before.get((t, u), 0), after.get((t, u), 0)) for u in ids for t in store.CATALOG_TABLES]
    return spark.createDataFrame(counts, "table_name string, university_id bigint, n_before bigint, n_after bigint")


def refresh_catalog(spark: SparkSession, root: str, ids: Iterable[int] | None = None,
                    catalog: str | None = None) -> DataFrame:
    """Refresh the chosen universities (default: every registered one with a recipe).

    Without ``catalog`` a fresh one is built in the shared folder from the flat
    stored tables. Returns ``(table_name, university_id, n_before, n_after)``.
    """
    catalog = catalog or store.new_catalog(spark, root, ("university_info",) + store.CATALOG_TABLES)
    registered = store.read_catalog(spark, catalog, "university_info").select("id")
    wanted = registered.where(F.col("id").isin(list(sites.SITES)))
    if ids is not None:
        wanted = wanted.where(F.col("id").isin([int(i) for i in ids]))
    # At most one row per site recipe, so collecting the ids is bounded.
    chosen = sorted(r["id"] for r in wanted.collect())
    if not chosen:
        return spark.createDataFrame([], "table_name string, university_id bigint, n_before bigint, n_after bigint")
    return refresh_universities(spark, root, catalog, chosen)


def refresh_new_pages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Keep a catalogue current by parsing only the pages stored since the last run.

    A stream reads the page files that arrived, parses their pages and appends the element rows
    to those of earlier runs; its progress is stored with them, so no page is parsed twice.
    Universities with new pages are then rebuilt from all their element rows and merged into
    the catalogue as ``refresh_universities`` does. The count of pages that a refresh has seen
    is noted after it, so a run that was cut short is made up for by the next one.

    ``folder`` holds the catalogue, the element rows and the progress; by default it is a folder
    of this crawl below the shared one. Returns ``(table_name, university_id, n_before, n_after,
    n_pages)`` of the refreshed universities, with the pages that were new to them: none when
    nothing arrived.
    """
    folder = folder or f"{shared_dir(spark)}/live-catalogue-{hashlib.sha256(root.encode()).hexdigest()[:16]}"
    catalog = store.init_catalog(spark, root, f"{folder}/catalogue")
    arrived = P.layout_fetches(stream_table(spark, root, "site_pages"), P.LAYOUTS)
    (extract_layouts(arrived, {name: x.selectors for name, x in P.LAYOUTS.items()})
     .writeStream.format("parquet").option("path", f"{folder}/elements").option("checkpointLocation", f"{folder}/progress")
     .trigger(availableNow=True).start().awaitTermination())
    elements = spark.read.schema(LAYOUT_ELEMENTS).parquet(f"{folder}/elements")

    site = F.create_map(*[F.lit(x) for name, layout in P.LAYOUTS.items() for x in (name, layout.university_id)])
    pages = (elements.where(F.col("selector") == PAGE_MARK).select(site[F.col("layout")].cast("bigint").alias("university_id"), "page_id").distinct()
             .groupBy("university_id").agg(F.count("*").alias("n")))
    # One row per site and run, and one per site.
    seen, noted = {r["university_id"]: r["n"] for r in pages.collect()}, f"{folder}/refreshed"
    if store.path_exists(spark, noted):
        before = {r["university_id"]: r["n"] for r in spark.read.parquet(noted).groupBy("university_id").agg(F.max("n").alias("n")).collect()}
    else:
        before = {}
    registered = {r["id"] for r in store.read_catalog(spark, catalog, "university_info").where(F.col("id").isin(list(sites.SITES))).collect()}
    new = {uid: n - before.get(uid, 0) for uid, n in seen.items() if uid in registered and n > before.get(uid, 0)}
    schema = "table_name string, university_id bigint, n_before bigint, n_after bigint"
    if not new:
        return spark.createDataFrame([], f"{schema}, n_pages bigint")
    done = refresh_universities(spark, root, catalog, sorted(new), P.latest_elements(elements))
    spark.createDataFrame([(uid, seen[uid]) for uid in new], "university_id bigint, n bigint").coalesce(1).write.mode("append").parquet(noted)
    return done.join(spark.createDataFrame(list(new.items()), "university_id bigint, n_pages bigint"), "university_id").select(*done.columns, "n_pages")


def _site_universities(spark: SparkSession, root: str) -> DataFrame:
    """``(university_id, university)`` of the registered universities with a site recipe."""
    return (read_table(spark, root, "university_info").where(F.col("id").isin(list(sites.SITES)))
            .select(F.col("id").alias("university_id"), "university"))


def _per_table(universities: DataFrame) -> DataFrame:
    """One row per university and catalogue table."""
    return universities.withColumn("table_name", F.explode(F.array(*[F.lit(t) for t in store.CATALOG_TABLES])))


def _stored(spark: SparkSession, root: str, table: str, universities: DataFrame) -> DataFrame:
    return read_table(spark, root, table).join(universities.select("university_id"), "university_id", "left_semi")


def site_catalog_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per registered university with a recipe and per table: rows the recipe extracts
    from the stored pages next to the rows stored now.

    ``(university_id, university, table_name, n_extracted, n_stored)``; a table that
    one side lacks counts 0 there. Both sides are counted before they meet, so the
    join holds one row per university and table.
    """
    universities = _site_universities(spark, root)
    extracted = (sites.export_tables_job(spark, root).join(universities.select("university_id"), "university_id",
                                                           "left_semi")
                 .groupBy("university_id", "table_name").agg(F.count(F.lit(1)).alias("n_extracted")))
    stored = None
    for table in store.CATALOG_TABLES:
        part = (_stored(spark, root, table, universities).groupBy("university_id")
                .agg(F.count(F.lit(1)).alias("n_stored")).withColumn("table_name", F.lit(table)))
        stored = part if stored is None else stored.unionByName(part)
    return (_per_table(universities)
            .join(extracted, ["university_id", "table_name"], "left")
            .join(stored, ["university_id", "table_name"], "left")
            .select("university_id", "university", "table_name",
                    F.coalesce("n_extracted", F.lit(0)).alias("n_extracted"),
                    F.coalesce("n_stored", F.lit(0)).alias("n_stored")))


def refresh_changes(spark: SparkSession, root: str) -> DataFrame:
    """What refreshing every site would change, computed without writing.

    Per registered university with a recipe and per table, against the stored rows:
    ``n_added`` rows the merge would add (new keys; for the bridge, occurrences above
    the stored count), ``n_changed`` stored rows whose value the new snapshot
    replaces (course text; program grade), and ``n_cleared`` stored summaries a
    changed text would clear. Stored rows are never removed by a refresh, so there
    is no removal count. Copies of a stored key count once, as the merge keeps one.
    """
    universities = _site_universities(spark, root)
    exported = sites.export_tables_job(spark, root).join(universities.select("university_id"), "university_id",
                                                         "left_semi")

    def new(table: str) -> DataFrame:
        return exported.where(F.col("table_name") == table)

    def count_where(cond: Column) -> Column:
        return F.count_if(F.coalesce(cond, F.lit(False)))

    ckey = ["course", "program", "university_id"]
    c_old = (_stored(spark, root, "courses_info", universities).groupBy(*ckey)
             .agg(F.first("description").alias("old"), F.first("short_des").alias("short_des")))
    c_new = new("courses_info").select(*ckey, F.col("description").alias("text"))
    changed = F.col("old").isNotNull() & F.col("text").isNotNull() & (F.col("text") != F.col("old"))
    courses = (c_new.join(c_old, ckey, "full").groupBy("university_id")
               .agg(count_where(F.col("old").isNull()).alias("n_added"), count_where(changed).alias("n_changed"),
                    count_where(changed & F.col("short_des").isNotNull()).alias("n_cleared"))
               .withColumn("table_name", F.lit("courses_info")))

    pkey = ["program", "university_id"]
    p_old = (_stored(spark, root, "programs_info", universities).groupBy(*pkey)
             .agg(F.first("grade").alias("old_grade")))
    p_new = new("programs_info").groupBy(*pkey).agg(F.max("grade").alias("new_grade"), F.lit(True).alias("listed"))
    regraded = F.col("listed") & F.col("new_grade").isNotNull() & ~F.col("new_grade").eqNullSafe(F.col("old_grade"))
    programs = (p_new.join(p_old.withColumn("stored", F.lit(True)), pkey, "full").groupBy("university_id")
                .agg(count_where(F.col("stored").isNull()).alias("n_added"),
                     count_where(regraded & F.col("stored")).alias("n_changed"), F.lit(0).alias("n_cleared"))
                .withColumn("table_name", F.lit("programs_info")))

    merged = store.merge_bridge(new("programs_courses").select("program", "course", "university_id"),
                                _stored(spark, root, "programs_courses", universities))
    have = store.bridge_counts(_stored(spark, root, "programs_courses", universities))
    bridge = (merged.join(have, ["program", "course", "university_id"], "left")
              .groupBy("university_id")
              .agg(F.sum(F.col("n_rows") - F.coalesce("n", F.lit(0))).alias("n_added"),
                   F.lit(0).alias("n_changed"), F.lit(0).alias("n_cleared"))
              .withColumn("table_name", F.lit("programs_courses")))

    changes = courses.unionByName(programs).unionByName(bridge)
    return (_per_table(universities).join(changes, ["university_id", "table_name"], "left")
            .select("university_id", "university", "table_name",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["n_added", "n_changed", "n_cleared"]]))
