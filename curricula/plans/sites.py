"""Per-site catalogue builders: stored pages -> programs, bridge and course tables.

Each builder follows its site's layout with the page jobs of ``curricula.plans.pages``:
listing pages give programs, program pages give the program-course bridge, course
pages give descriptions. Links are followed by joining the narrow link rows to the
page index on the exact URL. A builder first parses all pages of its site once
(``parse_site``); all of its steps read those element rows. Every staged row carries ``pos``, an array that sorts
in visit order; ``export_tables`` turns it into the stored ``seq``.

Builders return ``{"programs": ..., "bridge": ..., "courses": ...}`` with staging
columns ``programs(program, grade, pos)``, ``bridge(program, course, pos)`` and
``courses(course, program, description, pos)``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curricula.functions import rules as R
from curricula.functions import text as T
from curricula.operators import dedupe as D
from curricula.operators import extract as X
from curricula.operators.numbering import number_rows
from curricula.plans import hops as H
from curricula.plans import pages as P
from curricula.session import shared_dir

Bundle = dict[str, DataFrame]

ITU_SKIPPED_PROGRAM_PAGE = "bsc software development"

# Site recipes that run at the same time.
JOBS_AT_ONCE = 3

PROGRAM_COLS = ["program", "grade", "pos"]
BRIDGE_COLS = ["program", "course", "pos"]
COURSE_COLS = ["course", "program", "description", "pos"]


def _pos(*parts: Column) -> Column:
    return F.array(*[p.cast("bigint") for p in parts])


def _page_index_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "page=([0-9]+)", 1).try_cast("bigint"), F.lit(0).cast("bigint"))


def _follow(rows: DataFrame, spark: SparkSession, root: str, url_col: str) -> DataFrame:
    """``rows`` with ``target_page_id`` of the stored page at ``url_col`` (NULL if none)."""
    return P.attach_targets(rows, P.page_index(spark, root), url_col)


def first_success(attempts: DataFrame) -> DataFrame:
    """One description per course: the earliest attempt (by ``pos``) that produced one.

    A NULL description is a failure and never blocks a later attempt; ``''`` counts.
    """
    ok = attempts.where(F.col("description").isNotNull() & F.col("course").isNotNull())
    best = ok.groupBy("course").agg(F.min_by(F.struct("program", "description", "pos"), "pos").alias("b"))
    return best.select("course", "b.program", "b.description", "b.pos")


def first_described(attempts: DataFrame, texts: DataFrame) -> DataFrame:
    """``first_success`` of ``attempts`` at pages (``target_page_id``) whose description is in ``texts``.

    The attempt is chosen before its text is joined, so the text of a page that many
    programs link to is not copied for each of them.
    """
    found = texts.where(F.col("description").isNotNull())
    ok = attempts.where(F.col("course").isNotNull()).join(found.select("target_page_id"), "target_page_id", "left_semi")
    best = ok.groupBy("course").agg(F.min_by(F.struct("program", "target_page_id", "pos"), "pos").alias("b"))
    return best.select("course", "b.*").join(found, "target_page_id").select(*COURSE_COLS)


def _slug_pages(elements: DataFrame) -> DataFrame:
    return P.pages_of(elements).select(F.col("page_id").alias("target_page_id"),
                                       F.regexp_extract("url", "([^/]*)/?$", 1).alias("slug"))


# ---------------------------------------------------------------------------
# University 1


def itu_bundle(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> Bundle:
    parsed = P.parse_site(spark, root, 1) if parsed is None else parsed
    els = P.elements_of(spark, root, "itu_listing", parsed)
    programs = P.itu_programs(els).select("program", "grade", _pos(_page_index_of(F.col("url")), F.col("pos")).alias("pos"))

    cards = P.known_cards(P.not_danish(P.zip_card_fields(spark, root, parsed)), programs.where(F.col("program").isNotNull())
                          .select("program", F.lit(1).alias("university_id")))
    texts = (P.itu_course_texts(spark, root, parsed).groupBy("url")
             .agg(F.min_by("description", "variant").alias("description")))
    described = (cards.join(texts.withColumnRenamed("url", "link"), "link")
                 .where(F.col("description").isNotNull() & (F.col("description") != ""))
                 .withColumn("course", T.canonical_course_name(T.card_title(F.col("title")))))
    best = described.groupBy("course").agg(
        F.min_by(F.struct("period", "program", "description", "page_id", "card_pos"),
                 F.struct(-F.col("period"), F.col("page_id"), F.col("card_pos"))).alias("b"))
    courses = best.select("course", "b.program", "b.description",
                          _pos(-F.col("b.period"), F.col("b.page_id"), F.col("b.card_pos")).alias("pos"))

    own = courses.select("program", "course", "pos")
    program_els = P.elements_of(spark, root, "itu_program", parsed)
    cells = P.curriculum_names(X.emphasized_cells(program_els, "strong"))
    page_program = (_slug_pages(program_els).withColumnRenamed("target_page_id", "page_id")
                    .join(programs.where(F.col("program") != ITU_SKIPPED_PROGRAM_PAGE)
                          .select("program", T.slug(F.col("program")).alias("slug"), F.col("pos").alias("ppos")),
                          "slug"))
    listed = (cells.join(page_program, "page_id")
              .select("program", T.canonical_course_name(F.col("text")).alias("course"),
                      F.concat(F.array(F.lit(1 << 40).cast("bigint")), "ppos",
                               F.array(F.col("pos").cast("bigint"))).alias("pos"))
              .join(courses.select("course").distinct(), "course", "left_semi")
              .join(own.select("program", "course").distinct(), ["program", "course"], "left_anti"))
    bridge = own.unionByName(listed)
    return {"programs": programs, "bridge": bridge, "courses": courses}


# ---------------------------------------------------------------------------
# University 2


def dtu_bundle(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> Bundle:
    parsed = P.parse_site(spark, root, 2) if parsed is None else parsed
    banners = P.dtu_banner_labels(spark, root, parsed)
    grade = T.grade_from_url(F.col("abs_href"), R.DTU_GRADE_MARKERS)
    progs = banners.select(T.prefixed_program(grade, F.col("label")).alias("program"), grade.alias("grade"),
                           "abs_href", _pos(_page_index_of(F.col("url")), F.col("pos")).alias("ppos"))
    programs = progs.select("program", "grade", F.col("ppos").alias("pos"))
    linked = _follow(progs.where(F.col("program").isNotNull()), spark, root, "abs_href")
    codes = P.dedupe_first(spark, root, parsed).withColumnRenamed("page_id", "target_page_id")
    attempts = (linked.join(codes, "target_page_id")
                .select("program", "course_code",
                        F.concat("ppos", F.array(F.col("pos").cast("bigint"))).alias("pos")))
    pages = P.dtu_course_sections(P.elements_of(spark, root, "dtu_course", parsed))
    texts = (pages.where(F.col("url").startswith(R.DTU_COURSE_URL_PREFIX))
             .select(F.substring("url", len(R.DTU_COURSE_URL_PREFIX) + 1, 1 << 30).alias("course_code"),
                     "page_id", "course", "description"))
    titles = (texts.groupBy("course_code").agg(F.min_by(F.struct("course", "page_id"), "course").alias("t"))
              .select("course_code", "t.course", F.col("t.page_id").alias("target_page_id")))
    tried = attempts.join(titles, "course_code", "left")
    courses = first_described(tried, texts.select(F.col("page_id").alias("target_page_id"), "description"))
    first_code = (tried.where(F.col("course").isNotNull()).groupBy("course")
                  .agg(F.min_by("course_code", "pos").alias("course_code")))
    bridge = (attempts.join(first_code.withColumnRenamed("course", "resolved"), "course_code", "left")
              .select("program", F.col("resolved").alias("course"), "pos"))
    return {"programs": programs, "bridge": bridge, "courses": courses}


# ---------------------------------------------------------------------------
# University 3


def au_course_text(elements: DataFrame) -> DataFrame:
    """``(page_id, description)`` of University 3 course pages without boilerplate nodes."""
    skipped = F.array(*[F.lit(s) for s in R.AU_DESCRIPTION_SKIPPED])
    return X.per_page_first(elements, "text",
                            X.joined_nodes(F.filter("nodes", lambda n: ~F.array_contains(skipped, n["text"]))),
                            "description")


def au_bundle(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> Bundle:
    parsed = P.parse_site(spark, root, 3) if parsed is None else parsed
    progs = (P.au_programs(P.elements_of(spark, root, "au_listing", parsed))
             .where(~F.col("name").isin(R.AU_BLOCKED_PROGRAMS) & ~F.col("name").contains(R.AU_DANISH_ONLY))
             .select(F.col("name").alias("program"), F.lit("msc").alias("grade"), "abs_href",
                     _pos(_page_index_of(F.col("url")), F.col("pos")).alias("pos")))
    progs = D.dedupe_first(progs, [], ["abs_href"], ["pos"])
    programs = progs.select(*PROGRAM_COLS)
    diagram_urls = progs.select("program", F.col("pos").alias("ppos"),
                                F.concat(F.regexp_replace("abs_href", "/$", ""), F.lit(P.AU_DIAGRAM_SUFFIX)).alias("url"))
    links = P.au_diagram_links(P.elements_of(spark, root, "au_diagram", parsed)).join(diagram_urls, "url")
    # Some programs count in their first variant only.
    links = links.where((F.col("variant") == 0) | ~F.col("program").isin(R.AU_ONE_VARIANT_PROGRAMS))
    bridge_rows = D.dedupe_both_seen(links, ["program", "url"], ["variant", "pos"], "name", "href").select("program", F.col("name").alias("course"), "href",
                                 F.concat("ppos", _pos(F.col("variant"), F.col("pos"))).alias("pos"))
    bridge = bridge_rows.select(*BRIDGE_COLS)
    searches = _follow(bridge_rows.where(~F.col("href").contains("electivegroups")), spark, root, "href")
    newest = (P.newest_card(spark, root, parsed).where(F.col("link").isNotNull()).select("page_id", "link")
              .withColumnRenamed("page_id", "target_page_id"))
    found = _follow(searches.join(newest, "target_page_id").drop("target_page_id"), spark, root, "link")
    texts = au_course_text(P.elements_of(spark, root, "au_course", parsed)).withColumnRenamed("page_id", "target_page_id")
    return {"programs": programs, "bridge": bridge, "courses": first_described(found, texts)}


# ---------------------------------------------------------------------------
# University 4


def ku_bundle(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> Bundle:
    parsed = P.parse_layouts(spark, root, ["ku_listing", "ku_program", "ku_course"]) if parsed is None else parsed
    listed = P.ku_programs(P.elements_of(spark, root, "ku_listing", parsed))
    progs = listed.select("program", F.lit("msc").alias("grade"), F.col("structure_url").alias("program_url"),
                          _pos(_page_index_of(F.col("url")), F.col("pos")).alias("pos"))
    programs = progs.select(*PROGRAM_COLS)
    elements, index, known = P.elements_of(spark, root, "ku_program", parsed), P.page_index(spark, root), progs.select(*H.KEY).distinct()
    deep = H.ku_course_pages(elements, known, index)
    # The structure page stands in for specialisations that were never stored.
    rest = (known.where(~F.col("program").isin(*H.KU_PROGRAMS_WITHOUT_COURSES)).join(deep, H.KEY, "left_anti"))
    rest = P.attach_targets(rest, index, "program_url").where("target_page_id is not null").select(*H.KEY, F.lit(0), "target_page_id")
    bridge_rows = H.ku_courses(elements, deep.union(rest)).join(progs.withColumnRenamed("pos", "ppos"), H.KEY).select(
        "program", "course", "url", F.concat("ppos", _pos(F.col("place.step"), F.col("place.pos"))).alias("pos")).checkpoint()
    bridge = bridge_rows.select(*BRIDGE_COLS)
    texts = P.fallback_description(spark, root, parsed).select(F.col("page_id").alias("target_page_id"), "description")
    return {"programs": programs, "bridge": bridge,
            "courses": first_described(_follow(bridge_rows, spark, root, "url"), texts)}


# ---------------------------------------------------------------------------
# University 5


def sdu_course_text(els: DataFrame) -> DataFrame:
    """``(page_id, description)``: for each wanted section label, the nodes of the next
    block, each followed by a space."""
    els = els.withColumn("text", F.when(F.col("selector") == "block", X.joined_nodes(F.col("nodes")))
                         .otherwise(F.col("text")))
    pairs = X.next_value_text(els, "label", "block")
    wanted = pairs.where(T.py_strip(F.lower("text")).isin(R.SDU_TEXT_LABELS) & F.col("next_value").isNotNull())
    joined = X.ordered_join(wanted, ["page_id"], "start", "next_value", suffix="")
    return P.pages_of(els).join(joined, "page_id", "left").select(
        "page_id", F.coalesce("next_value", F.lit("")).alias("description"))


def sdu_bundle(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> Bundle:
    parsed = P.parse_layouts(spark, root, ["sdu_listing", "sdu_menus", "sdu_course"]) if parsed is None else parsed
    listed = P.union_listings(spark, root, parsed).withColumn("program", T.canonical_degree_name(F.col("name")))
    progs = listed.select("program", T.grade_from_name(F.col("program")).alias("grade"), "pos", "abs_href")
    programs = progs.select(*PROGRAM_COLS)
    known = progs.select("program", F.col("abs_href").alias("program_url"), F.col("pos").alias("ppos"))
    found = H.sdu_courses(P.elements_of(spark, root, "sdu_menus", parsed), known.select(*H.KEY).distinct(), P.page_index(spark, root), direct=True)
    bridge_rows = found.join(known, H.KEY).select(
        "program", "course", "url", F.concat("ppos", _pos(F.col("place.step"), F.col("place.pos"))).alias("pos")).checkpoint()
    bridge = bridge_rows.select(*BRIDGE_COLS)
    texts = sdu_course_text(P.elements_of(spark, root, "sdu_course", parsed)).withColumnRenamed("page_id", "target_page_id")
    return {"programs": programs, "bridge": bridge,
            "courses": first_described(_follow(bridge_rows, spark, root, "url"), texts)}


# ---------------------------------------------------------------------------
# University 6


def cbs_bundle(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> Bundle:
    parsed = P.parse_site(spark, root, 6) if parsed is None else parsed
    els = P.elements_of(spark, root, "cbs_listing", parsed)
    w = Window.partitionBy("page_id", "selector").orderBy("start")
    links = (els.where(F.col("selector").isin("bachelor", "master"))
             .select("page_id", "selector", F.col("attrs")["href"].alias("href"),
                     (F.row_number().over(w) - 1).alias("pos"), _page_index_of(F.col("url")).alias("page_index"))
             .withColumn("list", F.when(F.col("selector") == "bachelor", 0).otherwise(1))
             .withColumn("name", T.program_from_url(F.col("href"))))
    per_list = D.dedupe_first(links, ["list"], ["name"], ["page_index", "pos"])
    progs = per_list.select(F.col("name").alias("program"), T.grade_prefix(F.col("name")).alias("grade"),
                            _pos(F.col("list"), F.col("page_index"), F.col("pos")).alias("pos"))
    programs = progs.select(*PROGRAM_COLS)
    prog_els = P.elements_of(spark, root, "cbs_program", parsed)
    page_program = _slug_pages(prog_els).join(
        progs.select("program", T.slug(F.col("program")).alias("slug"), F.col("pos").alias("ppos")), "slug"
    ).drop("slug")
    inline = F.col("program").isin(R.CBS_INLINE_PROGRAMS)

    # Course tables: on the first regulations page a program links to, else on the
    # program page itself (always so for the one direct-table program).
    hops = (X.of(prog_els, "rules").where(F.col("abs_href").contains(P.CBS_RULES_HOST))
            .groupBy("page_id").agg(F.min_by("abs_href", "start").alias("rules_url"))
            .withColumnRenamed("page_id", "target_page_id"))
    tabled = (page_program.where(~inline).join(hops, "target_page_id", "left")
              .withColumn("rules_url", F.when(F.col("program") != R.CBS_DIRECT_TABLE_PROGRAM, F.col("rules_url"))))
    table_pages = tabled.where(F.col("rules_url").isNull()).drop("rules_url").unionByName(
        _follow(tabled.where(F.col("rules_url").isNotNull()).drop("target_page_id"), spark, root, "rules_url")
        .drop("rules_url"))
    table_els = P.elements_of(spark, root, "cbs_rules", parsed).unionByName(X.of(prog_els, "course"))
    course_links = (X.numbered(table_els, "course")
                    .select(F.col("page_id").alias("target_page_id"), "pos",
                            T.cbs_course_name(F.col("text")).alias("course"), "abs_href"))
    bridge_rows = (table_pages.join(course_links, "target_page_id")
                   .where(~F.col("course").isin(R.CBS_PLACEHOLDER_COURSES))
                   .select("program", "course", "abs_href", "ppos", "pos"))
    bridge_rows = D.dedupe_first(bridge_rows, ["program"], ["course"], ["pos"]).select(
        "program", "course", "abs_href", F.concat("ppos", F.array(F.col("pos").cast("bigint"))).alias("pos"))

    # Inline programs come after all others: every block is a bridge row, and its text
    # is the course's description unless an earlier program gave one.
    after_all = F.array(F.lit(1 << 40).cast("bigint"))
    inline_rows = (page_program.where(inline)
                   .join(P.cbs_inline_blocks(prog_els).withColumnRenamed("page_id", "target_page_id"),
                         "target_page_id")
                   .select("program", "course", "description",
                           F.concat(after_all, "ppos", F.array(F.col("pos").cast("bigint"))).alias("pos")))
    bridge = bridge_rows.select(*BRIDGE_COLS).unionByName(inline_rows.select(*BRIDGE_COLS))

    # Course pages on the University 4 host are read with its containers, others by label.
    texts = P.cbs_label_text(P.elements_of(spark, root, "cbs_course", parsed)).unionByName(
        P.ku_container_text(P.elements_of(spark, root, "cbs_ku_course", parsed)).select("page_id", "description"))
    attempts = first_described(_follow(bridge_rows, spark, root, "abs_href"), texts.withColumnRenamed("page_id", "target_page_id")
                               ).unionByName(inline_rows.select(*COURSE_COLS))
    return {"programs": programs, "bridge": bridge, "courses": first_success(attempts)}


# ---------------------------------------------------------------------------
# Export and registry of recipes


# The recipe of each site, by the university id it was built for; each may be given the site's element rows.
SITES: dict[int, Callable[..., Bundle]] = {
    1: itu_bundle, 2: dtu_bundle, 3: au_bundle, 4: ku_bundle, 5: sdu_bundle, 6: cbs_bundle,
}
# Tables whose rows with a NULL are dropped on export, per site.
DROP_NULLS: dict[int, tuple[str, ...]] = {
    1: ("programs",), 2: ("programs", "bridge"), 3: ("programs", "bridge"), 4: ("programs", "bridge"),
    5: ("programs", "bridge"), 6: ("programs", "bridge"),
}


# Staged frame -> (stored table, staging columns, columns a stored row cannot lack).
EXPORT_SPECS = {"programs": ("programs_info", PROGRAM_COLS, ["program"]),
                "bridge": ("programs_courses", BRIDGE_COLS, ["program", "course"]),
                "courses": ("courses_info", COURSE_COLS, ["course", "program", "description"])}
EXPORT_COLS = ["program", "course", "grade", "description"]
CATALOG_COLS = ["table_name", "university_id", *EXPORT_COLS, "seq"]


def stage_exports(bundle: Bundle, university_id: int, drop_nulls: tuple[str, ...] = ()) -> DataFrame:
    """A site's staged rows of all three tables in one frame, ``table_name`` telling them apart.

    Helper columns are dropped, NULL rows removed where the site does, and rows
    with a NULL key column too, since the stored tables cannot hold them.
    """
    out = None
    for name, (table, cols, required) in EXPORT_SPECS.items():
        df = bundle[name].select(*cols)
        if name in drop_nulls:
            df = df.dropna(subset=[c for c in cols if c != "pos"])
        df = df.dropna(subset=required).select(
            F.lit(table).alias("table_name"), F.lit(university_id).cast("bigint").alias("university_id"),
            *[(F.col(c) if c in cols else F.lit(None).cast("string")).alias(c) for c in EXPORT_COLS], "pos")
        out = df if out is None else out.unionByName(df)
    return out


def number_exports(staged: DataFrame, materialize: bool = True) -> DataFrame:
    """Staged rows with ``seq``: visit order (``pos``) within each table and university.

    All tables and universities are numbered by one job. ``materialize`` writes
    the staged rows once before numbering; pass False when ``staged`` is already a
    cheap read of written rows.
    """
    order = ["pos", "program", "course", "grade", F.xxhash64("description")]
    return number_rows(staged, ["table_name", "university_id"], order, "seq", materialize=materialize).select(*CATALOG_COLS)


def staged_sites(spark: SparkSession, root: str, university_ids: Sequence[int], parsed: DataFrame | None = None) -> DataFrame:
    """The chosen sites' staged rows, each site run as its own job and written once.

    A site's recipe is a plan of many joins over parsed pages; running each site
    alone keeps each plan small. The rows go to a new folder under the shared
    checkpoint folder and are read back as one table, so the numbering that
    follows reads written rows instead of running every recipe again. Sites do not
    depend on each other, so a few run at once and fill the cluster's idle cores.
    ``parsed`` has the element rows of all these sites, if their pages were parsed before.
    """
    folder = f"{shared_dir(spark)}/staged-sites-{uuid.uuid4().hex}"
    if not university_ids:
        raise ValueError("no site chosen")
    P.page_index(spark, root)

    def stage(uid: int) -> DataFrame:
        path = f"{folder}/site={int(uid)}"
        part = stage_exports(SITES[uid](spark, root, parsed), uid, DROP_NULLS[uid])
        part.write.parquet(path)
        return spark.read.schema(part.schema).parquet(path)
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        return reduce(DataFrame.unionByName, pool.map(stage, university_ids))


def export_tables(bundle: Bundle, university_id: int, drop_nulls: tuple[str, ...] = ()) -> Bundle:
    """Staged frames as the three catalogue tables of one university, ``seq`` in visit order."""
    numbered = number_exports(stage_exports(bundle, university_id, drop_nulls))
    out = {}
    for name, (table, cols, _) in EXPORT_SPECS.items():
        df = numbered.where(F.col("table_name") == table).select(
            *[c for c in cols if c != "pos"], "university_id", "seq")
        if name == "courses":
            df = df.withColumn("short_des", F.lit(None).cast("string"))
        out[table] = df
    return out


def site_catalog(spark: SparkSession, root: str, university_id: int) -> DataFrame:
    """One site's exported tables in one frame, ``table_name`` telling them apart."""
    return number_exports(stage_exports(SITES[university_id](spark, root), university_id, DROP_NULLS[university_id]))


def itu_catalog(spark: SparkSession, root: str) -> DataFrame:
    """University 1 catalogue built from its stored pages."""
    return site_catalog(spark, root, 1)


def dtu_catalog(spark: SparkSession, root: str) -> DataFrame:
    """University 2 catalogue built from its stored pages."""
    return site_catalog(spark, root, 2)


def aarhus_catalog(spark: SparkSession, root: str) -> DataFrame:
    """University 3 catalogue built from its stored pages."""
    return site_catalog(spark, root, 3)


def ku_catalog(spark: SparkSession, root: str) -> DataFrame:
    """University 4 catalogue built from its stored pages."""
    return site_catalog(spark, root, 4)


def sdu_catalog(spark: SparkSession, root: str) -> DataFrame:
    """University 5 catalogue built from its stored pages."""
    return site_catalog(spark, root, 5)


def cbs_catalog(spark: SparkSession, root: str) -> DataFrame:
    """University 6 catalogue built from its stored pages."""
    return site_catalog(spark, root, 6)


def export_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Exported tables of every site with a recipe, one frame."""
    return number_exports(staged_sites(spark, root, list(SITES)), materialize=False)
