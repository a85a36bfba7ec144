"""Jobs over the stored crawl: one per extraction step of the six site recipes.

Every job narrows ``site_pages`` by university and URL before anything else (the
filters reach the Parquet scan), parses only the successful fetches with the
selectors it needs, and keeps the elements of the latest fetch per URL and variant, so
page bodies are read once and never shuffled. The rest is native DataFrame work on
element rows.

What each kind of page holds is listed in ``LAYOUTS``. Jobs take ``parsed``, the written
element rows of a whole site (``parse_site``): a site recipe parses its pages once and
runs all of its steps on those rows. Without it a job parses the pages it needs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curricula.functions import rules as R
from curricula.functions import text as T
from curricula.operators import dedupe as D
from curricula.operators import extract as X
from curricula.operators.html import Selector, Step, extract_elements, extract_layouts, select
from curricula.schemas import LAYOUT_ELEMENTS, PAGE_MARK
from curricula.session import shared_dir
from curricula.sources.tables import latest_fetch_ids, read_table, table_path

# Selectors of the site layouts.
LINK = select(Step("a", attrs=(("href", None),)))
KU_CONTENT = select(Step("div", id="course-content"), nodes=True)
KU_DESCRIPTION = select(Step("div", id="course-description"), nodes=True)
KU_LIST_LINK = select(Step("ul", classes=("list-unstyled",)), Step("a"))
KU_BOXLINK = select(Step("a", classes=("boxlink",)))
DTU_TITLE = select(Step("div", classes=("col-xs-8",)))
DTU_BOX = select(Step("div", classes=("box",)), nodes=True)
DTU_CODE = select(Step("div", class_attr="table-slide-container remove-gradient"), Step("a"))
DTU_BANNER_LINK = select(Step("div", classes=("banner__item",)), Step("a"))
CBS_LABEL = select(Step("td", classes=("label",)))
CBS_VALUE = select(Step("td", classes=("value",)))
CBS_BLOCK = select(Step("div", classes=("course-description",)), nodes=True)
CBS_BACHELOR_LINK = select(Step("div", id="acc-0-9"), Step("a", attrs=(("href", None),)))
CBS_MASTER_LINK = select(Step("div", id="acc-0-0"), Step("a", attrs=(("href", None),)))
SDU_ROW = select(Step("tbody"), Step("tr", classes=("border",)))
SDU_CELL = select(Step("tbody"), Step("tr", classes=("border",)), Step("td"), scope=1)
SDU_MENU_LINK = select(Step("div", classes=("sidebox-links",)), Step("a"))
SDU_LIST_LINK = select(Step("div", classes=("article__link-list",)), Step("a", attrs=(("href", None),)))
SDU_BODY_LINK = select(Step("div", id="article__body__main"), Step("a", attrs=(("href", None),)))
SDU_COLUMN_LINK = select(Step("div", classes=("large-12", "columns")), Step("a", attrs=(("href", None),)))
SDU_FURTHER_LINK = select(Step("div", classes=("link-list",)), Step("a", attrs=(("href", None),)))
KU_MENU_LINK = select(Step("li", classes=("active",)), Step("a", attrs=(("href", None),)))
KU_SUBMENU_LINK = select(Step("li", classes=("active",)), Step("li"), Step("a", attrs=(("href", None),)))
ITU_STRONG = select(Step("td"), Step("strong"))
ITU_TITLE = select(Step(classes=("card-header",)))
ITU_LANGUAGE = select(Step(classes=("col-sm-12", "cb-icon", "cb-language")))
ITU_PROGRAMME = select(Step(classes=("col-sm-12", "cb-icon", "cb-studyprogramme")))
ITU_DETAIL = select(Step("a", classes=("btn", "btn-secondary", "btn-sm")))
ITU_TEXT = select(Step("div", class_attr="col-md-8 cb-content"), nodes=True)
ITU_PROGRAM_BLOCK = select(Step("div", class_attr="col-sm-12 highlight"))
ITU_PROGRAM_BLOCK_LINK = select(Step("div", class_attr="col-sm-12 highlight"), Step("a"))
AU_TEXT = select(Step("div", classes=("au_coursecatalog_middle",)), nodes=True)
SDU_LABEL = select(Step("h2", classes=("base-hover-class",)))
SDU_BLOCK = select(Step("div"), nodes=True, after=SDU_LABEL)
CBS_GRADUATE_LINK = select(Step("div", classes=("field-cbs-graduate-body",)), Step("p"), Step("a"))
CBS_RULES_LINK = select(Step("tbody"), Step("td"), Step("a"))
AU_PROGRAM_BLOCK = select(Step("div", class_attr="csc-frame au_collapsible"))
AU_PROGRAM_LINK = select(Step("div", class_attr="csc-frame au_collapsible"), Step("a"))
AU_DIAGRAM_LINK = select(Step("div", class_attr="study-diagramme list show-for-small-only"),
                         Step("a", attrs=(("target", "_blank"),)))
AU_RESULT = select(Step("div", classes=("cc-listresult",)))
AU_RESULT_ITEM = select(Step("div", classes=("cc-listresult",)), Step("li"))
AU_RESULT_LINK = select(Step("div", classes=("cc-listresult",)), Step("a"))

# URL shapes of the page kinds.
COURSE_PAGE = "/course/"
KU_STRUCTURE_SUFFIX = "programme-structure/"
DTU_PROGRAM_PAGE = "/education/1"
DTU_LISTING = "/education?page="
ITU_PROGRAM_PAGE = "/programmes/x/"
ITU_LISTING = "/programmes?page="
ITU_CATALOGUE = "catalogue?period="
AU_DIAGRAM_SUFFIX = "/study-diagram/"
AU_SEARCH = "search?q="
AU_LISTING = "/education/master?page="
KU_LISTING = "/masters?page="
SDU_LISTING = "/en/programmes?page="
SDU_PROGRAM_PAGE = "/en/programmes/"
SDU_COURSE_PAGE = "/kdb/"
SDU_COURSES_SUFFIX = "/courses"
CBS_LISTING = "/en/study?page="
CBS_CATALOGUE_HOST = "catalogue.cbs.example"
CBS_RULES_HOST = "rules.cbs.example"
CBS_PROGRAM_PAGE = "/en/study/x/"


@dataclass(frozen=True)
class Layout:
    """Pages of one university whose URL fits ``url``, and the elements to read from them."""

    university_id: int
    url: Callable[[Column], Column]
    selectors: Mapping[str, Selector]


KU_CONTAINERS = {"content": KU_CONTENT, "description": KU_DESCRIPTION}
# What the hops from a program to its courses need.
KU_MENUS = {"link": LINK, "menu": KU_MENU_LINK, "submenu": KU_SUBMENU_LINK}
SDU_MENUS = {"menu": SDU_MENU_LINK, "body": SDU_BODY_LINK, "column": SDU_COLUMN_LINK, "further": SDU_FURTHER_LINK, "row": SDU_ROW, "cell": SDU_CELL}
CBS_LABELS = {"label": CBS_LABEL, "value": CBS_VALUE}


def _cbs_course(url: Column) -> Column:
    return ~url.contains(CBS_PROGRAM_PAGE) & ~url.contains(CBS_LISTING) & ~url.contains(CBS_RULES_HOST)


LAYOUTS = {
    "itu_listing": Layout(1, lambda u: u.contains(ITU_LISTING), {"block": ITU_PROGRAM_BLOCK, "a": ITU_PROGRAM_BLOCK_LINK}),
    "itu_cards": Layout(1, lambda u: u.contains(ITU_CATALOGUE),
                        {"title": ITU_TITLE, "language": ITU_LANGUAGE, "programme": ITU_PROGRAMME, "link": ITU_DETAIL}),
    "itu_program": Layout(1, lambda u: u.contains(ITU_PROGRAM_PAGE), {"strong": ITU_STRONG}),
    "itu_course": Layout(1, lambda u: u.contains(COURSE_PAGE), {"text": ITU_TEXT}),
    "dtu_listing": Layout(2, lambda u: u.contains(DTU_LISTING), {"banner": DTU_BANNER_LINK}),
    "dtu_program": Layout(2, lambda u: u.contains(DTU_PROGRAM_PAGE), {"code": DTU_CODE}),
    "dtu_course": Layout(2, lambda u: u.contains(COURSE_PAGE), {"title": DTU_TITLE, "box": DTU_BOX}),
    "au_listing": Layout(3, lambda u: u.contains(AU_LISTING), {"block": AU_PROGRAM_BLOCK, "link": AU_PROGRAM_LINK}),
    "au_diagram": Layout(3, lambda u: u.endswith(AU_DIAGRAM_SUFFIX), {"link": AU_DIAGRAM_LINK}),
    "au_search": Layout(3, lambda u: u.contains(AU_SEARCH), {"result": AU_RESULT, "item": AU_RESULT_ITEM, "a": AU_RESULT_LINK}),
    "au_course": Layout(3, lambda u: u.contains(COURSE_PAGE), {"text": AU_TEXT}),
    "ku_listing": Layout(4, lambda u: u.contains(KU_LISTING), {"box": KU_BOXLINK}),
    "ku_structure": Layout(4, lambda u: u.endswith(KU_STRUCTURE_SUFFIX), {"link": LINK}),
    "ku_program": Layout(4, lambda u: ~u.contains(COURSE_PAGE) & ~u.contains(KU_LISTING), KU_MENUS),
    "ku_course": Layout(4, lambda u: u.contains(COURSE_PAGE), {**KU_CONTAINERS, "fallback": KU_LIST_LINK}),
    "sdu_listing": Layout(5, lambda u: u.contains(SDU_LISTING), {"link": LINK, "listed": SDU_LIST_LINK}),
    "sdu_program": Layout(5, lambda u: u.contains(SDU_PROGRAM_PAGE) & ~u.endswith(SDU_COURSES_SUFFIX) & ~u.contains("page="),
                          {"menu": SDU_MENU_LINK}),
    "sdu_table": Layout(5, lambda u: u.endswith(SDU_COURSES_SUFFIX), {"row": SDU_ROW, "cell": SDU_CELL}),
    "sdu_menus": Layout(5, lambda u: ~u.contains(SDU_COURSE_PAGE) & ~u.contains(SDU_LISTING), SDU_MENUS),
    "sdu_course": Layout(5, lambda u: u.contains(SDU_COURSE_PAGE), {"label": SDU_LABEL, "block": SDU_BLOCK}),
    "cbs_listing": Layout(6, lambda u: u.contains(CBS_LISTING), {"bachelor": CBS_BACHELOR_LINK, "master": CBS_MASTER_LINK}),
    "cbs_program": Layout(6, lambda u: u.contains(CBS_PROGRAM_PAGE),
                          {"rules": CBS_GRADUATE_LINK, "course": CBS_RULES_LINK, "block": CBS_BLOCK}),
    "cbs_rules": Layout(6, lambda u: u.contains(CBS_RULES_HOST), {"course": CBS_RULES_LINK}),
    "cbs_course": Layout(6, lambda u: _cbs_course(u) & ~u.contains(R.KU_COURSE_HOST_MARK), CBS_LABELS),
    "cbs_ku_course": Layout(6, lambda u: _cbs_course(u) & u.contains(R.KU_COURSE_HOST_MARK), KU_CONTAINERS),
}


# ---------------------------------------------------------------------------
# Page access


def site_fetches(spark: SparkSession, root: str, university_id: int | None = None,
                 url: Column | None = None) -> DataFrame:
    """Stored fetches of one site (or all), narrowed by a URL condition."""
    pages = read_table(spark, root, "site_pages")
    if university_id is not None:
        pages = pages.where(F.col("university_id") == F.lit(university_id))
    if url is not None:
        pages = pages.where(url)
    return pages


_INDEXES: dict[str, tuple[tuple, DataFrame]] = {}


def _crawl_state(spark: SparkSession, root: str) -> tuple:
    """What changes when pages are stored: the table's time of change, and its size and number of files as the file system tells them."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(root, "site_pages"))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    total = fs.getContentSummary(path)
    return spark.sparkContext.applicationId, fs.getFileStatus(path).getModificationTime(), total.getLength(), total.getFileCount()


def page_index(spark: SparkSession, root: str) -> DataFrame:
    """``(url, variant, page_id)`` of the latest good fetch of every stored URL.

    Link hops join to this narrow index. Deciding which fetches are good reads the
    page bodies' NULL flags, so the index is checkpointed to the shared folder and
    every later hop reads it there, until the stored crawl changes.
    """
    state = _crawl_state(spark, root)
    built, index = _INDEXES.get(root, (None, None))
    if built != state:
        shared_dir(spark)
        index = latest_fetch_ids(read_table(spark, root, "site_pages")).checkpoint()
        _INDEXES[root] = state, index
    return index


def parse(fetches: DataFrame, selectors: Mapping[str, Selector]) -> DataFrame:
    """Element rows of the latest good fetch of each URL and variant among ``fetches``.

    Every fetch with status 200 is parsed where it is read (a NULL body yields
    nothing, not even its marker row), and the element rows are written to the shared
    folder. The latest fetches are then found among the marker rows alone, so page bodies
    are read once and never shuffled, and a URL that is fetched very often is no single
    task's work. Marker rows of the kept fetches stay, for ``pages_of``.
    """
    shared_dir(fetches.sparkSession)
    elements = extract_elements(fetches.where(F.col("status") == 200), selectors).checkpoint()
    key = ["url", "variant", "fetched_at", "page_id"]
    latest = (elements.where(F.col("selector") == PAGE_MARK).groupBy("url", "variant").agg(F.max(F.struct("fetched_at", "page_id")).alias("k"))
              .select("url", "variant", "k.*").toDF(*[f"latest_{c}" for c in key]))
    return elements.join(latest, [F.col(c).eqNullSafe(F.col(f"latest_{c}")) for c in key], "left_semi")


def pages_of(elements: DataFrame) -> DataFrame:
    """``(page_id, url, variant)`` of every page ``parse`` kept."""
    return elements.where(F.col("selector") == PAGE_MARK).select("page_id", "url", "variant")


def latest_of(fetches: DataFrame) -> DataFrame:
    """``(page_id, url, variant)`` of the latest good fetches among ``fetches``."""
    return latest_fetch_ids(fetches).select("page_id", "url", "variant")


def layout_fetches(pages: DataFrame, layouts: Mapping[str, Layout]) -> DataFrame:
    """Fetches with status 200 that fit some of ``layouts``, whose names are in their column ``layouts``."""
    names = F.array_compact(F.array(*[F.when((F.col("university_id") == x.university_id) & x.url(F.col("url")), F.lit(name))
                                      for name, x in layouts.items()]))
    return (pages.where(F.col("university_id").isin({x.university_id for x in layouts.values()}))
            .where(F.col("status") == 200).withColumn("layouts", names).where(F.size("layouts") > 0))


def latest_elements(rows: DataFrame) -> DataFrame:
    """The element rows of each page's latest good fetch, written to the shared folder by ``layout``.

    The latest fetch of each URL and variant is found among the marker rows alone.
    """
    spark = rows.sparkSession
    folder = f"{shared_dir(spark)}/elements-{uuid.uuid4().hex}"
    key = ["layout", "url", "variant", "fetched_at", "page_id"]
    latest = (rows.where(F.col("selector") == PAGE_MARK).groupBy("layout", "url", "variant")
              .agg(F.max(F.struct("fetched_at", "page_id")).alias("k"))
              .select("layout", "url", "variant", "k.*").toDF(*[f"latest_{c}" for c in key]))
    same = [F.col(c).eqNullSafe(F.col(f"latest_{c}")) for c in key]
    rows.join(latest, same, "left_semi").write.partitionBy("layout").parquet(folder)
    return spark.read.schema(LAYOUT_ELEMENTS).parquet(folder)


def parse_layouts(spark: SparkSession, root: str, layouts: Sequence[str]) -> DataFrame:
    """Element rows of the named layouts, written to the shared folder by ``layout``.

    Every page body is read and parsed once; rows of superseded fetches are then left out.
    """
    folder = f"{shared_dir(spark)}/parsed-{uuid.uuid4().hex}"
    chosen = {name: LAYOUTS[name] for name in layouts}
    fetches = layout_fetches(site_fetches(spark, root), chosen)
    extract_layouts(fetches, {name: x.selectors for name, x in chosen.items()}).write.parquet(folder)
    return latest_elements(spark.read.schema(LAYOUT_ELEMENTS).parquet(folder))


def parse_site(spark: SparkSession, root: str, university_id: int) -> DataFrame:
    """Written element rows of all layouts of a site."""
    return parse_layouts(spark, root, [name for name, x in LAYOUTS.items() if x.university_id == university_id])


def elements_of(spark: SparkSession, root: str, layout: str, parsed: DataFrame | None = None) -> DataFrame:
    """Element rows of one layout: from ``parsed`` if given, else parsed from the stored pages."""
    if parsed is not None:
        return parsed.where(F.col("layout") == layout).drop("layout")
    known = LAYOUTS[layout]
    return parse(site_fetches(spark, root, known.university_id, known.url(F.col("url"))), known.selectors)


# ---------------------------------------------------------------------------
# Generic extraction


def extract_elements_job(spark: SparkSession, root: str) -> DataFrame:
    """Anchors, table cells and emphasized text of every stored page, in document order."""
    fetches = site_fetches(spark, root)
    selectors = {"link": LINK, "cell": select(Step("td")), "strong": select(Step("strong")),
                 "heading": select(Step("h2"))}
    return parse(fetches, selectors).where(F.col("selector") != PAGE_MARK).drop("nodes")


def links_of(fetches: DataFrame) -> DataFrame:
    """``(page_id, pos, text, href, abs_href)`` of every anchor with an ``href``."""
    return X.links(parse(fetches, {"link": LINK})).drop("start")


def extract_links(spark: SparkSession, root: str) -> DataFrame:
    """Every link of every stored page, in document order."""
    return links_of(site_fetches(spark, root))


# ---------------------------------------------------------------------------
# University 4 (course containers, program structure, fallback hop)


def _first(selector: str, value: Column) -> Column:
    """Per page: ``value`` of the first ``selector`` element in document order, in one pass."""
    sel = F.col("selector") == selector
    return F.min_by(F.when(sel, value), F.when(sel, F.col("start")))


def _page_url() -> Column:
    return F.max(F.when(F.col("selector") == PAGE_MARK, F.col("url")))


def ku_container_text(elements: DataFrame) -> DataFrame:
    """``(page_id, url, description)`` of every parsed page: nodes of the first content
    then the first description container, each followed by a space; NULL when either
    is missing. One aggregation over the page's element rows."""
    joined = X.joined_nodes(F.col("nodes"))
    return (elements.groupBy("page_id")
            .agg(_page_url().alias("url"), _first("content", joined).alias("c"),
                 _first("description", joined).alias("d"))
            .where(F.col("url").isNotNull())
            .select("page_id", "url", F.concat("c", "d").alias("description")))


def container_text(spark: SparkSession, root: str) -> DataFrame:
    """University 4 course pages with their container text (NULL if a container is missing)."""
    return ku_container_text(elements_of(spark, root, "ku_course"))


def has_specialisations(spark: SparkSession, root: str) -> DataFrame:
    """Whether each University 4 programme-structure page points to specialisations."""
    els = elements_of(spark, root, "ku_structure")
    text = T.collapse_spaces(F.col("text"))
    hit = (F.col("selector") == "link") & ((text == R.KU_SPECIALISATION_TEXT)
                                           | F.col("abs_href").contains(R.KU_SPECIALISATION_URL_MARK))
    return (els.groupBy("page_id").agg(F.bool_or(F.coalesce(hit, F.lit(False))).alias("flag"))
            .select("page_id", "flag"))


def course_links(links: DataFrame) -> DataFrame:
    """University 4 links that point to single courses."""
    href = F.col("abs_href")
    return (links.where(href.isNotNull() & href.contains(R.KU_COURSE_HOST_MARK)
                        & (href != R.KU_CATALOGUE_ROOT)
                        & ~F.lower(F.col("text")).isin(R.KU_NOT_COURSE_TEXTS))
            .select("page_id", "pos", "text", "abs_href"))


def filter_course_links(spark: SparkSession, root: str) -> DataFrame:
    """Links of University 4 programme-structure pages that point to single courses."""
    return course_links(X.links(elements_of(spark, root, "ku_structure")))


def attach_targets(rows: DataFrame, index: DataFrame, url_col: str = "abs_href") -> DataFrame:
    """``rows`` with ``target_page_id``: the stored page whose URL equals ``url_col``.

    Variant 0 is preferred when a URL has several; rows without a page get NULL.
    """
    targets = (index.groupBy("url").agg(F.min_by("page_id", "variant").alias("target_page_id"))
               .withColumnRenamed("url", url_col))
    return rows.join(targets, url_col, "left")


def follow_links(spark: SparkSession, root: str) -> DataFrame:
    """University 4 course links with the stored page each points to."""
    links = filter_course_links(spark, root)
    return attach_targets(links, page_index(spark, root)).select("page_id", "pos", "abs_href", "target_page_id")


def ku_course_texts(spark: SparkSession, root: str) -> DataFrame:
    """Container text of every stored page on the University 4 course host."""
    fetches = site_fetches(spark, root, None, F.col("url").contains(R.KU_COURSE_HOST_MARK))
    return ku_container_text(parse(fetches, KU_CONTAINERS))


def flag_failures(spark: SparkSession, root: str) -> DataFrame:
    """University 4 course links marked with why their description is missing, if it is."""
    followed = follow_links(spark, root)
    texts = ku_course_texts(spark, root).withColumnRenamed("page_id", "target_page_id")
    j = followed.join(texts, "target_page_id", "left")
    ok = F.col("target_page_id").isNotNull() & F.col("description").isNotNull()
    return j.select("page_id", "pos", F.when(ok, F.col("abs_href")).alias("url"),
                    F.when(ok, F.lit(None).cast("string"))
                    .when(F.col("target_page_id").isNull(), F.lit("missing_page"))
                    .otherwise(F.lit("no_containers")).alias("error"))


def fallback_description(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """University 4 course text, with one hop through the page's last list link if needed.

    Course pages link to other course pages, so the hop joins the parsed pages to
    themselves. A single job also reads the few targets that are other pages; on the
    rows of a site's own recipe such a target gives no text.
    """
    elements = elements_of(spark, root, "ku_course", parsed)
    sel = F.col("selector")
    joined = X.joined_nodes(F.col("nodes"))
    own = (elements.groupBy("page_id")
           .agg(_page_url().alias("url"), _first("content", joined).alias("c"),
                _first("description", joined).alias("d"),
                F.max_by(F.when(sel == "fallback", F.col("abs_href")), F.when(sel == "fallback", F.col("start")))
                .alias("hop_url"))
           .where(F.col("url").isNotNull())
           .select("page_id", F.concat("c", "d").alias("description"), "hop_url"))
    if parsed is None:
        shared_dir(spark)
        own = own.checkpoint()
    missing = own.where(F.col("description").isNull() & F.col("hop_url").isNotNull()).select("page_id", "hop_url")
    hops = attach_targets(missing, page_index(spark, root), "hop_url").where(F.col("target_page_id").isNotNull())
    texts = own.select(F.col("page_id").alias("target_page_id"), F.col("description").alias("hop_description"))
    if parsed is None:
        others = hops.select(F.col("target_page_id").alias("page_id")).distinct().join(own, "page_id", "left_anti")
        pages = read_table(spark, root, "site_pages").join(others, "page_id", "left_semi")
        texts = texts.union(ku_container_text(extract_elements(pages, KU_CONTAINERS)).select("page_id", "description"))
    hopped = hops.join(texts, "target_page_id", "left")
    return (own.drop("hop_url").join(hopped.select("page_id", "target_page_id", "hop_description"), "page_id", "left")
            .select("page_id", F.coalesce("description", "hop_description").alias("description"),
                    F.when(F.col("description").isNull(), F.col("target_page_id")).alias("via_page_id")))


def dedupe_either_key(spark: SparkSession, root: str) -> DataFrame:
    """University 4 course links, keeping a link only if neither its name nor URL was kept before."""
    return D.dedupe_either_key(filter_course_links(spark, root), ["page_id"], "pos", "text", "abs_href")


def derive_urls(spark: SparkSession, root: str) -> DataFrame:
    """University 4 program links with their programme-structure URL."""
    return ku_programs(elements_of(spark, root, "ku_listing")).drop("url")


def ku_programs(elements: DataFrame) -> DataFrame:
    links = X.numbered(elements, "box")
    return links.select("page_id", "url", "pos", F.lower("text").alias("program"),
                        T.structure_url(F.col("abs_href")).alias("structure_url"))


# ---------------------------------------------------------------------------
# University 2 (banners, course-code tables, course pages)


def dtu_course_sections(elements: DataFrame) -> DataFrame:
    """``(page_id, url, course, description)`` of every parsed University 2 course page, in one
    aggregation: the first title, and the kept sections of the second box."""
    boxes = F.array_sort(F.collect_list(F.when(F.col("selector") == "box", F.struct("start", "nodes"))))
    second = F.get(boxes, 1)["nodes"]
    return (elements.groupBy("page_id")
            .agg(_page_url().alias("url"), _first("title", T.dtu_course_title(F.col("text"))).alias("course"),
                 second.alias("nodes"))
            .where(F.col("url").isNotNull())
            .select("page_id", "url", "course",
                    F.when(F.col("nodes").isNotNull(),
                           X.section_text(F.col("nodes"), R.DTU_KEEP_HEADINGS, R.DTU_STOP_HEADINGS, " "))
                    .alias("description")))


def section_text(spark: SparkSession, root: str) -> DataFrame:
    """University 2 course pages: title and the text of the kept sections."""
    return dtu_course_sections(elements_of(spark, root, "dtu_course")).drop("url")


def dtu_codes(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """Course-code anchors of University 2 program pages, ``pos`` in document order."""
    return X.numbered(elements_of(spark, root, "dtu_program", parsed), "code").select(
        "page_id", F.col("text").alias("course_code"), "pos")


def dedupe_first(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """First occurrence of each course code on each University 2 program page."""
    return dtu_codes(spark, root, parsed).groupBy("page_id", "course_code").agg(F.min("pos").alias("pos"))


def resolve_course_codes(spark: SparkSession, root: str) -> DataFrame:
    """Each University 2 bridge code with its course title; a title goes to the code that reached it first."""
    bridge = dedupe_first(spark, root)
    pages = dtu_course_sections(elements_of(spark, root, "dtu_course"))
    titles = (pages.where(F.col("url").startswith(R.DTU_COURSE_URL_PREFIX))
              .select(F.substring(F.col("url"), len(R.DTU_COURSE_URL_PREFIX) + 1, 1 << 30).alias("course_code"),
                      "course")
              .where(F.col("course").isNotNull())
              .groupBy("course_code").agg(F.min("course").alias("course")))
    first_seen = bridge.groupBy("course_code").agg(F.min(F.struct("page_id", "pos")).alias("first"))
    winners = (first_seen.join(titles, "course_code")
               .groupBy("course").agg(F.min_by("course_code", "first").alias("course_code")))
    return (bridge.join(winners, "course_code", "left")
            .select("page_id", "course_code", "course"))


def dtu_banner_labels(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    return X.numbered(elements_of(spark, root, "dtu_listing", parsed), "banner").select(
        "page_id", "url", "pos", F.col("text").alias("raw"), "abs_href",
        T.normalize_label(F.col("text"), "delete", True).alias("label"))


def normalize_label(spark: SparkSession, root: str) -> DataFrame:
    """University 2 program labels: lower-cased, newlines deleted, stripped."""
    return dtu_banner_labels(spark, root).select("page_id", "pos", "raw", "label")


def grade_from_url(spark: SparkSession, root: str) -> DataFrame:
    """University 2 program grade from its URL marker, prefixed to the label."""
    rows = dtu_banner_labels(spark, root)
    grade = T.grade_from_url(F.col("abs_href"), R.DTU_GRADE_MARKERS)
    return rows.select("page_id", "pos", grade.alias("grade"),
                       T.prefixed_program(grade, F.col("label")).alias("program"),
                       grade.isNull().alias("flagged"))


# ---------------------------------------------------------------------------
# University 6 (listings, label/value course pages, inline blocks)


def cbs_label_text(elements: DataFrame) -> DataFrame:
    """``(page_id, description)`` of every parsed page: the value after each wanted label,
    each followed by a space; ``''`` when no label matches."""
    sel = F.col("selector")
    w = (Window.partitionBy("page_id").orderBy(F.col("start").desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    rows = elements.withColumn("next_value", F.last(F.when(sel == "value", F.col("text")), ignorenulls=True).over(w))
    wanted = ((sel == "label") & T.normalize_label(F.col("text"), "space", False).isin(R.CBS_TEXT_LABELS)
              & F.col("next_value").isNotNull())
    parts = F.array_sort(F.collect_list(F.when(wanted, F.struct("start", "next_value"))))
    return (rows.groupBy("page_id").agg(_page_url().alias("url"), parts.alias("parts"))
            .where(F.col("url").isNotNull())
            .select("page_id", F.array_join(F.transform("parts", lambda x: F.concat(x["next_value"], F.lit(" "))), "")
                    .alias("description")))


def labelled_text(spark: SparkSession, root: str) -> DataFrame:
    """University 6 course pages: the value after each wanted label, joined."""
    fetches = site_fetches(spark, root, 6, F.col("url").contains(CBS_CATALOGUE_HOST))
    return cbs_label_text(parse(fetches, CBS_LABELS))


def cbs_inline_blocks(elements: DataFrame, selector: str = "block") -> DataFrame:
    """``(page_id, pos, course, description)`` of each inline course block, ``electives`` dropped."""
    blocks = X.numbered(elements, selector)
    named = blocks.select("page_id", "pos", T.cbs_course_name(F.get(F.col("nodes"), 0)["text"]).alias("course"),
                          X.inline_blocks(F.col("nodes"), R.CBS_INLINE_SKIP, R.CBS_INLINE_STOP).alias("description"))
    return named.where(~F.coalesce(F.col("course").isin(R.CBS_INLINE_DROPPED), F.lit(False)))


def inline_course_blocks(spark: SparkSession, root: str) -> DataFrame:
    """University 6 inline course blocks: name from the first node, text up to the credit note."""
    return cbs_inline_blocks(parse(site_fetches(spark, root, 6), {"block": CBS_BLOCK}))


def program_from_url(spark: SparkSession, root: str) -> DataFrame:
    """University 6 program names derived from the listing links' URL slugs."""
    elements = elements_of(spark, root, "cbs_listing")
    w = Window.partitionBy("page_id").orderBy("start")
    links = (elements.where(F.col("selector").isin("bachelor", "master"))
             .select("page_id", "start", F.col("attrs")["href"].alias("href"))).dropDuplicates(
        ["page_id", "start"])
    return links.select("page_id", (F.row_number().over(w) - 1).cast("int").alias("pos"), "href",
                        T.program_from_url(F.col("href")).alias("name"))


# ---------------------------------------------------------------------------
# University 5 (listings, menus, course tables)


def extract_table_rows(spark: SparkSession, root: str) -> DataFrame:
    """University 5 course tables: per row the lower-cased name cell and the click target."""
    return X.table_rows(elements_of(spark, root, "sdu_table"), "row", "cell", 2)


def route_layout(spark: SparkSession, root: str) -> DataFrame:
    """University 5 program pages: the course-table layout their menu offers."""
    return menu_layouts(elements_of(spark, root, "sdu_program"))


def menu_layouts(els: DataFrame) -> DataFrame:
    """``(page_id, layout)``: the first course-table layout among each page's menu labels."""
    labels = els.groupBy("page_id").agg(F.collect_set(
        F.when(F.col("selector") == "menu", T.py_strip(F.lower("text")))).alias("labels"))
    layout = None
    for name in R.SDU_LAYOUTS:
        cond = F.array_contains("labels", name)
        layout = F.when(cond, F.lit(name)) if layout is None else layout.when(cond, F.lit(name))
    return labels.select("page_id", F.coalesce(layout, F.lit("none")).alias("layout"))


def union_listings(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """University 5 paginated program listings as one list; ``pos`` is [page index, link pos]."""
    elements = elements_of(spark, root, "sdu_listing", parsed)
    links = X.links(elements)
    listed = X.of(elements, "listed").select("page_id", "start")
    index = pages_of(elements).select(
        "page_id", F.regexp_extract("url", "page=([0-9]+)", 1).try_cast("bigint").alias("page_index"))
    return (links.join(listed, ["page_id", "start"], "left_semi").join(index, "page_id")
            .select(F.array(F.col("page_index"), F.col("pos").cast("bigint")).alias("pos"),
                    F.lower("text").alias("name"), "abs_href"))


def canonical_degree_name(spark: SparkSession, root: str) -> DataFrame:
    """University 5 listed program names with degree titles abbreviated."""
    return union_listings(spark, root).select("pos", T.canonical_degree_name(F.col("name")).alias("program"))


def grade_from_name(spark: SparkSession, root: str) -> DataFrame:
    """University 5 program grade from its canonical name."""
    return canonical_degree_name(spark, root).withColumn("grade", T.grade_from_name(F.col("program")))


# ---------------------------------------------------------------------------
# University 3 (listings, study diagrams, course searches)


def strip_annotations(spark: SparkSession, root: str) -> DataFrame:
    """University 3 listed program names without qualifiers."""
    return au_programs(elements_of(spark, root, "au_listing")).select("page_id", "pos", "raw", "name")


def au_programs(elements: DataFrame) -> DataFrame:
    links = X.inside_first(elements, "block", "link")
    w = Window.partitionBy("page_id").orderBy("start")
    return links.select("page_id", "url", (F.row_number().over(w) - 1).cast("int").alias("pos"),
                        F.col("text").alias("raw"), T.au_program_name(F.col("text")).alias("name"), "abs_href")


def dedupe_both_seen(spark: SparkSession, root: str) -> DataFrame:
    """University 3 study-diagram links of each program, all options together."""
    links = au_diagram_links(elements_of(spark, root, "au_diagram"))
    return D.dedupe_both_seen(links, ["url"], ["variant", "pos"], "name", "href")


def au_diagram_links(elements: DataFrame, selector: str = "link") -> DataFrame:
    """``url, variant, pos, name, href`` of study-diagram links, without names that are no courses."""
    links = X.numbered(elements, selector)
    named = links.select("url", "variant", "pos", F.lower("text").alias("name"), F.col("attrs")["href"].alias("href"))
    blocked = F.col("name").isin(R.AU_DIAGRAM_DROPPED)
    for needle in R.AU_DIAGRAM_DROPPED_CONTAINING:
        blocked = blocked | F.col("name").contains(needle)
    return named.where(~blocked)


def au_search_results(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """Result blocks of University 3 course searches, one pass over the parsed rows.

    Returns ``(page_id, pos, label, key, link)`` per result block (``pos`` its order
    in the page; ``label`` the text of its third list item; ``link`` the target of its
    first anchor) plus one row per page with ``pos`` NULL, so pages without results
    are kept.
    """
    elements = elements_of(spark, root, "au_search", parsed)
    sel = F.col("selector")
    scope = (F.when(sel == PAGE_MARK, F.array(F.lit(-1))).when(sel == "result", F.array(F.col("start")))
             .otherwise(F.col("scopes")))
    rows = elements.select("page_id", "selector", "start", "text", F.col("attrs")["href"].alias("href"),
                           F.explode(scope).alias("scope"))
    items = F.array_sort(F.collect_list(F.when(sel == "item", F.struct("start", "text"))))
    groups = rows.groupBy("page_id", "scope").agg(
        F.bool_or(sel == "result").alias("is_result"), F.get(items, 2)["text"].alias("label"),
        F.min_by(F.when(sel == "a", F.col("href")), F.when(sel == "a", F.col("start"))).alias("link"))
    kept = groups.where(F.col("is_result") | (F.col("scope") == -1))
    w = Window.partitionBy("page_id", "is_result").orderBy("scope")
    return kept.select("page_id", F.when(F.col("is_result"), (F.row_number().over(w) - 1).cast("int")).alias("pos"),
                       "label", T.period_key(F.col("label")).alias("key"), "link")


def period_key(spark: SparkSession, root: str) -> DataFrame:
    """University 3 search results' season labels as sortable period keys."""
    results = au_search_results(spark, root)
    return results.where(F.col("pos").isNotNull() & F.col("label").isNotNull()).select("page_id", "pos", "label", "key")


def newest_card(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """For each University 3 search page, the link of the newest result."""
    results = au_search_results(spark, root, parsed)
    has_key = F.col("pos").isNotNull() & F.col("key").isNotNull()
    best = results.groupBy("page_id").agg(
        F.min_by(F.when(has_key, F.struct("link", "key")), F.when(has_key, F.struct(-F.col("key"), F.col("pos"))))
        .alias("best"))
    return best.select("page_id", F.col("best.link").alias("link"), F.col("best.key").alias("period"))


# ---------------------------------------------------------------------------
# University 1 (curriculum cells, card catalogues, course pages)


def itu_programs(els: DataFrame) -> DataFrame:
    """``program, grade, url, pos`` of listed programs; the first link's target tells the grade."""
    blocks = X.numbered(els, "block").select("page_id", "url", "pos", F.lower("text").alias("name"), F.col("start").alias("scope"))
    first_links = (X.of(els, "a").select("page_id", F.explode("scopes").alias("scope"), "start",
                                         F.col("attrs")["href"].alias("href"))
                   .groupBy("page_id", "scope").agg(F.min_by("href", "start").alias("href")))
    grade = T.grade_from_url(F.lower("href"), R.ITU_GRADE_MARKERS)
    return blocks.join(first_links, ["page_id", "scope"], "left").select(
        T.prefixed_program(grade, F.col("name")).alias("program"), grade.alias("grade"), "url", "pos")


def emphasized_cells(spark: SparkSession, root: str) -> DataFrame:
    """University 1 program pages: the first emphasized text of each table cell that has one."""
    return X.emphasized_cells(elements_of(spark, root, "itu_program"), "strong")


def curriculum_names(cells: DataFrame) -> DataFrame:
    blocked = None
    for word in R.ITU_CURRICULUM_BLOCKED:
        c = F.col("text").contains(word)
        blocked = c if blocked is None else blocked | c
    return cells.where(~blocked)


def exclude_containing(spark: SparkSession, root: str) -> DataFrame:
    """University 1 curriculum cells without the blocked words."""
    return curriculum_names(emphasized_cells(spark, root))


def canonical_course_name(spark: SparkSession, root: str) -> DataFrame:
    """University 1 curriculum cells with canonical course names."""
    return emphasized_cells(spark, root).select("page_id", "pos",
                                                T.canonical_course_name(F.col("text")).alias("course"))


def zip_card_fields(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """University 1 catalogue pages: the i-th title, language, programme and link as one card."""
    # Every element row carries its page's URL, so the period is read from the card
    # rows themselves and the parsed pages feed a single branch (parsed once).
    elements = elements_of(spark, root, "itu_cards", parsed).withColumn(
        "period", F.regexp_extract("url", "period=([0-9]+)", 1).try_cast("int"))
    cards = X.zip_fields(elements, {"title": F.col("text"), "language": F.col("text"),
                                    "programme": F.col("text"), "link": F.col("attrs")["href"]}, keep=("period",))
    return cards.select("page_id", "period", "card_pos", "title", "language", "programme", "link")


def not_danish(cards: DataFrame) -> DataFrame:
    return cards.where(~F.coalesce(T.py_rstrip(F.col("language")) == R.ITU_DANISH_LANGUAGE, F.lit(False)))


def exclude_exact(spark: SparkSession, root: str) -> DataFrame:
    """University 1 cards other than those labelled Danish."""
    return not_danish(zip_card_fields(spark, root)).select("page_id", "card_pos", "title", "language")


def parse_card_labels(spark: SparkSession, root: str) -> DataFrame:
    """University 1 card programme labels as program names."""
    return (zip_card_fields(spark, root).where(F.col("programme").isNotNull())
            .select("page_id", "card_pos", T.card_program(F.col("programme")).alias("program")))


def known_cards(cards: DataFrame, programs: DataFrame) -> DataFrame:
    """Cards whose parsed programme is a stored University 1 program."""
    known = programs.where(F.col("university_id") == 1).select("program").distinct()
    return (cards.withColumn("program", T.card_program(F.col("programme")))
            .join(known, "program", "left_semi"))


def keep_known_programs(spark: SparkSession, root: str) -> DataFrame:
    """Non-Danish University 1 cards of a stored program."""
    cards = not_danish(zip_card_fields(spark, root))
    return known_cards(cards, read_table(spark, root, "programs_info")).select("page_id", "card_pos", "program")


def itu_course_texts(spark: SparkSession, root: str, parsed: DataFrame | None = None) -> DataFrame:
    """``(url, description)`` of University 1 course pages: kept sections, no separator, stripped."""
    els = elements_of(spark, root, "itu_course", parsed)
    texts = X.per_page_first(els, "text", T.py_strip(X.section_text(F.col("nodes"), R.ITU_KEEP_HEADINGS,
                                                                     R.ITU_STOP_HEADINGS, "")), "description")
    return pages_of(els).join(texts, "page_id").select("url", "variant", "description")


def latest_period_course(spark: SparkSession, root: str) -> DataFrame:
    """Per University 1 course, the card of the newest period with a non-empty description."""
    cards = known_cards(not_danish(zip_card_fields(spark, root)), read_table(spark, root, "programs_info"))
    texts = (itu_course_texts(spark, root).groupBy("url")
             .agg(F.min_by("description", "variant").alias("description")))
    described = (cards.join(texts.withColumnRenamed("url", "link"), "link")
                 .where(F.col("description").isNotNull() & (F.col("description") != ""))
                 .withColumn("course", T.canonical_course_name(T.card_title(F.col("title")))))
    best = described.groupBy("course").agg(
        F.min_by(F.struct("period", "program", "description"),
                 F.struct(-F.col("period"), F.col("page_id"), F.col("card_pos"))).alias("b"))
    return best.select("course", "b.period", "b.program", "b.description")


def augment_curriculum(spark: SparkSession, root: str) -> DataFrame:
    """A University 1 program's stored courses plus catalogued courses listed on its page."""
    els = elements_of(spark, root, "itu_program")
    cells = curriculum_names(X.emphasized_cells(els, "strong"))
    pages = pages_of(els).select("page_id", F.regexp_extract("url", "([^/]*)/?$", 1).alias("slug"))
    programs = (read_table(spark, root, "programs_info").where(F.col("university_id") == 1)
                .select("program", T.slug(F.col("program")).alias("slug")).distinct())
    page_program = pages.join(programs, "slug").select("page_id", "program")
    bridge = read_table(spark, root, "programs_courses").where(F.col("university_id") == 1)
    own = bridge.join(page_program.select("program").distinct(), "program").select("program", "course")
    catalogued = (read_table(spark, root, "courses_info").where(F.col("university_id") == 1)
                  .select("course").distinct())
    listed = (cells.join(page_program, "page_id")
              .select("program", T.canonical_course_name(F.col("text")).alias("course"))
              .join(catalogued, "course", "left_semi")
              .join(own.distinct(), ["program", "course"], "left_anti"))
    return (own.withColumn("source", F.lit("own"))
            .unionByName(listed.select("program", "course", F.lit("page").alias("source"))))
