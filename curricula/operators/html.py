"""Element extraction from stored HTML: the only per-page Python stage.

Each page is parsed once, inside ``mapInArrow``, by the standard library's tolerant
parser. Only elements matching one of the named selectors are emitted, as narrow
rows (``curricula.schemas.ELEMENTS``); every later step (positions, containment,
"next element", joins) is a native DataFrame operation on those rows.

Parsing rules:

* Tags nest as written. An unclosed element closes when an ancestor closes or at
  the end of the document; an end tag with no open element of that name is ignored.
  Void elements (``br``, ``img``...) never contain anything.
* Nothing inside comments or ``script``/``style`` bodies is parsed as markup.
* ``text`` is the element's text content: its character data without comments or
  script/style bodies. ``nodes`` is every maximal run of character data inside it,
  in document order and with entities decoded, including white-space-only runs,
  comments (kind ``comment``) and script/style bodies (kind ``script``).
* ``abs_href`` is the ``href`` attribute resolved against the page URL.
"""

from __future__ import annotations

import os
import zipfile
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from curricula.schemas import LAYOUT_ELEMENTS, PAGE_MARK

VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                       "param", "source", "track", "wbr"})
RAW_TEXT_TAGS = frozenset({"script", "style"})
# What a head may hold; any other element ends it.
HEAD_TAGS = frozenset({"title", "meta", "link", "base", "script", "style", "noscript", "template"})


@dataclass(frozen=True)
class Step:
    """One simple selector: all given conditions must hold.

    ``class_attr`` compares the whole class attribute; ``classes`` requires each
    listed class in the element's class set; ``attrs`` pairs require the attribute
    to be present (value ``None``) or equal.
    """
    tag: str | None = None
    class_attr: str | None = None
    classes: tuple[str, ...] = ()
    id: str | None = None
    attrs: tuple[tuple[str, str | None], ...] = ()

    def matches(self, tag: str, attrs: Mapping[str, str | None]) -> bool:
        if self.tag is not None and tag != self.tag:
            return False
        if self.id is not None and attrs.get("id") != self.id:
            return False
        cls = attrs.get("class")
        if self.class_attr is not None and cls != self.class_attr:
            return False
        if self.classes:
            have = set((cls or "").split())
            if not all(c in have for c in self.classes):
                return False
        for name, value in self.attrs:
            if name not in attrs or (value is not None and attrs[name] != value):
                return False
        return True


@dataclass(frozen=True)
class Selector:
    """A descendant chain of steps; the last one matches the emitted element.

    ``nodes`` asks for the element's text-node list as well as its text; ``scope``
    names the step whose matching ancestors are reported in ``scopes``. With ``after``,
    only the first match behind each match of that other selector is emitted.
    """
    steps: tuple[Step, ...]
    nodes: bool = False
    scope: int = 0
    after: "Selector | None" = None
    scoped: bool = field(default=False)

    def __post_init__(self):
        object.__setattr__(self, "scoped", len(self.steps) > 1)


def select(*steps: Step, nodes: bool = False, scope: int = 0, after: Selector | None = None) -> Selector:
    return Selector(tuple(steps), nodes=nodes, scope=scope, after=after)


class _Open:
    __slots__ = ("tag", "attrs", "start", "records")

    def __init__(self, tag, attrs, start, records):
        self.tag, self.attrs, self.start, self.records = tag, attrs, start, records


# Element rows, and characters of the pages they are from, that a task holds before it hands them on.
ROWS_PER_FRAME, CHARS_PER_FRAME = 5_000, 2_000_000


class _PageParser(HTMLParser):
    def __init__(self, page_id: int, url: str | None, selectors: list[tuple[str, Selector]]):
        super().__init__(convert_charrefs=True)
        self.page_id, self.url, self.selectors = page_id, url, selectors
        self.stack: list[_Open] = []
        self.active: list[dict] = []
        self.count = 0
        self.in_run = False  # the last thing read was character data
        self.due: set[Selector] = set()  # selectors whose next match follows what they wait for
        self.rows: list[dict] = []

    def _match(self, tag: str, attrs: dict) -> list[dict]:
        found, matched = [], set()
        for name, sel in self.selectors:
            if sel.after is not None and sel not in self.due:
                continue
            steps = sel.steps
            if not steps[-1].matches(tag, attrs):
                continue
            scopes: list[int] = []
            if sel.scoped:
                # Standard descendant matching: earlier steps on ancestors, nearest first.
                i = len(steps) - 2
                for anc in reversed(self.stack):
                    if i >= 0 and steps[i].matches(anc.tag, anc.attrs):
                        i -= 1
                    if steps[sel.scope].matches(anc.tag, anc.attrs):
                        scopes.append(anc.start)
                if i >= 0:
                    continue
                scopes.reverse()
            matched.add(sel)
            href = attrs.get("href")
            abs_href = None
            if href is not None:
                try:
                    abs_href = urljoin(self.url or "", href)
                except ValueError:
                    abs_href = None
            found.append({"page_id": self.page_id, "selector": name, "start": self.count, "stop": self.count,
                          "tag": tag, "attrs": {k: v for k, v in attrs.items() if v is not None},
                          "abs_href": abs_href, "_text": [], "_nodes": [] if sel.nodes else None,
                          "scopes": scopes if sel.scoped else None})
        if matched:
            self.due -= matched
            self.due |= {sel for _, sel in self.selectors if sel.after in matched}
        return found

    def _finish(self, record: dict, stop: int) -> None:
        record["stop"] = stop
        record["text"] = "".join(record.pop("_text"))
        nodes = record.pop("_nodes")
        record["nodes"] = [{"kind": k, "text": t} for k, t in nodes] if nodes is not None else None
        self.rows.append(record)

    def handle_starttag(self, tag, attrs):
        self.in_run = False
        amap: dict[str, str | None] = {}
        for k, v in attrs:
            amap.setdefault(k, v)
        records = self._match(tag, amap)
        self.count += 1
        if tag in VOID_TAGS:
            for r in records:
                self._finish(r, self.count - 1)
            return
        self.stack.append(_Open(tag, amap, self.count - 1, records))
        self.active.extend(records)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self.in_run = False
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth].tag == tag:
                while len(self.stack) > depth:
                    self._pop()
                return

    def _pop(self) -> None:
        el = self.stack.pop()
        if el.records:
            del self.active[len(self.active) - len(el.records):]
            for r in el.records:
                self._finish(r, self.count - 1)

    def handle_data(self, data):
        if not self.active:
            return
        raw = bool(self.stack) and self.stack[-1].tag in RAW_TEXT_TAGS
        # The parser hands over a run in parts at a bare "<"; they are one node.
        same, self.in_run = self.in_run, True
        for r in self.active:
            if not raw:
                r["_text"].append(data)
            if r["_nodes"] and same:
                kind, text = r["_nodes"][-1]
                r["_nodes"][-1] = (kind, text + data)
            elif r["_nodes"] is not None:
                r["_nodes"].append(("script" if raw else "text", data))

    def handle_comment(self, data):
        self.in_run = False
        for r in self.active:
            if r["_nodes"] is not None:
                r["_nodes"].append(("comment", data))

    def finish(self) -> list[dict]:
        try:
            self.close()
        except Exception:
            pass
        while self.stack:
            self._pop()
        return self.rows


def parse_page(page_id: int, url: str | None, html: str | None,
               selectors: list[tuple[str, Selector]]) -> list[dict]:
    """Matched elements of one page as dicts shaped like ``ELEMENTS`` rows."""
    if html is None:
        return []
    parser = _PageParser(page_id, url, selectors)
    try:
        parser.feed(html)
    except Exception:
        # A page the parser cannot continue on keeps what was read before the fault.
        pass
    return parser.finish()


class _TextReader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hidden: str | None = None  # the open element whose text does not show
        self.parts: list[str] = []

    def handle_starttag(self, tag, attrs):
        if self.hidden == "head" and tag not in HEAD_TAGS:
            self.hidden = None
        if self.hidden is None and (tag == "head" or tag in RAW_TEXT_TAGS):
            self.hidden = tag

    def handle_endtag(self, tag):
        if tag == self.hidden:
            self.hidden = None

    def handle_data(self, data):
        if self.hidden is None:
            self.parts.append(data)


def visible_text(html: str) -> str:
    """A page's text outside head, scripts, styles and comments, white-space runs as one space.

    A tag or comment that the end of the page cuts off is no text.
    """
    reader = _TextReader()
    reader.feed(html)
    if not reader.rawdata.startswith("<"):
        reader.close()
    return " ".join("".join(reader.parts).split())


def parse_batches(layouts: dict[str, Mapping[str, Selector]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns Arrow batches of pages into batches of their element rows, with few pages in memory at a time."""
    schema = to_arrow_schema(LAYOUT_ELEMENTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []
        size = 0
        for batch in batches:
            batch = batch.set_column(batch.schema.get_field_index("fetched_at"), "fetched_at", batch["fetched_at"].cast("int64"))
            # Page bodies stay in the Arrow batch; one at a time becomes a Python string.
            for i in range(batch.num_rows):
                page = {name: batch[name][i].as_py() for name in batch.schema.names}
                if page["html"] is None:
                    continue
                ident = {name: page[name] for name in ("url", "variant", "fetched_at")}
                rows += [{"page_id": page["page_id"], "layout": layout, "selector": PAGE_MARK, "start": -1, "stop": -1, **ident}
                         for layout in page["layouts"]]
                selectors = [((layout, name), sel) for layout in page["layouts"] for name, sel in layouts[layout].items()]
                for row in parse_page(page["page_id"], page["url"], page["html"], selectors):
                    row["layout"], row["selector"] = row["selector"]
                    row["attrs"] = list(row["attrs"].items())
                    row.update(ident)
                    rows.append(row)
                size += len(page["html"])
                if len(rows) >= ROWS_PER_FRAME or size >= CHARS_PER_FRAME:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            # Not kept while the next one is read.
            del batch
        yield pa.RecordBatch.from_pylist(rows, schema)
    return run


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers, once per Spark context."""
    sc = spark.sparkContext
    if getattr(sc, "_curricula_shipped", False):
        return
    from pyspark import SparkFiles
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    target = os.path.join(SparkFiles.getRootDirectory(), "curricula_pkg.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    sc._curricula_shipped = True


def extract_layouts(pages: DataFrame, layouts: Mapping[str, Mapping[str, Selector]]) -> DataFrame:
    """Element rows of pages of several layouts, with a ``layout`` column.

    ``pages`` has a column ``layouts`` with the names of the layouts to read on each page.
    A page is parsed once however many there are.
    """
    ship_package(pages.sparkSession)
    cols = set(pages.columns)
    todo = pages.select("page_id", "url",
                        F.col("variant") if "variant" in cols else F.lit(0).alias("variant"),
                        F.col("fetched_at") if "fetched_at" in cols else F.lit(None).cast("timestamp").alias("fetched_at"),
                        "html", "layouts")
    return todo.mapInArrow(parse_batches(dict(layouts)), LAYOUT_ELEMENTS)


def extract_elements(pages: DataFrame, selectors: Mapping[str, Selector]) -> DataFrame:
    """Rows of every element of ``pages`` that matches a named selector.

    Each parsed page also yields one marker row (selector ``PAGE_MARK``) with its
    URL, variant and fetch time, so later steps know every page that was read, also
    those where nothing matched, without reading the bodies again.

    ``pages`` needs ``page_id``, ``url`` and ``html``; filter and prune it first, as
    filters do not pass through the Python stage. Pages are parsed where they are
    read, so their bodies never shuffle.
    """
    return extract_layouts(pages.withColumn("layouts", F.array(F.lit("page"))), {"page": selectors}).drop("layout")
