"""Table-to-table extraction over element rows (see ``curricula.operators.html``).

Positions, "first element", "inside", "next element" and text assembly are all
native DataFrame operations on the narrow element rows, partitioned by page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curricula.functions.text import collapse_spaces


def of(elements: DataFrame, selector: str) -> DataFrame:
    return elements.where(F.col("selector") == selector)


def numbered(elements: DataFrame, selector: str, by: Sequence[str] = ("page_id",)) -> DataFrame:
    """Matches of ``selector`` with ``pos``: 0-based document order within ``by``."""
    w = Window.partitionBy(*by).orderBy("start")
    return of(elements, selector).withColumn("pos", (F.row_number().over(w) - 1).cast("int"))


def first_of(elements: DataFrame, selector: str, nth: int = 1) -> DataFrame:
    """The ``nth`` (1-based) match of ``selector`` in each page, by document order."""
    w = Window.partitionBy("page_id").orderBy("start")
    return (of(elements, selector).withColumn("_n", F.row_number().over(w))
            .where(F.col("_n") == nth).drop("_n"))


def links(elements: DataFrame, selector: str = "link") -> DataFrame:
    """``(page_id, pos, text, href, abs_href, start)`` of anchors, in document order.

    ``text`` has white-space runs turned into one space and is trimmed.
    """
    return (numbered(elements, selector)
            .select("page_id", "pos", collapse_spaces(F.col("text")).alias("text"),
                    F.col("attrs")["href"].alias("href"), "abs_href", "start"))


def inside_first(elements: DataFrame, container: str, item: str) -> DataFrame:
    """Matches of ``item`` (a scoped selector) inside the first ``container`` of each page."""
    firsts = first_of(elements, container).select("page_id", F.col("start").alias("_scope"))
    return (of(elements, item).join(firsts, "page_id")
            .where(F.array_contains("scopes", F.col("_scope"))).drop("_scope"))


def joined_nodes(nodes: Column) -> Column:
    """Every node's text followed by one space, concatenated."""
    return F.array_join(F.transform(nodes, lambda x: F.concat(x["text"], F.lit(" "))), "")


def section_text(nodes: Column, keep: Sequence[str], stop: Sequence[str], suffix: str = " ") -> Column:
    """Nodes after a kept heading, up to the next kept or stop heading.

    Headings match whole nodes exactly and are not emitted; other headings are body
    text. Each emitted node is followed by ``suffix``.
    """
    keep_arr = F.array(*[F.lit(k) for k in keep])
    stop_arr = F.array(*[F.lit(s) for s in stop])
    init = F.struct(F.lit(False).alias("on"), F.lit("").alias("out"))

    def step(acc, x):
        t = x["text"]
        is_keep = F.array_contains(keep_arr, t)
        is_stop = F.array_contains(stop_arr, t)
        on = F.when(is_keep, F.lit(True)).when(is_stop, F.lit(False)).otherwise(acc["on"])
        out = F.when(~is_keep & ~is_stop & acc["on"], F.concat(acc["out"], t, F.lit(suffix))).otherwise(acc["out"])
        return F.struct(on.alias("on"), out.alias("out"))
    return F.aggregate(nodes, init, step, lambda acc: acc["out"])


def per_page_first(elements: DataFrame, selector: str, value: Column, name: str) -> DataFrame:
    """``(page_id, name)``: ``value`` of the first match of ``selector`` in each page."""
    return (of(elements, selector).groupBy("page_id")
            .agg(F.min_by(value, F.col("start")).alias(name)))


def next_value_text(elements: DataFrame, label: str, value: str) -> DataFrame:
    """Label matches with the text of the next ``value`` match in document order.

    ``value`` elements are looked up after the label's start tag, so a value nested
    in the label counts, as does one that is not a sibling.
    """
    both = of(elements, label).select("page_id", "start", "text", F.lit(True).alias("is_label"),
                                      F.lit(None).cast("string").alias("value_text"))
    both = both.unionByName(of(elements, value).select("page_id", "start", F.lit(None).cast("string").alias("text"),
                                                       F.lit(False).alias("is_label"),
                                                       F.col("text").alias("value_text")))
    w = (Window.partitionBy("page_id").orderBy(F.col("start").desc(), F.col("is_label").desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    return (both.withColumn("next_value", F.last("value_text", ignorenulls=True).over(w))
            .where("is_label").select("page_id", "start", "text", "next_value"))


def ordered_join(parts_df: DataFrame, keys: Sequence[str], order: str, text: str, suffix: str = " ") -> DataFrame:
    """Per ``keys`` group, ``text`` values in ``order`` each followed by ``suffix``, concatenated."""
    parts = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(text).alias("t"))))
    return parts_df.groupBy(*keys).agg(
        F.array_join(F.transform(parts, lambda x: F.concat(x["t"], F.lit(suffix))), "").alias(text))


def cells_of_rows(elements: DataFrame, row_sel: str, cell_sel: str) -> DataFrame:
    """Cells (``cell_sel``, scoped to rows) with their row's start and 0-based index in it."""
    cells = of(elements, cell_sel).select("page_id", "start", "text", F.explode("scopes").alias("row_start"))
    w = Window.partitionBy("page_id", "row_start").orderBy("start")
    return cells.withColumn("cell_index", (F.row_number().over(w) - 1).cast("int"))


def table_rows(elements: DataFrame, row_sel: str, cell_sel: str, name_index: int) -> DataFrame:
    """Per table row: lower-cased cell ``name_index`` and the URL inside its click handler.

    The URL is the ``onclick`` value without its first 13 and last 12 characters.
    """
    rows = numbered(elements, row_sel).select("page_id", "pos", F.col("start").alias("row_start"),
                                                F.col("attrs")["onclick"].alias("onclick"))
    cells = (cells_of_rows(elements, row_sel, cell_sel).where(F.col("cell_index") == name_index)
             .groupBy("page_id", "row_start").agg(F.min_by("text", "start").alias("cell")))
    onclick = F.col("onclick")
    url = F.substring(onclick, 14, F.greatest(F.length(onclick) - 25, F.lit(0)))
    return (rows.join(cells, ["page_id", "row_start"], "left")
            .select("page_id", "pos", F.lower("cell").alias("course"), url.alias("url")))


def emphasized_cells(elements: DataFrame, strong_sel: str) -> DataFrame:
    """Text of the first emphasized element in each cell that has one; ``pos`` orders cells."""
    firsts = (of(elements, strong_sel).select("page_id", "start", "text", F.explode("scopes").alias("cell_start"))
              .groupBy("page_id", "cell_start").agg(F.min_by("text", "start").alias("text")))
    w = Window.partitionBy("page_id").orderBy("cell_start")
    return firsts.select("page_id", (F.row_number().over(w) - 1).cast("int").alias("pos"), "text")


def zip_fields(elements: DataFrame, fields: dict[str, Column], keep: Sequence[str] = ()) -> DataFrame:
    """Pair the i-th match of each field selector per page into one record (``card_pos``).

    ``fields`` maps a selector name to the value taken from it; a shorter list gives
    NULL in the longer lists' positions. ``keep`` names columns that are constant
    within a page and are carried into the records.
    """
    names = list(fields)
    w = Window.partitionBy("page_id", "selector").orderBy("start")
    value = None
    for name, col in fields.items():
        value = F.when(F.col("selector") == name, col) if value is None else value.when(F.col("selector") == name, col)
    rows = (elements.where(F.col("selector").isin(names))
            .select("page_id", *keep, "selector", (F.row_number().over(w) - 1).cast("int").alias("card_pos"),
                    value.alias("value")))
    return rows.groupBy("page_id", *keep, "card_pos").agg(
        *[F.max(F.when(F.col("selector") == n, F.col("value"))).alias(n) for n in names])


def inline_blocks(nodes: Column, skip_marker: str, stop_marker: str) -> Column:
    """Text after a block's first node: skip nodes containing ``skip_marker``, stop at the
    first other one containing ``stop_marker``; each kept node is followed by a space."""
    init = F.struct(F.lit(False).alias("done"), F.lit("").alias("out"))

    def step(acc, x):
        t = x["text"]
        skip = t.contains(skip_marker)
        stop = acc["done"] | (t.contains(stop_marker) & ~skip)
        out = F.when(~stop & ~skip, F.concat(acc["out"], t, F.lit(" "))).otherwise(acc["out"])
        return F.struct(stop.alias("done"), out.alias("out"))
    return F.aggregate(F.slice(nodes, 2, 1 << 30), init, step, lambda acc: acc["out"])
