"""Jobs that compare the fetches of each page over time: changed words, changed layout, pages that stopped loading."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curricula.operators.edits import word_changes
from curricula.operators.html import ship_package, visible_text
from curricula.operators.numbering import number_rows
from curricula.plans.crawl import page_history
from curricula.session import shared_dir
from curricula.sources.tables import read_table, stream_table, successful_fetches

CHANGES = "array<struct<at: int, removed: array<string>, added: array<string>>>"
ELEMENT = "struct<tag: string, id: string, class: string>"


def page_changes(spark: SparkSession, root: str) -> DataFrame:
    """``url, variant, version, page_id, n_removed, n_added, changes``: the words that each new version of a page changed.

    ``changes`` lists the fewest edits that turn the text before into the new one: the word
    position ``at`` in the old text, and the words removed and added there. Only pages with
    more than one version are read for their text, and each of these fetches once.
    """
    shared_dir(spark)
    key = ["url", "variant", "version"]
    history = page_history(spark, root).select(*key, "page_id")
    before = F.lag("page_id").over(Window.partitionBy("url", "variant").orderBy("version"))
    pairs = history.withColumn("before", before).where("before is not null").checkpoint()
    wanted = pairs.select(*key, F.col("page_id").alias("new_id"), F.inline(F.array(
        F.struct(F.lit(True).alias("is_new"), "page_id"), F.struct(F.lit(False).alias("is_new"), F.col("before").alias("page_id")))))
    fetches = read_table(spark, root, "site_pages").select("page_id", "html").join(wanted.select("page_id").distinct(), "page_id", "left_semi")
    text = F.pandas_udf(lambda html: html.map(visible_text), "string")
    texts = fetches.select("page_id", text("html").alias("text"))
    both = (wanted.join(texts, "page_id").groupBy(*key, F.col("new_id").alias("page_id"))
            .agg(F.max(F.when(~F.col("is_new"), F.col("text"))).alias("old"), F.max(F.when(F.col("is_new"), F.col("text"))).alias("new")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns=["old", "new"]).assign(changes=[word_changes(a, b) for a, b in zip(batch["old"], batch["new"])])
    changed = both.mapInPandas(compare, f"url string, variant int, version int, page_id bigint, changes {CHANGES}")

    def words(part: str):
        return F.aggregate("changes", F.lit(0).cast("bigint"), lambda n, c: n + F.size(c[part]))
    return changed.select(*key, "page_id", words("removed").alias("n_removed"), words("added").alias("n_added"), "changes")


class _Elements(HTMLParser):
    """The distinct (tag, id, class) of a page's start tags; a tag that the page's end cuts off is never handed over."""

    def __init__(self):
        super().__init__()
        self.found: set[tuple[str, str, str]] = set()

    def handle_starttag(self, tag, attrs):
        first: dict[str, str] = {}
        for name, value in attrs:
            first.setdefault(name, value or "")
        classes = sorted(set(first.get("class", "").split()), key=str.encode)
        self.found.add((tag, first.get("id", ""), " ".join(classes)))


def page_elements(html: str) -> list[dict]:
    """The distinct kinds of elements of a page, without those in comments, scripts and styles."""
    reader = _Elements()
    reader.feed(html)
    return [dict(zip(("tag", "id", "class"), e)) for e in sorted(reader.found)]


def layout_drift(spark: SparkSession, root: str) -> DataFrame:
    """``university_id, tag, id, class, n_kept, n_lost, n_gained, last_lost``: elements that came to or left each site's pages.

    Each good fetch is compared with the page's fetch before: ``n_kept`` pairs have the element
    in both, ``n_lost`` only in the earlier and ``n_gained`` only in the later one. ``last_lost`` is
    when an element was last found missing. Fetches are numbered and meet their predecessor
    by number, so a page that is fetched very often is spread over all tasks.
    """
    ship_package(spark)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="html").assign(elements=[page_elements(h) for h in batch["html"]])
    columns = ["university_id", "url", "variant", "fetched_at", "page_id"]
    fetches = (successful_fetches(read_table(spark, root, "site_pages")).select(*columns, "html")
               .mapInPandas(read, f"university_id bigint, url string, variant int, fetched_at timestamp, page_id bigint, elements array<{ELEMENT}>"))
    fetches = number_rows(fetches, ["url", "variant"], ["fetched_at", "page_id"], "n", materialize=True)
    before = fetches.select("url", "variant", (F.col("n") + 1).alias("n"), F.col("elements").alias("before"))

    def marked(elements, state: str):
        return F.transform(elements, lambda e: F.struct(e.alias("e"), F.lit(state).alias("state")))
    states = F.concat(marked(F.array_intersect("elements", "before"), "kept"), marked(F.array_except("before", "elements"), "lost"),
                      marked(F.array_except("elements", "before"), "gained"))
    found = fetches.join(before, ["url", "variant", "n"]).select("university_id", "fetched_at", F.inline(states))
    return (found.groupBy("university_id", "e.tag", "e.id", "e.class")
            .agg(*[F.count_if(F.col("state") == s).alias(f"n_{s}") for s in ("kept", "lost", "gained")],
                 F.max(F.when(F.col("state") == "lost", F.col("fetched_at"))).alias("last_lost")))


def fetch_log(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """``url, variant, fetch, ok, status`` of all stored fetches, kept under ``folder``.

    A stream reads the page files that arrived since the last run and appends their fetches,
    without page bodies; its progress is kept beside them, so a file is never read twice.
    """
    pages = stream_table(spark, root, "site_pages")
    ok = F.coalesce((F.col("status") == 200) & F.col("html").isNotNull(), F.lit(False))
    rows = pages.select("url", "variant", F.struct("fetched_at", "page_id").alias("fetch"), ok.alias("ok"), "status")
    (rows.writeStream.format("parquet").option("path", f"{folder}/fetches").option("checkpointLocation", f"{folder}/progress")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(rows.schema).parquet(f"{folder}/fetches")


def vanished_pages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """``url, variant, last_page_id, last_seen, failing_since, n_failures, last_status``: pages that loaded once and now fail.

    Fetches count in the order of their time, whatever the order in which they arrive: a late
    one may move a page's last success, or add to the failures after it. ``folder`` holds the log
    of fetches between runs; by default it is a folder of this crawl below the shared one.
    """
    folder = folder or f"{shared_dir(spark)}/fetch-log-{hashlib.sha256(root.encode()).hexdigest()[:16]}"
    fetches = fetch_log(spark, root, folder)
    key = ["url", "variant"]
    seen = fetches.where("ok").groupBy(*key).agg(F.max("fetch").alias("last"))
    return (fetches.join(seen, key).where("fetch > last").groupBy(*key)
            .agg(F.max("last").alias("last"), F.min("fetch").alias("since"), F.count("*").alias("n_failures"), F.max_by("status", "fetch").alias("last_status"))
            .select(*key, F.col("last.page_id").alias("last_page_id"), F.col("last.fetched_at").alias("last_seen"),
                    F.col("since.fetched_at").alias("failing_since"), "n_failures", "last_status"))
