"""Readers for the stored tables, always with their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curricula.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the declared schema of ``name``.

    Passing the schema keeps types fixed (no inference from files or partition
    paths) and lets the scan prune to the columns a job uses.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``<root>/<name>.parquet`` as a stream of its files.

    A streamed path must be a folder or a pattern; the pattern fits the one name, so a
    table may be a folder of files or a single file.
    """
    path = table_path(root, name)
    return spark.readStream.schema(TABLES[name]).parquet(f"{path[:-1]}[{path[-1]}]")


def successful_fetches(pages: DataFrame) -> DataFrame:
    """Fetches that returned a page: status 200 and a body."""
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull())


def latest_fetch_ids(pages: DataFrame) -> DataFrame:
    """``(url, variant, page_id)`` of the latest successful fetch of each URL and variant.

    Only narrow columns take part (the page body never enters this shuffle), and
    the aggregate combines map-side. Ties on ``fetched_at`` go to the larger id.
    """
    ok = successful_fetches(pages).select("url", "variant", "fetched_at", "page_id")
    return ok.groupBy("url", "variant").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest successful fetch of each ``(url, variant)``, all columns kept."""
    ok = successful_fetches(pages)
    return ok.join(latest_fetch_ids(pages).select("page_id"), "page_id", "left_semi")


def scan_pages(spark: SparkSession, root: str) -> DataFrame:
    """Stored pages under ``root``: one row per URL and variant, the latest good fetch.

    URLs compare exactly, so a trailing slash names another page. Truncated bodies
    are kept as they are.
    """
    pages = read_table(spark, root, "site_pages")
    return latest_pages(pages).select(
        "page_id", "university_id", "url", "variant", "fetched_at", "html")
