"""Reading the corpus tables and running Python stages over their texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curricula.operators.html import ship_package
from curricula.sources.tables import table_path

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS = "doc_id bigint, quality int, toxic int"
PAGES = "page_id bigint, url string, html string"
CONVERSATIONS = "conv_id bigint, turn bigint, role string, text string"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(table_path(root, "documents"))


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package importable on the Python workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def apart(grouped: DataFrame, *keys: str) -> DataFrame:
    """Deal the rows of an aggregate by ``keys`` anew before they are joined on those keys.

    A join reuses the shuffle of an aggregate below it, and then all rows of a frequent
    key on the other side meet in one task. With a shuffle of its own on both sides,
    adaptive execution splits such a key over several tasks.
    """
    return grouped.repartition(F.xxhash64(*keys))
