"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from curricula.llm.exact import drop_exact_copies
from curricula.llm.mixing import mixed_documents
from curricula.llm.packing import default_vocabulary, packed_in_order
from curricula.llm.quality import keep_good, read_labels
from curricula.llm.setsketch import drop_near_copies
from curricula.llm.tables import read_documents
from curricula.session import shared_dir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return keep_good(docs, read_labels(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each exact text."""
    return drop_exact_copies(docs)


def near_deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, which share four fifths of their shingles or more."""
    return drop_near_copies(docs, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, repeated as their source's target asks."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their places in training sequences, which keep the order of the mix."""
    return packed_in_order(docs, default_vocabulary())


STAGES = [
    ("quality classifier", filter_quality),
    ("exact dedup", deduplicate),
    ("near dedup", near_deduplicate),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's table is written to the shared folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
