"""A quality classifier: regularised quadratic discriminant analysis of document statistics.

Each class of labelled documents is a normal distribution of a few transformed
statistics. Its covariance is shrunk towards the pooled one and that one's diagonal; a
document's score is the posterior probability of the good class, from the difference
of the two log-densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curricula.llm.tables import LABELS, map_batches, read_documents
from curricula.llm.words import bytes_per_text, mix, per_text, pieces, repeated_words, split_words, table_of
from curricula.session import shared_dir
from curricula.sources.tables import table_path

THRESHOLD = 0.3
HELD_OUT_FOLDS = 5
# Weight of the pooled covariance in each class, and of its diagonal in the pooled one.
POOLED, DIAGONAL, RIDGE = 0.1, 0.1, 1e-3

STATISTICS = ("words", "word length", "punctuation", "symbols", "capitals", "digits", "distinct words", "repeated words",
              "words a line", "single characters")

_UPPER = table_of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = table_of("0123456789")
_SYMBOL = table_of("#*$%&|<>")
_PUNCTUATION = table_of("!\"'()+,-./:;=?@[\\]^_`{}~")
_BREAK = table_of("\n")


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text; all are defined for empty texts."""
    words = split_words(texts)
    codes, n = words.codes(), words.counts
    sizes = words.ends - words.begins
    held = np.maximum(per_text(words, sizes), 1)
    owner = words.owner
    seen = np.unique(codes + mix(owner.astype(np.uint64) + np.uint64(1)), return_index=True)[1]
    distinct = np.bincount(owner[seen], minlength=len(n))
    some = np.maximum(n, 1)
    share = [bytes_per_text(words, t) / held for t in (_PUNCTUATION, _SYMBOL, _UPPER, _DIGIT)]
    return np.stack([
        np.log1p(n), np.log(held / some), *(np.sqrt(s) for s in share), np.log1p(n) - np.log1p(distinct),
        np.sqrt(repeated_words(words, codes) / some), np.log1p(n / (1 + bytes_per_text(words, _BREAK))),
        np.sqrt(per_text(words, sizes == 1) / some)], axis=1)


@dataclass
class Discriminant:
    """Class means, inverse Cholesky factors of the class covariances, and log priors with their determinants."""

    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of class 1, between 0 and 1."""
        logs = [o - 0.5 * np.square((x - m) @ w.T).sum(axis=1) for m, w, o in zip(self.means, self.whiten, self.offsets)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit_discriminant(rows: DataFrame) -> Discriminant:
    """Fit on all ``rows`` (``x array<double>``, ``label`` 0 or 1).

    Counts, sums and products are aggregated on the cluster; two rows reach the driver.
    A class without rows takes the pooled mean, and without any rows every score is 0.5.
    """
    d = len(STATISTICS)
    upper = [(i, j) for i in range(d) for j in range(i, d)]
    moments = [F.sum(F.col("x")[i]) for i in range(d)] + [F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in upper]
    n, sums, products = np.zeros(2), np.zeros((2, d)), np.zeros((2, d, d))
    for row in rows.where("label in (0, 1)").groupBy("label").agg(F.count("*"), *moments).collect():
        c = row[0]
        n[c], sums[c] = row[1], row[2:2 + d]
        for (i, j), value in zip(upper, row[2 + d:]):
            products[c, i, j] = products[c, j, i] = value
    total = max(n.sum(), 1)
    means = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], sums.sum(axis=0) / total)
    scatter = [products[c] - n[c] * np.outer(means[c], means[c]) for c in (0, 1)]
    pooled = (scatter[0] + scatter[1]) / total
    pooled = (1 - DIAGONAL) * pooled + DIAGONAL * np.diag(np.diag(pooled))
    factors = [np.linalg.cholesky((1 - POOLED) * scatter[c] / max(n[c], 1) + POOLED * pooled + RIDGE * np.eye(d)) for c in (0, 1)]
    offsets = [np.log((n[c] + 1) / (total + 2)) - np.log(np.diag(factors[c])).sum() for c in (0, 1)]
    if not n.sum():
        offsets = [0.0, 0.0]
    return Discriminant(means, np.stack([np.linalg.inv(f) for f in factors]), np.array(offsets))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text"):
            x = statistics(part.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)), pa.array(x.reshape(-1)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "x"])


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is left out of the fit; false without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(False))


def _fit(measured: DataFrame, labels: DataFrame) -> Discriminant:
    known = labels.select("doc_id", F.col("quality").alias("label")).where(~held_out())
    return fit_discriminant(measured.join(known, "doc_id"))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, others ignored); held-out
    documents' labels are not used. Null texts score as empty ones.
    """
    shared_dir(docs.sparkSession)
    measured = map_batches(docs.select("doc_id", "text"), _measure, "doc_id bigint, x array<double>").checkpoint()
    model = _fit(measured, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], ["doc_id", "score"])

    scores = map_batches(measured, run, "doc_id bigint, score double")
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that the classifier rejects; texts are filtered where they are read.

    Null texts are judged as empty ones, and rows without an id like any other.
    """
    measured = map_batches(docs.select("doc_id", "text"), _measure, "doc_id bigint, x array<double>")
    model = _fit(measured, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                yield part.filter(pa.array(model.score(statistics(part.column("text"))) >= THRESHOLD))

    return map_batches(docs, run, docs.schema)


def read_labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LABELS).parquet(table_path(root, "labels"))


def score_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of the stored documents, learnt from the stored labels."""
    return score_quality(read_documents(spark, root), read_labels(spark, root))
