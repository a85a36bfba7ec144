"""Quality rules with the frequency of lines across documents.

Lines such as menus, notices and slogans recur in many documents of a host. Each
line is normalised (A-Z lower-cased, white space ignored) and hashed, and the distinct
documents that hold it are counted per host. Lines above the limits are taken out, and
documents that lose most of their words with them are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curricula.llm.tables import apart, map_batches, read_documents
from curricula.llm.words import (LETTERS_OF_WORDS, Words, bytes_per_text, mix, pieces, repeated_words, split_words,
                                 table_of)
from curricula.session import shared_dir

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A line is too frequent in this many distinct documents of its host, however large the host is.
MIN_DOCUMENTS = 20
# A document is depleted when frequent lines hold more than this share of its words.
MAX_REMOVED_SHARE = 0.5
# Frequent lines that are sent to all tasks at most, at eight bytes each.
SENT_LINES = 2_000_000
SYMBOLS = "#*$%&|<>"

CLEANED = ("doc_id bigint, text string, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
           "n_repeat_words bigint, n_frequent_words bigint")


def line_codes(words: Words, codes: np.ndarray, hosts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line with a word: a hash of its host and word sequence, its number of words and its text."""
    breaks = np.searchsorted(np.flatnonzero(words.data == 10), words.begins)
    owner = words.owner
    new = np.ones(len(codes), bool)
    new[1:] = (breaks[1:] != breaks[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(new)
    if not len(starts):
        return codes[:0], starts, starts
    sizes = np.diff(np.append(starts, len(codes)))
    place = np.arange(len(codes)) - np.repeat(starts, sizes)
    lines = np.add.reduceat(mix(codes + mix(place.astype(np.uint64) + np.uint64(1))), starts)
    return mix(lines + mix(hosts[owner[starts]])), sizes, owner[starts]


def _repeated_lines(text: str | None) -> int:
    lines = [x for x in (text or "").encode().split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def _hosts(docs: pa.RecordBatch) -> np.ndarray:
    return docs.column("host").to_numpy().view(np.uint64)


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text"):
            low = split_words(part.column("text"), lower=True)
            codes, _, owner = line_codes(low, low.codes(), _hosts(part))
            edges = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(codes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("host"), part.column("content"), lists], ["host", "content", "codes"])


def without_lines(texts: pa.Array, hosts: np.ndarray, frequent: np.ndarray) -> tuple[list[str | None], np.ndarray]:
    """``texts`` without the lines whose codes are in ``frequent``, and the number of words that went from each."""
    out, gone = texts.to_pylist(), np.zeros(len(texts), np.int64)
    if len(frequent):
        low = split_words(texts, lower=True)
        codes, sizes, owner = line_codes(low, low.codes(), hosts)
        hit = np.isin(codes.view(np.int64), frequent)
        np.add.at(gone, owner[hit], sizes[hit])
        edges = np.searchsorted(owner, np.arange(len(texts) + 1))
        for i in np.flatnonzero(gone):
            # Lines without words have no code.
            marks = iter(hit[edges[i]:edges[i + 1]].tolist())
            out[i] = "\n".join([x for x in out[i].split("\n") if not (x.strip(" \t\v\f\r") and next(marks))])
    return out, gone


def _clean(docs: pa.RecordBatch, frequent: np.ndarray) -> pa.RecordBatch:
    texts = docs.column("text")
    words = split_words(texts)
    left, gone = without_lines(texts, _hosts(docs), frequent)
    return pa.RecordBatch.from_arrays(
        [docs.column("doc_id"), pa.array(left, pa.string()), pa.array(words.counts.astype(np.int64)),
         pa.array(bytes_per_text(words, LETTERS_OF_WORDS)), pa.array(bytes_per_text(words, table_of(SYMBOLS))),
         pa.array([_repeated_lines(t) for t in texts.to_pylist()], pa.int64()),
         pa.array(repeated_words(words, words.codes())), pa.array(gone)],
        ["doc_id", "text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_frequent_words"])


def _clean_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that bring the codes of their own frequent lines."""
    for batch in batches:
        for part in pieces(batch, "text"):
            yield _clean(part, np.unique(part.column("taken").flatten().to_numpy()))


def remove_frequent_lines(docs: DataFrame, host: str | Column = "source", sent_lines: int = SENT_LINES) -> DataFrame:
    """Each row's ``text`` without the lines that are too frequent in its host, and what ``judge_lines`` tells of it.

    Copies of one text count as one document, so a text that was collected often does
    not make its own lines frequent. Rows without a host form a host of their own.

    Up to ``sent_lines`` frequent lines are sent to all tasks as hashes, and texts stay where they
    are read. Beyond that, texts are joined with their own frequent lines.
    """
    shared_dir(docs.sparkSession)
    source = F.col(host) if isinstance(host, str) else host
    rows = docs.select("doc_id", F.xxhash64(source.cast("string")).alias("host"), F.xxhash64("text").alias("content"), "text")
    lines = map_batches(rows.drop("doc_id"), _codes, "host bigint, content bigint, codes array<bigint>").checkpoint()
    lines = lines.select("host", "content", F.explode("codes").alias("code")).distinct()
    frequent = lines.groupBy("code").agg(F.count("*").alias("holders")).where(F.col("holders") >= MIN_DOCUMENTS).select("code").checkpoint()
    if frequent.count() <= sent_lines:
        known = docs.sparkSession.sparkContext.broadcast(np.array([r[0] for r in frequent.collect()], np.int64))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in pieces(batch, "text"):
                    yield _clean(part, known.value)
        cleaned = map_batches(rows.select("doc_id", "host", "text"), run, CLEANED)
    else:
        taken = lines.join(apart(frequent, "code"), "code").groupBy("host", "content").agg(F.collect_list("code").alias("taken"))
        cleaned = map_batches(rows.join(apart(taken, "host", "content"), ["host", "content"], "left").select("doc_id", "host", "text", "taken"),
                              _clean_joined, CLEANED)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (cleaned.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("n_frequent_words") <= MAX_REMOVED_SHARE * F.col("n_words"))))


def judge_lines(docs: DataFrame, host: str | Column = "source") -> DataFrame:
    """Word, symbol and repetition counts of each row, and whether the document is kept.

    Columns: ``doc_id``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in
    three-word runs found twice or more), ``n_frequent_words`` (words that
    ``remove_frequent_lines`` takes out), ``base_failed`` (too short or too repetitive)
    and ``kept``. Null texts have no words.
    """
    return remove_frequent_lines(docs, host).drop("text")


def judge_corpus_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quality rules over the stored documents, with the source as host."""
    return judge_lines(read_documents(spark, root))
