"""Finding benchmark passages in documents with Wu-Manber multi-pattern search.

The patterns are all runs of ten words of the benchmark items, and whole items that are
shorter. A search window moves over a text's words: the three words at its end tell from
a table how far it can move without passing a pattern. Where it can't move, the patterns
that end in these words are looked up, and their words compared with the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curricula.llm.tables import map_batches, read_documents
from curricula.llm.words import Words, mix, pieces, split_words
from curricula.session import shared_dir
from curricula.sources.tables import table_path

PATTERN_WORDS = 10
SUFFIX_WORDS = 3
# Benchmark text that one search table is built from; larger benchmarks are searched for in several passes.
TABLE_BYTES = 32 << 20
BENCHMARK = "item_id bigint, text string"
FOUND = ("row bigint, doc_id bigint, n_words bigint, passages array<struct<first_word: bigint, last_word: bigint>>, "
         "items array<string>")

# Words are runs of letters and digits: bytes other than a-z, 0-9 and those of non-ASCII characters become spaces.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 32
# Words between two places where searching starts side by side, and pattern words compared at a time.
_LANE, _COMPARED = 512, 500_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def plain_words(texts: pa.Array) -> Words:
    """Lower-cased words of letters and digits of each text; null has none."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return split_words(texts)
    plain = pa.py_buffer(_PLAIN[np.frombuffer(data, np.uint8)])
    return split_words(pa.LargeStringArray.from_buffers(len(texts), offsets, plain, offset=texts.offset))


def _run_codes(codes: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` codes from each place ``at``."""
    return reduce(lambda h, k: mix(h * _STEP + codes[at + k]), range(length), np.zeros(len(at), np.uint64))


def _equal_words(a: Words, at: np.ndarray, b: Words, bt: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` words of ``a`` from each place ``at`` are those of ``b`` from ``bt``, byte for byte."""
    same = np.ones(len(at), bool)
    for low in range(0, len(at), _COMPARED // length):
        part = slice(low, low + _COMPARED // length)
        i, j = ((x[part, None] + np.arange(length)).reshape(-1) for x in (at, bt))
        sizes = a.ends[i] - a.begins[i]
        fits = sizes == b.ends[j] - b.begins[j]
        i, j, sizes = i[fits], j[fits], sizes[fits]
        inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        differ = a.data[np.repeat(a.begins[i], sizes) + inner] != b.data[np.repeat(b.begins[j], sizes) + inner]
        fits[np.flatnonzero(fits)[np.repeat(np.arange(len(i)), sizes)[differ]]] = False
        same[part] = fits.reshape(-1, length).all(axis=1)
    return same


class Patterns:
    """All patterns of one length with their shift table and suffix buckets."""

    def __init__(self, words: Words, codes: np.ndarray, at: np.ndarray, length: int):
        self.words, self.length, self.suffix = words, length, min(SUFFIX_WORDS, length)
        head, tail = self._parts(codes, at)
        self.suffixes, which = np.unique(tail, return_inverse=True)
        key = self._key(which, head)
        order = np.argsort(key, kind="stable")
        self.keys, self.at = key[order], at[order]
        self.items = words.owner[self.at]
        bits = max(12, int(len(at)).bit_length() + 3)
        self.cut = np.uint64(64 - bits)
        self.shifts = np.full(1 << bits, length - self.suffix + 1, np.uint8)
        for place in range(length - self.suffix + 1):
            cells = _run_codes(codes, at + place, self.suffix) >> self.cut
            self.shifts[cells] = np.minimum(self.shifts[cells], length - self.suffix - place)

    def _parts(self, codes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rest = self.length - self.suffix
        return _run_codes(codes, at, rest), _run_codes(codes, at + rest, self.suffix)

    @staticmethod
    def _key(bucket: np.ndarray, head: np.ndarray) -> np.ndarray:
        """Orders patterns by bucket, and within it by the words before the suffix."""
        return (bucket.astype(np.uint64) << np.uint64(32)) | (head >> np.uint64(32))

    def stops(self, codes: np.ndarray) -> np.ndarray:
        """Places where the window can't move on; the stretches of a long text are searched side by side."""
        last = len(codes) - self.length
        at = np.arange(0, last + 1, _LANE)
        ends, found = np.minimum(at + _LANE, last + 1), []
        while len(at):
            move = self.shifts[_run_codes(codes, at + self.length - self.suffix, self.suffix) >> self.cut]
            found.append(at[move == 0])
            at = at + np.maximum(move, 1)
            more = at < ends
            at, ends = at[more], ends[more]
        return np.concatenate(found) if found else np.zeros(0, np.int64)

    def search(self, words: Words, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(place, item)`` of every occurrence of a pattern within one text."""
        at = self.stops(codes)
        at = at[np.searchsorted(words.first, at, "right") == np.searchsorted(words.first, at + self.length - 1, "right")]
        head, tail = self._parts(codes, at)
        bucket = np.minimum(np.searchsorted(self.suffixes, tail), len(self.suffixes) - 1)
        key = self._key(bucket, head)
        low, high = np.searchsorted(self.keys, key), np.searchsorted(self.keys, key, "right")
        sizes = np.where(self.suffixes[bucket] == tail, high - low, 0)
        at = np.repeat(at, sizes)
        known = np.repeat(low, sizes) + np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        same = _equal_words(words, at, self.words, self.at[known], self.length)
        return at[same], self.items[known[same]]


class Benchmark:
    """Search tables of a set of items."""

    def __init__(self, ids: list[str | None], texts: pa.Array):
        self.ids = ids
        words = plain_words(texts)
        codes, lengths = words.codes(), np.minimum(words.counts, PATTERN_WORDS)
        self.tables = []
        for length in np.unique(lengths[lengths > 0]):
            own = np.flatnonzero(lengths == length)
            sizes = words.counts[own] - length + 1
            at = np.repeat(words.first[own], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            self.tables.append(Patterns(words, codes, at, int(length)))

    def scan(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Merged passages and the items found, for each document."""
        words = plain_words(docs.column("text"))
        codes = words.codes()
        change, pairs = np.zeros(len(codes) + 1, np.int64), [np.zeros(0, np.int64)]
        for table in self.tables:
            if len(codes) >= table.length:
                at, items = table.search(words, codes)
                np.add.at(change, at, 1)
                np.add.at(change, at + table.length, -1)
                pairs.append(np.unique((np.searchsorted(words.first, at, "right") - 1) * len(self.ids) + items))
        hit = np.cumsum(change)[:-1] > 0
        edge = np.zeros(len(codes) + 1, bool)
        edge[words.first] = True
        begins = np.flatnonzero(hit & (edge[:-1] | ~np.concatenate([[False], hit[:-1]])))
        ends = np.flatnonzero(hit & (edge[1:] | ~np.concatenate([hit[1:], [False]])))
        start = words.first[np.searchsorted(words.first, begins, "right") - 1] if len(begins) else begins
        passages = pa.StructArray.from_arrays([pa.array(begins - start), pa.array(ends - start)], ["first_word", "last_word"])
        pairs = np.unique(np.concatenate(pairs))
        names = pa.array([self.ids[i] for i in pairs % max(len(self.ids), 1)], pa.string())
        return pa.RecordBatch.from_arrays(
            [docs.column("row"), docs.column("doc_id"), pa.array(words.counts.astype(np.int64)),
             pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, words.first).astype(np.int32)), passages),
             pa.ListArray.from_arrays(pa.array(np.searchsorted(pairs, np.arange(len(docs) + 1) * len(self.ids)).astype(np.int32)), names)],
            ["row", "doc_id", "n_words", "passages", "items"])


def _scan(docs: DataFrame, ids: list[str | None], texts: list[str | None]) -> DataFrame:
    tables = docs.sparkSession.sparkContext.broadcast(Benchmark(ids, pa.array(texts, pa.string())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                yield tables.value.scan(part)
    return map_batches(docs.select("row", "doc_id", "text"), run, FOUND)


def find_benchmark_passages(docs: DataFrame, items: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """``doc_id, n_words, passages, items`` of each row of ``docs``: where text of benchmark items occurs.

    ``passages`` has the first and last word, from 0, of each stretch covered by runs of
    ten words of ``items`` (``item_id, text``), or by a whole item that is shorter; ``items`` has
    the ids, as sorted strings, of the items they come from. Words are letters and digits,
    compared in lower case. Null and empty texts have no words; items without an id cover
    words but are not named.

    The benchmark is sent to all tasks in tables of about ``table_bytes`` of text. One that
    needs several tables is searched for in as many passes, over documents numbered in the
    shared folder.
    """
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tables = -(-total // table_bytes) or 1
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
    if tables == 1:
        rows = items.collect()
        found = _scan(docs.withColumn("row", F.lit(0).cast("bigint")), [r[0] for r in rows], [r[1] for r in rows])
    else:
        shared_dir(docs.sparkSession)
        docs = docs.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id()).checkpoint()
        passes = []
        for table in range(tables):
            rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(tables)) == table).collect()
            passes.append(_scan(docs, [r[0] for r in rows], [r[1] for r in rows]))
        found = (reduce(DataFrame.union, passes).groupBy("row")
                 .agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                      _merged(F.flatten(F.collect_list("passages"))).alias("passages"), F.flatten(F.collect_list("items")).alias("items")))
    return found.select("doc_id", "n_words", "passages", F.array_sort(F.array_distinct(F.array_compact("items"))).alias("items"))


def _merged(passages: Column) -> Column:
    """Passages in order, those that touch or overlap as one."""
    def add(done: Column, p: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["first_word"].alias("first_word"), F.greatest(last["last_word"], p["last_word"]).alias("last_word"))
        return (F.when(F.size(done) == 0, F.array(p)).when(p["first_word"] > last["last_word"] + 1, F.concat(done, F.array(p)))
                .otherwise(F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))))
    empty = F.array().cast("array<struct<first_word: bigint, last_word: bigint>>")
    return F.aggregate(F.array_sort(passages), empty, add)


def decontaminate_corpus(spark: SparkSession, root: str) -> DataFrame:
    """How much of each stored document is benchmark text, and a digest of the items it comes from."""
    found = find_benchmark_passages(read_documents(spark, root), spark.read.schema(BENCHMARK).parquet(table_path(root, "benchmark")))
    words = F.aggregate("passages", F.lit(0).cast("bigint"), lambda n, p: n + p["last_word"] - p["first_word"] + 1)
    return found.select("doc_id", "n_words", words.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (words > 0).alias("contaminated"))
