"""Removing passages that occur more than once anywhere in the corpus.

Fixed, non-overlapping blocks of half a window's length are the index; every rolling
window of that length probes it. Of two equal passages of a whole window, each holds
an indexed block that the other meets while rolling, so no repeat is missed. Hits are
then extended: the full windows around them are matched in the same way, and
overlapping repeated windows make up the maximal exact repeats.

Texts are read into compressed chunks of several thousand documents. Chunks exchange
only sorted, compressed hash values with the tasks that match them and get one bit back
for each, so neither positions nor pairs of documents are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curricula.llm.tables import map_batches, read_documents
from curricula.llm.words import Words, grams, pieces, split_words, within
from curricula.operators.html import ship_package
from curricula.session import shared_dir

WINDOW_WORDS = 35
CHUNK_BYTES = 8 << 20

PROBES = "bucket int, chunk bigint, count int, codes binary, flags binary"
REPLIES = "chunk bigint, bucket int, hits binary"


def shrink(values: np.ndarray) -> bytes:
    """Sorted numbers as compressed differences, byte plane by byte plane."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    planes = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, values.itemsize).T)
    return pa.compress(planes, codec="zstd", asbytes=True)


def expand(data: bytes, count: int, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, count * size, codec="zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(size, count).T).view(kind).reshape(-1), dtype=kind)


def _write_chunk(docs: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, docs.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(docs)
    return sink.getvalue().to_pybytes()


def _read_chunk(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text", CHUNK_BYTES):
            yield pa.RecordBatch.from_arrays([pa.array([_write_chunk(part)], pa.binary())], ["docs"])


class Matching:
    """One exchange between chunks: which of a chunk's window hashes occur again elsewhere.

    ``kind`` is the type of the hashes sent: 32 bits beside the bucket are enough to
    propose windows, 64 bits beside it to decide on them.
    """

    def __init__(self, codes: np.ndarray, buckets: int, kind: type):
        self.codes, self.which, self.counts = np.unique(codes, return_inverse=True, return_counts=True)
        place = (self.codes >> np.uint64(16)) * np.uint64(buckets)
        self.edges = np.searchsorted(place >> np.uint64(48), np.arange(buckets + 1).astype(np.uint64))
        self.sent = (place >> np.uint64(16)).astype(np.uint32) if kind is np.uint32 else self.codes

    def probes(self, chunk: int, indexed: np.ndarray) -> pa.RecordBatch:
        """One row per bucket; two flags tell codes that repeat in the chunk and indexed ones."""
        known = np.bincount(self.which[indexed], minlength=len(self.codes)) > 0
        rows = []
        for bucket, (a, b) in enumerate(zip(self.edges[:-1], self.edges[1:])):
            if b > a:
                flags = np.packbits(np.concatenate([self.counts[a:b] > 1, known[a:b]])).tobytes()
                rows.append((bucket, chunk, int(b - a), shrink(self.sent[a:b]), flags))
        columns = zip(*rows) if rows else ([],) * 5
        kinds = (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                          ["bucket", "chunk", "count", "codes", "flags"])

    def hits(self, replies: dict[int, bytes]) -> np.ndarray:
        """Whether each window given at first is among the hits."""
        found = np.zeros(len(self.codes), bool)
        for bucket, bits in replies.items():
            a, b = self.edges[bucket], self.edges[bucket + 1]
            found[a:b] = np.unpackbits(np.frombuffer(bits, np.uint8), count=b - a)
        return found[self.which]


def _match(kind: type):
    """Answer the probes of one bucket: codes with an indexed window and another one."""
    def run(table: pa.Table) -> pa.Table:
        counts = table.column("count").to_pylist()
        codes = np.concatenate([expand(c, n, kind) for c, n in zip(table.column("codes").to_pylist(), counts)])
        flags = [np.unpackbits(np.frombuffer(f, np.uint8), count=2 * n) for f, n in zip(table.column("flags").to_pylist(), counts)]
        again = np.concatenate([f[:n] for f, n in zip(flags, counts)])
        known = np.concatenate([f[n:] for f, n in zip(flags, counts)])
        order = np.argsort(codes, kind="stable")
        codes = codes[order]
        heads = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
        total = np.add.reduceat(1 + again[order].astype(np.int64), heads)
        hit = (total > 1) & (np.maximum.reduceat(known[order], heads) > 0)
        found = np.empty(len(codes), bool)
        found[order] = np.repeat(hit, np.diff(np.append(heads, len(codes))))
        ends = np.cumsum(counts)
        parts = [found[e - n:e] for e, n in zip(ends, counts)]
        some = [p.any() for p in parts]
        return pa.table({"chunk": table.column("chunk").filter(pa.array(some)),
                         "bucket": table.column("bucket").filter(pa.array(some)),
                         "hits": pa.array([np.packbits(p).tobytes() for p in compress(parts, some)], pa.binary())})
    return run


class Chunk:
    """The words of a chunk and its windows in both exchanges."""

    def __init__(self, row: dict, window: int, buckets: int):
        self.docs = _read_chunk(row["docs"])
        self.window, self.block, self.buckets = window, (window + 1) // 2, buckets
        self.words: Words = split_words(self.docs.column("text"))
        self.codes = self.words.codes()

    def blocks(self) -> tuple[Matching, np.ndarray, np.ndarray]:
        """Rolling windows of a block's length; every block-th position of the chunk is indexed."""
        at = np.flatnonzero(within(self.words.first, self.block))
        return Matching(grams(self.codes, self.block)[at], self.buckets, np.uint32), at, at % self.block == 0

    def windows(self, replies: dict[int, bytes]) -> tuple[Matching, np.ndarray]:
        """Full windows that contain a hit of the first exchange."""
        matching, at, _ = self.blocks()
        near = np.zeros(len(self.codes) + 1, np.int64)
        near[at[matching.hits(replies)] + 1] = 1
        near = np.cumsum(near)
        inside = np.flatnonzero(within(self.words.first, self.window))
        inside = inside[near[inside + self.window - self.block + 1] > near[inside]]
        return Matching(grams(self.codes, self.window)[inside], self.buckets, np.uint64), inside

    def removed(self, first: dict[int, bytes], second: dict[int, bytes]) -> np.ndarray:
        """Whether each word is covered by a repeated window."""
        matching, at = self.windows(first)
        at = at[matching.hits(second)]
        change = np.zeros(len(self.codes) + 1, np.int64)
        np.add.at(change, at, 1)
        np.add.at(change, at + self.window, -1)
        return np.cumsum(change)[:-1] > 0


def _replies(row: dict, step: int) -> dict[int, bytes]:
    return {r["bucket"]: r["hits"] for r in row["replies"] or () if r["step"] == step}


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` per row: texts without the words of repeated windows.

    A word goes if a run of ``window`` words around it also starts at any other place of
    any text, the same one included; all occurrences go. Words are compared byte for
    byte, and ``text`` joins the words left by one space. Null and empty texts have no
    words; repeated rows are repeats of each other. The number of buckets follows
    ``spark.sql.shuffle.partitions``, which should grow with the corpus.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    ship_package(spark)
    buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 ** 16 - 1)
    chunks = (map_batches(docs.select("doc_id", "text"), _chunks, "docs binary")
              .withColumn("chunk", F.monotonically_increasing_id()).checkpoint())

    def probe_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                matching, _, indexed = Chunk(row, window, buckets).blocks()
                yield matching.probes(row["chunk"], indexed)

    def probe_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                matching, at = Chunk(row, window, buckets).windows(_replies(row, 1))
                yield matching.probes(row["chunk"], np.ones(len(at), bool))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                chunk = Chunk(row, window, buckets)
                kept = ~chunk.removed(_replies(row, 1), _replies(row, 2))
                counts, first = chunk.words.counts, chunk.words.first
                left = np.concatenate([[0], np.cumsum(kept)])[first]
                texts = [b" ".join(compress((text or "").encode().split(), kept[a:b].tolist())).decode()
                         for text, a, b in zip(chunk.docs.column("text").to_pylist(), first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [chunk.docs.column("doc_id"), pa.array(counts.astype(np.int64)), pa.array(counts - np.diff(left)), pa.array(texts, pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"])

    def answered(replies: DataFrame) -> DataFrame:
        by_chunk = replies.groupBy("chunk").agg(F.collect_list(F.struct("step", "bucket", "hits")).alias("replies"))
        return chunks.join(by_chunk, "chunk", "left")

    first = (map_batches(chunks, probe_blocks, PROBES).groupBy("bucket").applyInArrow(_match(np.uint32), REPLIES)
             .withColumn("step", F.lit(1)).checkpoint())
    second = (map_batches(answered(first).where("replies is not null"), probe_windows, PROBES)
              .groupBy("bucket").applyInArrow(_match(np.uint64), REPLIES).withColumn("step", F.lit(2)))
    return map_batches(answered(first.union(second)), clean, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def remove_repeats_from_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Per stored document, how many words its repeats take and a digest of what stays."""
    return remove_repeats(read_documents(spark, root)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
