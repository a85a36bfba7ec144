"""Exact deduplication: compressed radix tries own the distinct texts.

Texts count as equal when they differ only in the length and kind of their white
space. Each task first folds its own copies in a trie, so a text reaches the next
step once per task however often it is repeated. The distinct texts are then
partitioned by length and content hash and inserted whole into tries, whose
terminal nodes hold the smallest document id and the number of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curricula.llm.tables import apart, map_batches, read_documents
from curricula.llm.words import pieces

# Bytes of text that a task's trie holds before it hands on its largest subtree.
TRIE_BYTES = 48 << 20


class Node:
    """An edge label, the nodes below by their first byte, and the owner if a text ends here."""

    __slots__ = ("label", "below", "owner", "copies")

    def __init__(self, label: bytes):
        self.label, self.below, self.owner, self.copies = label, {}, None, 0


def _shared(a: bytes, b: memoryview) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """A Patricia trie over byte strings, with the smallest id and the row count of each."""

    def __init__(self) -> None:
        self.root, self.held = Node(b""), 0

    def insert(self, text: bytes, owner: int | None, copies: int) -> None:
        node, rest = self.root, memoryview(text)
        while len(rest):
            child = node.below.get(rest[0])
            if child is None:
                child = node.below[rest[0]] = Node(bytes(rest))
                self.held += len(rest)
            elif rest[:len(child.label)] != child.label:
                n = _shared(child.label, rest)
                upper = node.below[rest[0]] = Node(child.label[:n])
                child.label = child.label[n:]
                upper.below[child.label[0]] = child
                child = upper
            rest, node = rest[len(child.label):], child
        node.copies += copies
        if owner is not None and (node.owner is None or owner < node.owner):
            node.owner = owner

    def _texts(self, node: Node, prefix: bytes) -> Iterator[tuple[bytes, int | None, int]]:
        todo = [(node, prefix)]
        while todo:
            node, prefix = todo.pop()
            text = prefix + node.label
            if node.copies:
                yield text, node.owner, node.copies
            todo += [(child, text) for child in node.below.values()]

    def spill(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Take out the largest subtree below the root and give its texts."""
        sizes = {}
        for first, top in self.root.below.items():
            todo, sizes[first] = [top], 0
            while todo:
                node = todo.pop()
                sizes[first] += len(node.label)
                todo += node.below.values()
        first = max(sizes, key=sizes.get)
        self.held -= sizes[first]
        yield from self._texts(self.root.below.pop(first), b"")

    def drain(self) -> Iterator[tuple[bytes, int | None, int]]:
        yield from self._texts(self.root, b"")


def _owners(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[bytes, int | None, int]]:
    trie = Trie()
    for batch in batches:
        for part in pieces(batch, "text"):
            for text, owner, copies in zip(*(part.column(c).to_pylist() for c in ("text", "owner", "copies"))):
                trie.insert(text, owner, copies)
            while trie.held > limit:
                yield from trie.spill()
    yield from trie.drain()


def _fold(limit: int):
    """Distinct texts of a task, whole."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for row in _owners(batches, limit):
            rows.append(row)
            held += len(row[0])
            if held > 4 << 20:
                yield _batch(rows, "text", pa.binary())
                rows, held = [], 0
        yield _batch(rows, "text", pa.binary())
    return run


def _digest(limit: int):
    """Distinct texts of a task, by their SHA-256."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for text, owner, copies in _owners(batches, limit):
            rows.append((hashlib.sha256(text).digest(), owner, copies))
            if len(rows) == 50_000:
                yield _batch(rows, "sha256", pa.binary())
                rows = []
        yield _batch(rows, "sha256", pa.binary())
    return run


def _batch(rows: list, name: str, kind: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (kind, pa.int64(), pa.int64()))],
                                      [name, "owner", "copies"])


def normalized(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_groups(docs: DataFrame, limit: int = TRIE_BYTES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the smallest id among the rows with an equal text; null texts equal
    empty ones. Rows that repeat the kept id stay kept, and a group whose ids are all
    null keeps its rows. A subtree handed on early gives further partial rows of its
    texts; the last aggregation merges them, so the result does not depend on ``limit``.
    """
    rows = docs.select("doc_id", _sha256(F.col("text")).alias("sha256"))
    return rows.join(apart(_text_owners(docs, limit), "sha256"), "sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha256")).alias("text_sha256"))


def _sha256(text: Column) -> Column:
    return F.unhex(F.sha2(normalized(text).cast("binary"), 256))


def _text_owners(docs: DataFrame, limit: int = TRIE_BYTES) -> DataFrame:
    """``sha256, keep_id, group_size`` of each distinct text."""
    texts = docs.select(normalized(F.col("text")).cast("binary").alias("text"), F.col("doc_id").alias("owner"),
                        F.lit(1).cast("bigint").alias("copies"))
    folded = map_batches(texts, _fold(limit), "text binary, owner bigint, copies bigint")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = folded.repartition(tasks, F.octet_length("text"), F.xxhash64("text"))
    return (map_batches(dealt, _digest(limit), "sha256 binary, owner bigint, copies bigint")
            .groupBy("sha256").agg(F.min("owner").alias("keep_id"), F.sum("copies").alias("group_size")))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each exact text: one with the smallest id, or without an id if none has one."""
    rows = docs.select(F.struct(*docs.columns).alias("document"), _sha256(F.col("text")).alias("sha256"))
    owners = apart(_text_owners(docs).select("sha256", "keep_id"), "sha256")
    kept = rows.join(owners, "sha256").where(F.col("document.doc_id").eqNullSafe(F.col("keep_id")))
    # Rows that repeat the kept id are left. A key other than the join's lets a frequent text's rows spread over tasks there.
    return kept.groupBy(F.hex("sha256")).agg(F.first("document").alias("document")).select("document.*")


def deduplicate_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Owners of the exact copies among the stored documents."""
    return exact_groups(read_documents(spark, root))
