"""Aligning the tokens of two tokenizers over the same texts.

Each document is cut by a byte-level vocabulary (A) and by a piece vocabulary (B). An
as-of merge by document finds, for each token's start, the token of the other side that
covers it; both directions together give all overlapping pairs. Places where tokens of
both sides end cut a text into groups of tokens that stand for the same bytes.

How often two token ids overlap in the whole corpus tells which of them translate each
other. Texts are encoded once, in chunks that keep their links as numbers of distinct id
pairs; only these pairs are counted over the corpus and looked up again.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curricula.llm.tables import apart, map_batches, read_documents
from curricula.llm.words import pieces
from curricula.session import shared_dir

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How byte-level vocabularies split a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Text that shares one list of id pairs, and text that is aligned at once.
CHUNK_BYTES, PIECE_BYTES = 4 << 20, 1 << 20

FIGURES = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if printable, else one from U+0100."""
    printable = [b for b in range(256) if 33 <= b <= 126 or (161 <= b and b != 173)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Both vocabularies, from the contents of their files."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: bytes):
        model, letters = json.loads(byte_vocabulary), _byte_letters()
        special = {t["content"] for t in model["added_tokens"]}
        vocabulary = {i: bytes(letters[c] for c in token) for token, i in model["model"]["vocab"].items() if token not in special}
        self.bytes_a = [vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)]
        # Ids rise in the order in which the vocabulary merges bytes.
        self.a = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks={v: k for k, v in vocabulary.items()}, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_vocabulary)
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.bytes_b = [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.sizes = [np.array([len(x) for x in side]) for side in (self.bytes_a, self.bytes_b)]
        numbers = [str(i) for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self.numbers = len(numbers)
        self.written = np.array([mark + n for mark in ("", ",", "|", ";") for n in numbers], object)

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both sides; none for an empty text, or if either side's bytes aren't those of the text after a space."""
        if not text:
            return [], []
        whole = (" " + text).encode()
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        same = all(b"".join([side[i] for i in ids]) == whole for side, ids in ((self.bytes_a, a), (self.bytes_b, b)))
        return (a, b) if same else ([], [])

    def align(self, texts: list[str | None]) -> Alignment:
        return Alignment(self, [self.encode(t) for t in texts])


class Alignment:
    """Tokens of several documents in a row, with their links and groups."""

    def __init__(self, vocabularies: Aligner, encoded: list[tuple[list[int], list[int]]]):
        self.vocabularies, docs = vocabularies, np.arange(len(encoded))
        sides = []
        for side, name in enumerate("ab"):
            counts = np.array([len(e[side]) for e in encoded], np.int64)
            ids = np.fromiter(chain.from_iterable(e[side] for e in encoded), np.int64, counts.sum())
            sizes = vocabularies.sizes[side][ids]
            ends = np.cumsum(sizes)
            sides.append((counts, pd.DataFrame({"doc": np.repeat(docs, counts), "start": ends - sizes, name: ids}), ends))
        (self.n_a, self.a, self.ends_a), (self.n_b, self.b, self.ends_b) = sides
        self.ends = np.intersect1d(self.ends_a, self.ends_b, assume_unique=True)
        owner = self.a["doc"].to_numpy()[np.searchsorted(self.ends_a, self.ends)]
        self.n_groups = np.bincount(owner, minlength=len(docs))

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """The document and the id pair, as one number, of every two tokens that overlap; in document order."""
        inner = self.b[~np.isin(self.b["start"], self.a["start"])]
        both = pd.concat([pd.merge_asof(self.a, self.b, on="start", by="doc"), pd.merge_asof(inner, self.a, on="start", by="doc")])
        doc = both["doc"].to_numpy()
        order = np.argsort(doc, kind="stable")
        pair = both["a"].to_numpy().astype(np.int64) * len(self.vocabularies.bytes_b) + both["b"].to_numpy().astype(np.int64)
        return doc[order], pair[order]

    def groups(self) -> list[str]:
        """Each document's groups as ``a1,a2|b1;a3|b2,b3``."""
        ids = np.concatenate([self.a["a"].to_numpy(), self.b["b"].to_numpy()])
        side = np.repeat([0, 1], [len(self.a), len(self.b)])
        place = 2 * np.concatenate([np.searchsorted(self.ends, self.ends_a), np.searchsorted(self.ends, self.ends_b)]) + side
        order = np.argsort(place, kind="stable")
        place = place[order]
        mark = np.where(np.diff(place, prepend=-1) == 0, 1, 3 - side[order])
        edges = np.concatenate([[0], np.cumsum(self.n_a + self.n_b)])
        mark[edges[:-1][np.diff(edges) > 0]] = 0
        written = self.vocabularies.written[mark * self.vocabularies.numbers + ids[order]].tolist()
        return ["".join(written[a:b]) for a, b in zip(edges[:-1], edges[1:])]


_ALIGNERS: dict[int, Aligner] = {}


def _aligner(files: Broadcast) -> Aligner:
    """The vocabularies of a Python worker, read once."""
    key = hash(files.value)
    if key not in _ALIGNERS:
        _ALIGNERS[key] = Aligner(*files.value)
    return _ALIGNERS[key]


def _vocabularies(spark: SparkSession, byte_vocabulary: str, piece_vocabulary: str) -> Broadcast:
    """The contents of both files, two megabytes whatever the corpus."""
    with open(byte_vocabulary, encoding="utf-8") as a, open(piece_vocabulary, "rb") as b:
        return spark.sparkContext.broadcast((a.read(), b.read()))


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """``doc_id, groups`` of each row: token ids of both vocabularies that stand for the same bytes.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: groups in text order, with the ids of A and of B.
    Both sides encode the text after one space; strings of special tokens are ordinary text.
    Null and empty texts, and those that either side doesn't give back byte for byte, have no tokens.
    """
    files = _vocabularies(docs.sparkSession, byte_vocabulary, piece_vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", PIECE_BYTES):
                groups = _aligner(files).align(part.column("text").to_pylist()).groups()
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(groups, pa.string())], ["doc_id", "groups"])
    return map_batches(docs.select("doc_id", "text"), run, "doc_id bigint, groups string")


def _packed(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _chunk(aligner: Aligner, docs: pa.RecordBatch) -> pa.RecordBatch:
    """One row: the documents' figures and links, the distinct id pairs of all links and how often each occurs."""
    columns, linked = [], []
    for part in pieces(docs, "text", PIECE_BYTES):
        found = aligner.align(part.column("text").to_pylist())
        doc, pair = found.links()
        linked.append(pair)
        digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in found.groups()]
        columns.append((found.n_a, found.n_b, found.n_groups, np.bincount(doc, minlength=len(part)), digests))
    pairs, which, counts = np.unique(np.concatenate(linked), return_inverse=True, return_counts=True)
    *figures, digests = [np.concatenate(c) for c in zip(*columns)]
    edges = np.concatenate([[0], np.cumsum(figures[3])])
    links = pa.LargeListArray.from_arrays(pa.array(edges), pa.array(which.astype(np.int32)))
    rows = pa.RecordBatch.from_arrays([docs.column("doc_id"), *[pa.array(f.astype(np.int64)) for f in figures], pa.array(digests, pa.string()), links],
                                      ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])
    return pa.RecordBatch.from_arrays([pa.array([_packed(rows)], pa.binary()), pa.array([pairs]), pa.array([counts])], ["docs", "pairs", "counts"])


def _supported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's figures with what the corpus says about its links."""
    for batch in batches:
        for docs, known in zip(batch.column("docs"), batch.column("known")):
            rows = pa.ipc.open_stream(docs.as_buffer()).read_next_batch()
            links = rows.column("links")
            which, edges = links.values.to_numpy(), links.offsets.to_numpy()
            sums = []
            for name in ("best", "total"):
                value = known.values.field(name).to_numpy(zero_copy_only=False).astype(np.int64) if known.is_valid else np.zeros(0, np.int64)
                sums.append(pa.array(np.diff(np.concatenate([[0], np.cumsum(value[which])])[edges])))
            yield pa.RecordBatch.from_arrays([*rows.columns[:5], *sums, rows.column("groups_sha256")],
                                             ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])


def link_support(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """How well the corpus supports the links between both tokenizers, for each row of ``docs``.

    Columns: ``doc_id``; ``n_a`` and ``n_b`` tokens, ``n_groups`` and ``n_links`` (pairs of tokens that
    overlap); ``n_best``, the links to the A id that overlaps their B id most often in all of
    ``docs``, ties included; ``count_sum``, how often the id pairs of all links are linked there;
    ``groups_sha256`` of the groups that ``align_tokens`` gives. Rows without tokens, as told
    there, have zeros and an empty digest; repeated rows count each time.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    files = _vocabularies(spark, byte_vocabulary, piece_vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", CHUNK_BYTES):
                yield _chunk(_aligner(files), part)
    chunks = (map_batches(docs.select("doc_id", "text"), run, "docs binary, pairs array<bigint>, counts array<bigint>")
              .withColumn("chunk", F.monotonically_increasing_id()).checkpoint())
    found = chunks.select("chunk", F.inline(F.arrays_zip("pairs", "counts"))).toDF("chunk", "pair", "n")
    width = sentencepiece.SentencePieceProcessor(model_proto=files.value[1]).vocab_size()
    totals = found.groupBy("pair").agg(F.sum("n").alias("total")).withColumn("b", F.col("pair") % width).checkpoint()
    most = totals.groupBy("b").agg(F.max("total").alias("most"))
    totals = totals.join(most, "b").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    # Sorted by pair, the answers to a chunk are in the order of its own pairs.
    known = (found.select("chunk", "pair").join(apart(totals, "pair"), "pair").groupBy("chunk")
             .agg(F.array_sort(F.collect_list(F.struct("pair", "total", "best"))).alias("known")))
    return map_batches(chunks.select("chunk", "docs").join(known, "chunk", "left").select("docs", "known"), _supported, FIGURES)


def align_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Link support of the stored documents, with the vocabularies in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return link_support(read_documents(spark, root), os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_VOCABULARY))
