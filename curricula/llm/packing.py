"""Packing tokenized documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of
squared document lengths, as attention within documents is quadratic). A document
goes to the open sequence where every capacity still has room for it and the
weighted norm of what stays free is smallest.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curricula.llm.tables import map_batches, read_documents
from curricula.llm.words import pieces, split_words
from curricula.operators.html import ship_package
from curricula.session import shared_dir

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1
# Further capacities of a training sequence: documents, and attention as three quarters of one full-length document's.
SEQUENCE_DOCUMENTS = 32
SEQUENCE_ATTENTION = SEQUENCE_TOKENS ** 2 * 3 // 4
# What free tokens, documents and attention count when the tightest sequence is chosen.
SEQUENCE_WEIGHTS = (1.0, 0.1, 0.1)
TOKENS_ONLY = (1.0, 1e-9, 1e-9)
# Pieces that one task packs together. More pieces waste less room: each task leaves
# at most about one sequence part-filled.
PIECES_PER_TASK = 20_000
# Pieces in training order that are packed together: a piece moves by so many places at most.
RANGE_PIECES = 1_000

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PACKED = PIECES + ", sequence_id bigint, offset bigint"
PLACED = PIECES + ", training_position double"


class WordTokens:
    """Token ids of distinct words, kept between the batches of a Python worker.

    The vocabulary's splitting rules never join characters across white space, nor a
    letter or digit with the punctuation after it, so a text's ids are those of its
    words in a row and each word is encoded once. Beyond ``limit`` words the store
    starts anew. A text with the string of a special token is encoded whole, as the
    tokenizer looks for these strings before it splits a text.
    """

    def __init__(self, model: str, limit: int = 4_000_000):
        self.tokenizer, self.limit = Tokenizer.from_str(model), limit
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.clear()

    def clear(self) -> None:
        self.codes, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.starts, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each code its place in the store, and whether it is there."""
        at = np.searchsorted(self.codes, codes)
        at[at == len(self.codes)] = 0
        return at, self.codes[at] == codes if len(self.codes) else np.zeros(len(codes), bool)

    def learn(self, codes: np.ndarray, words: list[str]) -> None:
        done = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        owner = np.array([-1 if w is None else w for w in done.word_ids], np.int64)
        sizes = np.bincount(owner[owner >= 0], minlength=len(words))
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.array(done.ids, np.uint32)])
        codes = np.concatenate([self.codes, codes])
        order = np.argsort(codes, kind="stable")
        self.codes, self.sizes = codes[order], np.concatenate([self.sizes, sizes])[order]
        self.starts = np.concatenate([self.starts, starts])[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text begins (one more than texts)."""
        ids, edges = self.encode_words(texts)
        found = np.zeros(len(texts), bool)
        for token in self.special:
            found |= pc.match_substring(texts, token).fill_null(False).to_numpy(zero_copy_only=False)
        if found.any():
            own = np.split(ids, edges[1:-1])
            for i in np.flatnonzero(found):
                own[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
            ids, edges = np.concatenate(own), np.cumsum([0, *map(len, own)])
        return ids, edges

    def encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, lower=True, marks_apart=True)
        if not len(words.begins):
            return np.zeros(0, np.uint32), np.zeros(len(words.first), np.int64)
        codes, sample, which = np.unique(words.codes(), return_index=True, return_inverse=True)
        if len(self.codes) > self.limit:
            self.clear()
        new = np.flatnonzero(~self.find(codes)[1])
        if len(new):
            spans = zip(words.begins[sample[new]], words.ends[sample[new]])
            self.learn(codes[new], [words.data[a:b].tobytes().decode() for a, b in spans])
        at = self.find(codes)[0][which]
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(ends[-1])]
        return ids, np.concatenate([[0], ends])[words.first]


_STORES: dict[int, WordTokens] = {}


def tokenized_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, position: Column | None = None) -> DataFrame:
    """Token pieces of every whole text: ``doc_id, piece, start, length, ids_crc32, training_position``.

    ``vocabulary`` is the path of a tokenizer file on the driver; its content, a few
    megabytes whatever the corpus, is sent to the workers. A document's ids end with
    ``END_OF_TEXT``; a null or empty text has that id alone. Only documents longer
    than ``capacity`` are cut. Repeated rows give repeated pieces. ``position`` is the
    document's moment in training, null if not given.
    """
    with open(vocabulary, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([END_OF_TEXT], np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(model.value.encode())
        if key not in _STORES:
            _STORES[key] = WordTokens(model.value)
        for batch in batches:
            for part in pieces(batch, "text"):
                ids, edges = _STORES[key].encode(part.column("text"))
                rows = []
                for doc, place, a, b in zip(part.column("doc_id").to_pylist(), part.column("training_position").to_pylist(), edges[:-1], edges[1:]):
                    own = np.concatenate([ids[a:b], end])
                    rows += [(doc, k, at, min(capacity, len(own) - at), zlib.crc32(own[at:at + capacity].astype("<u4").tobytes()), place)
                             for k, at in enumerate(range(0, len(own), capacity))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.float64()))],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "training_position"])
    place = F.lit(None) if position is None else position
    return map_batches(docs.select("doc_id", "text", place.cast("double").alias("training_position")), run, PLACED)


def best_fit(lengths: np.ndarray, tokens: int = SEQUENCE_TOKENS, documents: int | None = None,
             attention: int | None = None, weights: tuple[float, float, float] = TOKENS_ONLY) -> np.ndarray:
    """The sequence number of each length, longest first, each to the tightest that fits.

    ``documents`` and ``attention`` default to ``tokens`` and its square, which no
    sequence of ``tokens`` tokens can exceed. A piece over a capacity by itself gets
    its own sequence.
    """
    full = np.array([tokens, documents or tokens, attention or tokens ** 2], float)
    free = np.empty((3, max(len(lengths), 1)))
    chosen, opened = np.empty(len(lengths), np.int64), 0
    scale = (np.sqrt(weights) / full)[:, None]
    least = lengths.min(initial=tokens)
    live = np.zeros(0, np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        need = np.array([lengths[i], 1.0, float(lengths[i]) ** 2])
        left = free[:, live] - need[:, None]
        fits = (left >= 0).all(axis=0)
        if fits.any():
            left *= scale
            norm = np.where(fits, np.einsum("ij,ij->j", left, left), np.inf)
            at = live[norm.argmin()]
        else:
            at, opened = opened, opened + 1
            free[:, at] = full
            live = np.append(live, at)
        free[:, at] -= need
        chosen[i] = at
        if free[0, at] < least or free[1, at] < 1 or free[2, at] < least ** 2:
            live = live[live != at]
    return chosen


def best_fit_in_order(lengths: np.ndarray, *limits) -> np.ndarray:
    """``best_fit`` of each ``RANGE_PIECES`` lengths in turn; sequences are numbered by the mean place of their pieces."""
    chosen, opened = np.empty(len(lengths), np.int64), 0
    for at in range(0, len(lengths), RANGE_PIECES):
        bins = best_fit(lengths[at:at + RANGE_PIECES], *limits)
        place = np.bincount(bins, np.arange(len(bins))) / np.bincount(bins)
        chosen[at:at + RANGE_PIECES] = opened + np.argsort(np.argsort(place, kind="stable"))[bins]
        opened += len(place)
    return chosen


def pack(parts: DataFrame, tokens: int = SEQUENCE_TOKENS, documents: int | None = None,
         attention: int | None = None, weights: tuple[float, float, float] = TOKENS_ONLY, in_order: bool = False) -> DataFrame:
    """``parts`` (as ``tokenized_pieces`` returns) with ``sequence_id`` and ``offset``.

    Pieces are dealt to tasks by a hash, ``PIECES_PER_TASK`` on average, so no key
    gathers in one task; each task packs its own sequences. ``in_order`` deals them by
    ranges of their training position instead, and sequence ids then rise with it.
    """
    shared_dir(parts.sparkSession)
    ship_package(parts.sparkSession)
    parts = parts.checkpoint()
    tasks = max(1, -(-parts.count() // PIECES_PER_TASK))
    by_place = ["training_position", "doc_id", "piece"]

    def run(table: pa.Table) -> pa.Table:
        if in_order:
            table = table.sort_by([(c, "ascending") for c in by_place])
        lengths = table.column("length").to_numpy().astype(np.int64)
        bins = (best_fit_in_order if in_order else best_fit)(lengths, tokens, documents, attention, weights)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        head = np.searchsorted(bins[order], bins[order])
        offsets = np.empty(len(bins), np.int64)
        offsets[order] = before - before[head]
        ids = (table.column("task")[0].as_py() << 32) + bins
        return table.drop_columns(["task", "training_position"]).append_column("sequence_id", pa.array(ids)).append_column("offset", pa.array(offsets))

    if in_order:
        dealt = parts.repartitionByRange(tasks, *by_place).withColumn("task", F.spark_partition_id().cast("bigint"))
    else:
        spread = F.xxhash64("doc_id", "piece", "ids_crc32", F.monotonically_increasing_id())
        dealt = parts.withColumn("task", F.pmod(spread, F.lit(tasks)))
    return dealt.groupBy("task").applyInArrow(run, PACKED)


def packed_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Every document of ``docs`` in sequences of at most ``SEQUENCE_TOKENS`` tokens."""
    return pack(tokenized_pieces(docs, vocabulary))


def packed_in_order(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Every document of a mix in sequences whose ids follow the documents' ``training_position``.

    Null and empty texts take one token each; rows without a position come first.
    """
    return pack(tokenized_pieces(docs, vocabulary, position=F.col("training_position")), documents=SEQUENCE_DOCUMENTS,
                attention=SEQUENCE_ATTENTION, weights=SEQUENCE_WEIGHTS, in_order=True)


def default_vocabulary() -> str:
    """The lower-case word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Pack the stored documents with the default vocabulary, one row per piece."""
    return packed_documents(read_documents(spark, root), default_vocabulary())
