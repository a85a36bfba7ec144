"""Near-duplicate documents by SetSketch registers over word shingles.

A document's sketch holds, for each of many hash functions, the smallest exponential
hash value of its shingles, rounded to a power of a base near one and truncated to 16
bits. Sketches of two sets merge by the register-wise maximum, and two registers
agree about as often as the sets overlap. Bands of registers bring candidates
together, a joint likelihood of both sketches rules pairs out, and full shingle sets
confirm what is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curricula.llm.components import connected_components
from curricula.llm.tables import apart, map_batches, read_documents
from curricula.llm.words import grams, mix, pieces, split_words, within
from curricula.operators.html import ship_package
from curricula.session import shared_dir

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
# The lowest limit that the bands serve: a pair at 80% shares none with probability (1 - 0.8^4)^25, about 2 in a million.
LEAST_PERCENT = 80
BANDS, ROWS = 25, 4
BASE, RATE, TOP = 1.001, 20.0, 2 ** 16 - 2
# Pairs whose likelihood peaks this far below the limit are ruled out: five standard errors of the estimate.
MARGIN = 0.2
# Shingles that one task compares at a time.
BLOCK_SHINGLES = 2_000_000

_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)

SKETCH = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text in a row, and where each text begins.

    Words are lower-cased (A-Z). A text with fewer than ``size`` words has its whole
    word sequence as its only shingle; one without words has none.
    """
    words = split_words(texts, lower=True)
    codes, counts = words.codes(), words.counts
    keep = within(words.first, size)
    values, owner = grams(codes, size)[keep], words.owner[:len(keep)][keep]
    for t in np.flatnonzero((counts > 0) & (counts < size)):
        short = grams(codes[words.first[t]:words.first[t + 1]], int(counts[t]))
        values, owner = np.append(values, mix(short + np.uint64(counts[t]))), np.append(owner, t)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def registers(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """SetSketch registers of each set (none of them empty), one row per set."""
    out = np.empty((len(first) - 1, len(_SEEDS)), np.uint16)
    for i, seed in enumerate(_SEEDS):
        low = np.minimum.reduceat(mix_light(values, seed), first[:-1])
        # The smallest of uniform values, turned into the smallest of exponential ones.
        x = -np.log1p(-(low.astype(np.float64) + 0.5) / 2.0 ** 64) / RATE
        out[:, i] = np.clip(np.floor(1 - np.log(x) / np.log(BASE)), 0, TOP + 1)
    return out


def mix_light(values: np.ndarray, seed: np.uint64) -> np.ndarray:
    """A hash of already mixed values for one seed: both halves of the product count."""
    x = values * seed
    x ^= x >> np.uint64(32)
    x *= seed
    return x


def may_reach(sketch: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the joint likelihood of two sketches peaks at ``similarity`` or above, for each of ``others``.

    With both set sizes known, the counts of larger, smaller and equal registers give a
    concave log-likelihood of the similarity, so the sign of its slope at ``similarity``
    tells on which side it peaks.
    """
    above = (sketch > others).sum(axis=1)
    below = (sketch < others).sum(axis=1)
    same = others.shape[1] - above - below
    u, v = size / (size + sizes), sizes / (size + sizes)
    c = (BASE - 1) / BASE

    def chance(x):
        return -np.log1p(-x * c) / np.log(BASE), c / (1 - x * c) / np.log(BASE)

    with np.errstate(divide="ignore", invalid="ignore"):
        p, dp = chance(np.maximum(u - v * similarity, 0))
        q, dq = chance(np.maximum(v - u * similarity, 0))
        slope = (np.where(above > 0, -above * v * dp / p, 0) + np.where(below > 0, -below * u * dq / q, 0)
                 + same * (v * dp + u * dq) / (1 - p - q))
    return slope >= 0


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text"):
            values, first = shingle_sets(part.column("text"))
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            sums, other = np.zeros(len(sizes), np.uint64), np.zeros(len(sizes), np.uint64)
            bands = np.zeros((len(sizes), BANDS), np.uint64)
            if len(full):
                starts = np.append(first[:-1][full], len(values))
                sums[full] = np.add.reduceat(values, starts[:-1])
                other[full] = np.add.reduceat(mix(values + np.uint64(1)), starts[:-1])
                rows = registers(values, starts).reshape(len(full), BANDS, ROWS)
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(full), BANDS)).copy()
                for r in range(ROWS):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, r])
                bands[full] = keys
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, BANDS, dtype=np.int32)),
                                             pa.array(bands.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes.astype(np.int64)), pa.array(sums.view(np.int64)),
                 pa.array(other.view(np.int64)), lists], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text"):
            values, first = shingle_sets(part.column("text"))
            sets = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(first) - 1, [None, pa.py_buffer(first.astype(np.int64) * 8), pa.py_buffer(values)])
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("doc_id", "group", "sides")), pa.array(np.diff(first).astype(np.int64)), sets.cast(pa.binary())],
                ["doc_id", "group", "sides", "n_shingles", "shingles"])


def linked_sets(sets: list[np.ndarray], percent: int = SIMILARITY_PERCENT, known: np.ndarray | None = None,
                cross: np.ndarray | None = None) -> np.ndarray:
    """For each set, the first set of its component under ``100 * |a & b| >= percent * |a | b|``.

    Sets with equal numbers in ``known`` are connected from the start. A pair is skipped only
    if it is connected already, if its sizes or its sketches rule it out, or if ``cross`` gives
    both the same side. The others are compared in full, one set against many at a time.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    first = np.concatenate([[0], np.cumsum(sizes)])
    flat = np.concatenate(sets)
    sketches = registers(flat, first)
    limit = percent / 100 - MARGIN
    root = np.arange(n) if known is None else first_equal(known)
    for i in range(n - 1):
        rest = i + 1 + np.flatnonzero(root[i + 1:] != root[i])
        rest = rest[100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i])]
        if cross is not None:
            rest = rest[cross[rest] != cross[i]]
        if len(rest):
            rest = rest[may_reach(sketches[i], sizes[i], sketches[rest], sizes[rest], limit)]
        if not len(rest):
            continue
        begins = np.cumsum(sizes[rest]) - sizes[rest]
        where = np.repeat(first[rest] - begins, sizes[rest]) + np.arange(sizes[rest].sum())
        values = flat[where]
        at = np.minimum(np.searchsorted(sets[i], values), sizes[i] - 1)
        common = np.add.reduceat((sets[i][at] == values).astype(np.int64), begins)
        near = rest[100 * common >= percent * (sizes[i] + sizes[rest] - common)]
        if len(near):
            joined = np.append(root[near], root[i])
            root[np.isin(root, joined)] = joined.min()
    return root


def first_equal(values: np.ndarray) -> np.ndarray:
    """For each value, the place of the first one equal to it."""
    _, first, which = np.unique(values, return_index=True, return_inverse=True)
    return first[which]


def _link(table: pa.Table, percent: int) -> pa.Table:
    """New links among the documents of one task, as stars; where some visit, they are compared with the others only."""
    ids, known = table.column("doc_id").to_numpy(), table.column("component").to_numpy()
    visits = table.column("visits")
    root = linked_sets([np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()], percent, known,
                       cross=None if visits.null_count else visits.to_numpy())
    far = np.flatnonzero(root != first_equal(known))
    return pa.table({"a": ids[far], "b": ids[root[far]]})


def _compare(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between the sets that share ``group``, ``side`` and ``part``; each such task is bounded."""
    return sets.groupBy("group", "side", "part").applyInArrow(lambda table: _link(table, percent), "a bigint, b bigint")


def _side(number: str, *keys: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", *[F.lit(k) for k in keys]), F.col(number)).cast("int")


def _blocks(size: Column) -> Column:
    return F.ceil(size / BLOCK_SHINGLES).cast("int")


def unsettled(banded: DataFrame, components: DataFrame) -> DataFrame:
    """The rows of ``components`` (``doc_id, component``) that share a band of ``banded`` with another component."""
    rows = banded.join(apart(components, "doc_id"), "doc_id")
    mixed = rows.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return rows.join(apart(mixed, "band"), "band").select("doc_id", "component").distinct()


def _link_large_groups(sets: DataFrame, banded: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Components of all links, given those ``found`` within the blocks of groups that are too large for a task.

    ``sets`` has the documents of these groups. First the smallest documents of their
    components meet, in rounds, as long as a round links half of them; this joins what the
    blocks of a large group have in common. Then only documents that share a band with
    another component are compared: those outside a group's largest component visit all
    blocks of the group.
    """
    def current(found: DataFrame) -> DataFrame:
        return (sets.join(apart(found, "node"), F.col("doc_id") == F.col("node"), "left")
                .select(*sets.columns, F.coalesce("component", "doc_id").alias("component")))

    turn, met, linked = 0, 1, 1
    while 2 * linked >= met > 0:
        turn += 1
        leads = current(found).where("component = doc_id").checkpoint()
        counts = leads.groupBy("group").agg(_blocks(F.sum("n_shingles")).alias("sides"))
        links = _compare(leads.join(counts, "group").withColumn("side", _side("sides", turn))
                         .withColumn("part", F.lit(0)).withColumn("visits", F.lit(None).cast("boolean")), percent).checkpoint()
        met, linked = leads.count(), links.count()
        found = connected_components(links.union(found))
    left = current(found).join(unsettled(banded, current(found).select("doc_id", "component")).select("doc_id"), "doc_id").checkpoint()
    if left.isEmpty():
        return found
    sizes = left.groupBy("group", "component").agg(F.sum("n_shingles").alias("size"))
    largest = sizes.groupBy("group").agg(F.max_by("component", F.struct("size", "component")).alias("largest"),
                                         _blocks(F.sum("size")).alias("sides"), _blocks(F.sum("size") - F.max("size")).alias("parts"))
    left = left.join(largest, "group")
    home = (left.withColumn("side", _side("sides")).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("visits", F.lit(False)))
    visitors = (left.where("component <> largest").withColumn("side", F.explode(F.sequence(F.lit(0), F.col("sides") - 1)))
                .withColumn("part", _side("parts")).withColumn("visits", F.lit(True)))
    return connected_components(_compare(home.unionByName(visitors), percent).union(found))


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id, kept``.

    Documents are linked when their sets of distinct five-word shingles overlap by
    ``percent`` (``LEAST_PERCENT`` at least) or more; ``component_id`` is the smallest id reachable over
    links, and that document is kept. Documents without words are linked with nothing.
    Ids are expected to be present and unique; rows that repeat an id share its result,
    and a row without an id is its own component, with a null ``component_id``.

    1. Documents with equal sets are folded into one member.
    2. Members that share a band with a bucket's smallest member are grouped; two
       members over the limit share a bucket, so no group cuts a link.
    3. Each group is compared in one task. A group of more than ``BLOCK_SHINGLES`` is split
       into blocks; between blocks, only documents that are not yet connected are compared.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"pairs below {LEAST_PERCENT}% may share no band, got a limit of {percent}%")
    spark = docs.sparkSession
    shared_dir(spark)
    ship_package(spark)
    sketches = map_batches(docs.select("doc_id", "text"), _sketch, SKETCH).checkpoint()
    same = ["set_a", "set_b", "n_shingles"]
    members = (sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
               .agg(F.min(F.struct("doc_id", "bands")).alias("m")).select("m.*", *same).checkpoint())
    banded = members.select("doc_id", F.explode("bands").alias("band"))
    leads = banded.groupBy("band").agg(F.min("doc_id").alias("lead"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(banded.join(leads, "band").select(F.col("doc_id").alias("a"), F.col("lead").alias("b")))
    groups = groups.select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    blocks = groups.join(members, "doc_id").groupBy("group").agg(_blocks(F.sum("n_shingles")).alias("sides"))
    groups = groups.join(blocks, "group").checkpoint()

    def sets_of(rows: DataFrame) -> DataFrame:
        return map_batches(docs.select("doc_id", "text").join(rows, "doc_id"), _sets,
                           "doc_id bigint, group bigint, sides int, n_shingles bigint, shingles binary")

    alone = (sets_of(groups).withColumn("component", F.col("doc_id")).withColumn("side", _side("sides"))
             .withColumn("part", F.lit(0)).withColumn("visits", F.lit(None).cast("boolean")))
    found = connected_components(_compare(alone, percent))
    large = groups.where("sides > 1")
    if not large.isEmpty():
        found = _link_large_groups(sets_of(large).drop("sides").checkpoint(), banded, found, percent)
    whole = members.join(found, members.doc_id == found.node, "left").select(
        *same, F.coalesce("component", "doc_id").alias("component_id"))
    return (sketches.drop("bands").join(apart(whole, *same), same, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_copies(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id.

    Documents without words are linked with nothing and stay, as do rows without an id.
    """
    copies = near_duplicates(docs, percent).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def near_deduplicate_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Components of near copies among the stored documents."""
    return near_duplicates(read_documents(spark, root))
