"""Mixing sources to target weights along a curriculum.

Each source has a weight at fixed points of the training run, linear in between. The
integral of that schedule is the source's demand for words up to any moment. A
source's documents are laid end to end in a reproducible random order, once or more,
and each copy is placed at the moment when the demand reaches it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curricula.llm.tables import read_documents

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2
# A source's weight at the start, middle and end of training, relative to its mean, for
# the weights above: the heavy sources lead, the light ones come late.
SHAPES = ((1.5, 1.0, 0.5), (1.0, 1.0, 1.0), (0.5, 1.0, 1.5))
# Each source is laid out in this many slices, each summed by a task of its own.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   repeats: float = MAX_REPEATS) -> DataFrame:
    """``sizes`` (``source, source_size``) with ``number`` and ``target`` words of each source.

    Sources are numbered by code point, null last, and take ``weights`` in turn. Together
    they get ``share`` of all words. A target stops at ``repeats`` times its source, and
    the excess goes to the others by weight until none is above. Sources fill up in the
    order of their size for their weight, so running sums over the sources tell which do.
    The table has one row per source, whatever the number of documents.
    """
    turn = F.lit(None)
    for k, weight in enumerate(weights):
        turn = F.when(F.col("number") % len(weights) == k, F.lit(float(weight))).otherwise(turn)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    rows = (sizes.withColumn("number", F.row_number().over(by_name) - 1).withColumn("weight", turn)
            .withColumn("cap", repeats * F.col("source_size").cast("double")))
    before, everything = fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    rows = rows.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") < F.col("cap"))
    # Once a source stays below its cap, all later ones do, at the same level.
    first = F.min(F.when(F.col("open"), F.struct(F.col("cap") / F.col("weight"), "number", "level"))).over(everything)["level"]
    return rows.select("source", "source_size", "number",
                       F.when(F.col("open"), first * F.col("weight")).otherwise(F.col("cap")).alias("target"))


def moment(part: Column, shape: tuple[Column, Column, Column]) -> Column:
    """When a source's demand reaches ``part`` (0 to 1) of its total: the inverse of the integrated schedule.

    ``shape`` holds the weights at moments 0, 0.5 and 1. Within a half the demand is
    quadratic in time, so each half has a closed inverse.
    """
    a, b, c = shape
    whole = (a + 2 * b + c) / 4
    half = (a + b) / 4

    def inverse(need: Column, start: Column, end: Column) -> Column:
        # need = start * t + (end - start) * t^2, written so that a flat weight is no special case.
        return 2 * need / (start + F.sqrt(F.greatest(start * start + 4 * (end - start) * need, F.lit(0.0))))

    need = part * whole
    return F.when(need <= half, inverse(need, a, b)).otherwise(0.5 + inverse(need - half, b, c))


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, shapes: Sequence[Sequence[float]] = SHAPES,
        share: float = SHARE, repeats: int = MAX_REPEATS) -> DataFrame:
    """Per row of ``docs``: ``doc_id, size, source_size, target, taken, positions``.

    ``taken`` counts the words that the mix takes from the document, repeats included, and
    ``positions`` has the moment (0 to 1) of each copy in training. A source's copies are
    whole documents; the last one is taken if the target reaches its middle, so a source
    misses its target by half a document at most. Null and empty texts are never taken.
    The order within a source depends only on the rows, so reruns agree; rows that are
    equal in id and size may swap places.
    """
    return _placed(docs, weights, shapes, share, repeats).drop("document")


def _placed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, shapes: Sequence[Sequence[float]] = SHAPES,
            share: float = SHARE, repeats: int = MAX_REPEATS) -> DataFrame:
    """The columns of ``mix`` and the whole row of ``docs`` as ``document``, so that no id is needed to find it again."""
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct(*docs.columns).alias("document"))
    rows = rows.withColumn("draw", F.xxhash64("doc_id", "size")).withColumn("slice", F.pmod("draw", F.lit(SLICES)))
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, share, repeats)
    slices = slices.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("s"), F.col("slice").alias("n"), "slice_start", "source_size", "target", "number")
    order = Window.partitionBy("source", "slice").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("within", F.coalesce(F.sum("size").over(order), F.lit(0)))
              .join(slices, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("n")))
              .withColumn("start", F.col("slice_start") + F.col("within")))
    shape = []
    for k in range(3):
        value = F.lit(None)
        for turn, knots in enumerate(shapes):
            value = F.when(F.col("number") % len(shapes) == turn, F.lit(float(knots[k]))).otherwise(value)
        shape.append(value)
    copies = F.array(*[F.when((F.col("size") > 0) & (F.lit(r) * F.col("source_size") + F.col("start") + F.col("size") / 2 <= F.col("target")),
                              moment((F.lit(r) * F.col("source_size") + F.col("start")) / F.col("target"), tuple(shape)))
                       for r in range(repeats)])
    return (placed.withColumn("positions", F.array_compact(copies))
            .select("doc_id", "size", "source_size", "target", (F.size("positions") * F.col("size")).alias("taken"), "positions", "document"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: ``docs`` in training order, each row as often as it is taken, with its ``training_position``.

    A column of that name is replaced.
    """
    places = _placed(docs.drop("training_position")).select("document", F.explode("positions").alias("training_position"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (places.repartitionByRange(tasks, "training_position")
            .sortWithinPartitions("training_position").select("document.*", "training_position"))


def mix_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The mix of the stored documents' sources."""
    return mix(read_documents(spark, root))
