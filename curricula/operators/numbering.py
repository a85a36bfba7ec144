"""Dense row numbers within coarse groups, without holding a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curricula.session import shared_dir


def number_rows(df: DataFrame, by: Sequence[str], order: Sequence[str | Column], name: str,
                first: int = 1, materialize: bool = False) -> DataFrame:
    """``df`` with ``name`` = ``first``, ``first + 1``, ... within each ``by`` group, in ``order``.

    The result equals ``row_number() + first - 1`` over
    ``Window.partitionBy(*by).orderBy(*order)`` whenever ``order`` ranks apart every
    two rows of a group that differ. Such a window holds a whole group in one task;
    here a university, which may hold a third of a table, is spread over all tasks:

    1. rows are range-partitioned on ``by`` and ``order`` and sorted in each partition,
       so each group is a run of consecutive partitions;
    2. each row takes its position in its partition, and the ranged rows are
       checkpointed to the shared folder, so positions and the counts below come
       from one partitioning;
    3. per partition and group, the first position and the row count form a table
       of pieces; a running sum over earlier pieces of the group gives each piece's
       shift, and rows are numbered by position plus shift.

    The table of pieces has at most one row per partition plus one per group,
    whatever the number of rows; adaptive execution broadcasts it when its measured
    size allows.

    The range partitioner samples its input before shuffling it, which runs the
    input's plan twice; ``materialize`` checkpoints ``df`` first, for inputs whose
    plan is costly (such as rows extracted from pages).
    """
    spark = df.sparkSession
    shared_dir(spark)
    keys = [F.col(c) for c in by] + [F.col(c) if isinstance(c, str) else c for c in order]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if materialize:
        df = df.checkpoint()
    ranged = (df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id())
              .checkpoint())
    groups = [f"_group_{i}" for i in range(len(by))]
    pieces = ranged.groupBy("_part", *by).agg(F.min("_row").alias("_start"), F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = pieces.select(
        F.col("_part").alias("_piece"), *[F.col(c).alias(g) for c, g in zip(by, groups)],
        (F.coalesce(F.sum("_size").over(earlier), F.lit(0)) - F.col("_start") + F.lit(first)).alias("_shift"))
    same_piece = F.col("_part") == F.col("_piece")
    for c, g in zip(by, groups):
        same_piece = same_piece & F.col(c).eqNullSafe(F.col(g))
    return (ranged.join(shifts, same_piece)
            .withColumn(name, (F.col("_row") + F.col("_shift")).cast("bigint"))
            .drop("_part", "_row", "_piece", "_shift", *groups))
