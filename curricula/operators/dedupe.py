"""Order-sensitive deduplication.

Three different rules occur in the catalogue, and they disagree on the same rows:
on ``(a,u1) (b,u1) (b,u2)`` keeping the first per name keeps rows 1 and 2, the
either-key rule keeps 1 and 3 (a rejected row claims nothing), and the both-seen rule
keeps all three.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dedupe_first(df: DataFrame, scope: Sequence[str], key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row of each ``key`` within ``scope`` in ``order``."""
    w = Window.partitionBy(*scope, *key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedupe_both_seen(df: DataFrame, scope: Sequence[str], order: Sequence[str], a: str, b: str) -> DataFrame:
    """Drop a row only if an earlier row had its ``a`` and an earlier one (maybe another)
    its ``b``. Equivalent to keeping rows that are first for ``a`` or first for ``b``."""
    wa = Window.partitionBy(*scope, a).orderBy(*order)
    wb = Window.partitionBy(*scope, b).orderBy(*order)
    return (df.withColumn("_ra", F.row_number().over(wa)).withColumn("_rb", F.row_number().over(wb))
            .where((F.col("_ra") == 1) | (F.col("_rb") == 1)).drop("_ra", "_rb"))


def dedupe_either_key(df: DataFrame, scope: Sequence[str], order: str, a: str, b: str) -> DataFrame:
    """Keep a row only if neither its ``a`` nor its ``b`` belongs to a row kept before it.

    The rule is greedy (a rejected row claims nothing), so it is folded over each
    scope's rows in order. A scope is one page's links, which a page bounds.
    """
    cols = [c for c in df.columns if c not in scope]
    rows = F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in cols])))
    init = F.struct(F.array().cast("array<string>").alias("sa"), F.array().cast("array<string>").alias("sb"),
                    F.slice(rows, 1, 0).alias("kept"))

    def step(acc, x):
        fresh = (~F.coalesce(F.array_contains(acc["sa"], x[a]), F.lit(False))
                 & ~F.coalesce(F.array_contains(acc["sb"], x[b]), F.lit(False)))
        return F.struct(
            F.when(fresh, F.concat(acc["sa"], F.array(x[a]))).otherwise(acc["sa"]).alias("sa"),
            F.when(fresh, F.concat(acc["sb"], F.array(x[b]))).otherwise(acc["sb"]).alias("sb"),
            F.when(fresh, F.concat(acc["kept"], F.array(x))).otherwise(acc["kept"]).alias("kept"))
    folded = df.groupBy(*scope).agg(F.aggregate(rows, init, step, lambda acc: acc["kept"]).alias("_kept"))
    return folded.select(*scope, F.inline("_kept")).select(*df.columns)
