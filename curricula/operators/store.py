"""The stored catalogue: partitioned Parquet tables, merges and partition replacement.

A catalogue is a folder with one Parquet table per name; the three per-university
tables are partitioned by ``university_id``, so one university's rows are one
folder that a job can replace without touching the others. Parquet has no row
updates, so every change is "compute the new rows, stage them, validate them,
overwrite the partition".
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curricula.operators.numbering import number_rows
from curricula.schemas import CATALOG_TABLES, TABLES
from curricula.session import shared_dir
from curricula.sources.tables import read_table

# Key columns of the catalogue tables (the bridge has none) and the columns that
# must never be NULL in a stored row.
KEYS = {
    "university_info": ("id",),
    "programs_info": ("program", "university_id"),
    "courses_info": ("course", "program", "university_id"),
    "programs_courses": (),
}
REQUIRED = {
    "university_info": ("id", "university"),
    "programs_info": ("program", "university_id", "seq"),
    "courses_info": ("course", "program", "university_id", "description", "seq"),
    "programs_courses": ("program", "course", "university_id", "seq"),
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def table_dir(catalog: str, table: str) -> str:
    return f"{catalog.rstrip('/')}/{table}"


def read_catalog(spark: SparkSession, catalog: str, table: str) -> DataFrame:
    """A catalogue table with its declared schema (partition column type included)."""
    schema = TABLES[table]
    return spark.read.schema(schema).parquet(table_dir(catalog, table)).select(*schema.fieldNames())


def write_table(df: DataFrame, catalog: str, table: str) -> None:
    """Write a whole catalogue table; per-university tables are partitioned.

    Rows are not shuffled for the write: each task writes one file per university
    it holds, so a large university is written by many tasks.
    """
    cols = [f.name for f in TABLES[table].fields]
    out = df.select(*cols)
    writer = out.write.mode("overwrite")
    if table in CATALOG_TABLES:
        writer = out.sortWithinPartitions("university_id").write.mode("overwrite").partitionBy("university_id")
    writer.parquet(table_dir(catalog, table))


def init_catalog(spark: SparkSession, source_root: str, catalog: str,
                 tables: Sequence[str] = ("university_info",) + CATALOG_TABLES) -> str:
    """Create the catalogue tables under ``catalog`` from flat stored tables, if absent.

    Tables that already exist are left as they are, so this is idempotent.
    """
    for table in tables:
        if not path_exists(spark, table_dir(catalog, table)):
            write_table(read_table(spark, source_root, table), catalog, table)
    return catalog


def new_catalog(spark: SparkSession, source_root: str, tables: Sequence[str]) -> str:
    """A fresh catalogue in the shared folder, built from the flat stored tables."""
    catalog = f"{shared_dir(spark)}/catalog-{uuid.uuid4().hex}"
    return init_catalog(spark, source_root, catalog, tables)


def validate(df: DataFrame, table: str, university_id: int | None = None) -> None:
    """Fail unless required columns are filled, keys are unique and ids are as expected.

    One aggregate pass over the staged rows plus, for keyed tables, one grouped
    count of the key.
    """
    checks = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in REQUIRED[table]]
    if university_id is not None:
        checks.append(F.count_if(F.col("university_id") != F.lit(university_id)).alias("other_university"))
    bad = {k: v for k, v in df.agg(*checks).first().asDict().items() if v}
    keys = KEYS[table]
    if keys:
        dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
        if dup:
            bad["duplicate_key"] = dup
    if bad:
        raise ValueError(f"{table}: staged rows fail validation: {bad}")


def stage(df: DataFrame, table: str) -> tuple[DataFrame, str]:
    """Write ``df`` to a new staging folder in the shared folder and read it back."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/staging/{table}-{uuid.uuid4().hex}"
    cols = [f.name for f in TABLES[table].fields]
    df.select(*cols).write.parquet(path)
    return spark.read.schema(TABLES[table]).parquet(path), path


def replace_university(catalog: str, table: str, university_id: int, df: DataFrame) -> None:
    """Replace one university's rows of a per-university table; others stay as they are.

    The new rows are staged and validated first, so a frame computed from the
    partition itself is fully read before the partition is overwritten, and a bad
    frame never reaches it. An empty frame leaves the partition empty.
    """
    spark = df.sparkSession
    staged, path = stage(df, table)
    validate(staged, table, university_id)
    cols = [f.name for f in TABLES[table].fields if f.name != "university_id"]
    (staged.select(*cols).write.mode("overwrite")
     .parquet(f"{table_dir(catalog, table)}/university_id={int(university_id)}"))
    _remove_own(spark, path)


def append_rows(catalog: str, table: str, df: DataFrame) -> None:
    """Append validated rows to a catalogue table."""
    cols = [f.name for f in TABLES[table].fields]
    out = df.select(*cols)
    writer = out.write.mode("append")
    if table in CATALOG_TABLES:
        writer = writer.partitionBy("university_id")
    writer.parquet(table_dir(catalog, table))


# ---------------------------------------------------------------------------
# Merging a new snapshot into the stored one


def merge_snapshots(new: DataFrame, old: DataFrame) -> DataFrame:
    """Full outer join on every shared column, NULL matching NULL, tagged by origin.

    ``presence`` is ``both``, ``left_only`` (new only) or ``right_only`` (old only).
    Old rows are never removed, repeats multiply as a join does, and columns only the
    old snapshot has (such as ``short_des``) are carried over from it.
    """
    shared = [c for c in new.columns if c in old.columns]
    old_only = [c for c in old.columns if c not in shared]
    l = new.select(*[F.col(c).alias(f"l_{c}") for c in shared], F.lit(True).alias("_in_new"))
    r = old.select(*[F.col(c).alias(f"r_{c}") for c in shared], *old_only, F.lit(True).alias("_in_old"))
    cond = None
    for c in shared:
        e = F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}"))
        cond = e if cond is None else cond & e
    j = l.join(r, cond, "full")
    presence = (F.when(F.col("_in_new").isNotNull() & F.col("_in_old").isNotNull(), F.lit("both"))
                .when(F.col("_in_new").isNotNull(), F.lit("left_only")).otherwise(F.lit("right_only")))
    return j.select(*[F.when(F.col("_in_new").isNotNull(), F.col(f"l_{c}")).otherwise(F.col(f"r_{c}")).alias(c)
                      for c in shared], *old_only, presence.alias("presence"))


def count_new_rows(merged: DataFrame, table: str) -> DataFrame:
    """Rows a merge found only in the new snapshot, per university."""
    return (merged.groupBy("university_id")
            .agg(F.count_if(F.col("presence") == "left_only").alias("n_new"))
            .select(F.lit(table).alias("table_name"), "university_id", "n_new"))


def merge_courses(new: DataFrame, old: DataFrame) -> DataFrame:
    """Merge a course snapshot so each ``(course, program, university_id)`` keeps one row.

    ``new`` has ``course, program, university_id, description, pos`` (``pos`` is the
    visit order). The new text wins; an existing key keeps its ``seq`` and keeps its
    summary only if the text is unchanged; new keys are numbered after the
    university's highest stored ``seq`` in ``pos`` order.
    """
    key = ["course", "program", "university_id"]
    n = new.select(*key, F.col("description").alias("new_description"), "pos")
    o = old.select(*key, F.col("description").alias("old_description"), "short_des", "seq")
    j = n.join(o, key, "full")
    kept = j.where(F.col("seq").isNotNull())
    fresh = j.where(F.col("seq").isNull())
    top = old.groupBy("university_id").agg(F.max("seq").alias("top"))
    fresh = (number_rows(fresh.join(top, "university_id", "left"), ["university_id"],
                         ["pos", "course", "program"], "_k")
             .withColumn("seq", F.coalesce("top", F.lit(0)) + F.col("_k"))
             .drop("top", "_k"))
    both = kept.unionByName(fresh)
    same = F.col("new_description").isNull() | (F.col("new_description") == F.col("old_description"))
    return both.select(*key, F.coalesce("new_description", "old_description").alias("description"),
                       F.when(same, F.col("short_des")).alias("short_des"), F.col("seq").cast("long"))


def bridge_counts(df: DataFrame) -> DataFrame:
    """``(program, course, university_id, n)``: how often each bridge triple occurs."""
    return df.groupBy("program", "course", "university_id").agg(F.count(F.lit(1)).alias("n"))


def merge_bridge(new: DataFrame, old: DataFrame) -> DataFrame:
    """Per bridge triple, ``max(m, n)`` occurrences for ``m`` new and ``n`` stored ones.

    Both sides are counted before the join, so a triple repeated many times is one
    row in the join and nothing multiplies.
    """
    key = ["program", "course", "university_id"]
    m = bridge_counts(new).withColumnRenamed("n", "m")
    n = bridge_counts(old)
    return (m.join(n, key, "full")
            .select(*key, F.greatest(F.coalesce("m", F.lit(0)), F.coalesce("n", F.lit(0))).alias("n_rows")))


def expand_bridge(counts: DataFrame, old: DataFrame, new: DataFrame | None = None) -> DataFrame:
    """Bridge rows from merged counts: stored occurrences keep their ``seq``, extra ones
    (``n_rows`` above the stored count) are numbered after the university's highest."""
    key = ["program", "course", "university_id"]
    # A merge never counts less than what is stored, so every stored row stays.
    kept = old.select(*key, "seq")
    have = bridge_counts(old)
    extra = (counts.join(have, key, "left")
             .withColumn("missing", F.col("n_rows") - F.coalesce("n", F.lit(0)))
             .where(F.col("missing") > 0))
    if new is not None:
        first_pos = new.groupBy(*key).agg(F.min("pos").alias("pos"))
        extra = extra.join(first_pos, key, "left")
    else:
        extra = extra.withColumn("pos", F.lit(0))
    extra = extra.select(*key, "pos", F.explode(F.sequence(F.lit(1), F.col("missing"))).alias("k"))
    top = old.groupBy("university_id").agg(F.max("seq").alias("top"))
    extra = (number_rows(extra.join(top, "university_id", "left"), ["university_id"],
                         ["pos", "program", "course", "k"], "_k")
             .select(*key, (F.coalesce("top", F.lit(0)) + F.col("_k")).cast("long").alias("seq")))
    return kept.unionByName(extra)


# ---------------------------------------------------------------------------
# Summaries written back


def replace_partitions(catalog: str, frames: Mapping[str, DataFrame]) -> None:
    """Replace the partitions of every university present in a table's frame with its rows.

    All tables are staged and validated before the first partition changes, so a
    faulty table leaves the catalogue as it was. Partitions of universities absent
    from a frame are not touched.
    """
    staged = {table: stage(df, table) for table, df in frames.items()}
    for table, (rows, _) in staged.items():
        validate(rows, table)
    for table, (rows, path) in staged.items():
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("university_id").parquet(table_dir(catalog, table)))
        _remove_own(rows.sparkSession, path)


def merge_programs(new: DataFrame, old: DataFrame) -> DataFrame:
    """Merge a program snapshot: one row per ``(program, university_id)``; the new grade
    wins when it has one; stored programs keep their ``seq``, new ones follow in
    ``pos`` order. A program listed more than once counts where it comes first.
    Programs no longer listed stay."""
    key = ["program", "university_id"]
    first = new.groupBy(*key).agg(F.min(F.struct("pos", "grade")).alias("first"))
    j = (first.select(*key, F.col("first.grade").alias("new_grade"), "first.pos")
         .join(old.select(*key, F.col("grade").alias("old_grade"), "seq"), key, "full"))
    kept = j.where(F.col("seq").isNotNull())
    top = old.groupBy("university_id").agg(F.max("seq").alias("top"))
    fresh = (number_rows(j.where(F.col("seq").isNull()).join(top, "university_id", "left"), ["university_id"],
                         ["pos", "program", "new_grade"], "_k")
             .withColumn("seq", F.coalesce("top", F.lit(0)) + F.col("_k")).drop("top", "_k"))
    return kept.unionByName(fresh).select(*key, F.coalesce("new_grade", "old_grade").alias("grade"),
                                          F.col("seq").cast("long"))
