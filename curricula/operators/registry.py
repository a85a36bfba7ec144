"""Registering new universities from JSON submissions.

A submission is a JSON object ``{"id": "name", ...}``. Pairs are applied in
submission order, then in the object's text order; a pair is rejected when its id
is not an integer, or when its id or its exact name is already registered, by an
existing row or by an earlier accepted pair. A rejected pair claims nothing.

That rule is greedy, so it is computed in rounds rather than by one fold over all
pairs: in each round, every undecided pair that is the earliest undecided pair of
both its id and its name can no longer be blocked and is accepted; pairs sharing an
id or a name with an accepted pair are rejected. Each round decides at least the
earliest undecided pair, and in practice one or two rounds decide all of them.
Every round is a pair of windows and joins partitioned by id and by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curricula.functions.text import py_strip

# An integer as Python's int() reads it after stripping: optional sign, digits with
# single underscores between them.
INT_PATTERN = "^[+-]?[0-9](_?[0-9])*$"
# The outer shape of a JSON object with nothing after it.
OBJECT_PATTERN = "(?s)^\\s*\\{.*\\}\\s*$"


def submitted_pairs(registrations: DataFrame) -> DataFrame:
    """``(batch_id, order, key, id, name)`` of every pair of every well-formed batch.

    A NULL payload, invalid JSON or a non-object rejects its batch. A key repeated
    in one object keeps its first position and its last value. ``id`` is NULL when
    the key is not an integer.
    """
    parsed = registrations.select(
        "batch_id", "submitted_at",
        F.when(F.col("payload").rlike(OBJECT_PATTERN),
               F.from_json(F.concat(F.lit("["), "payload", F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false"}))
        .alias("objects"))
    # A parser reads a payload's first object and ignores the rest; as a list, all of it must hold.
    parsed = parsed.withColumn("m", F.when(F.size("objects") == 1, F.get("objects", 0)))
    entries = (parsed.where(F.col("m").isNotNull())
               .select("batch_id", "submitted_at", F.posexplode(F.map_entries("m")).alias("k", "e"))
               .select("batch_id", "submitted_at", "k", F.col("e.key").alias("key"), F.col("e.value").alias("name")))
    pairs = (entries.groupBy("batch_id", "submitted_at", "key")
             .agg(F.min("k").alias("k"), F.max_by("name", "k").alias("name")))
    raw = py_strip(F.col("key"))
    ident = F.when(raw.rlike(INT_PATTERN), F.replace(raw, F.lit("_"), F.lit("")).try_cast("bigint"))
    return pairs.select("batch_id", F.struct("submitted_at", "batch_id", "k").alias("order"), "key",
                        ident.alias("id"), "name")


def accept_pairs(existing: DataFrame, pairs: DataFrame, checkpoint: bool = True) -> DataFrame:
    """The accepted pairs ``(id, university, batch_id)`` in the greedy order.

    Pairs with a non-integer id, a taken id or a taken name are dropped first; the
    rest are decided in rounds (see the module docstring). ``checkpoint`` cuts the
    lineage between rounds.
    """
    taken_ids = existing.select(F.col("id"))
    taken_names = existing.select(F.col("university").alias("name"))
    todo = (pairs.where(F.col("id").isNotNull() & F.col("name").isNotNull())
            .join(taken_ids, "id", "left_anti").join(taken_names, "name", "left_anti")
            .select("id", "name", "batch_id", "order"))
    accepted = None
    while True:
        by_id = Window.partitionBy("id").orderBy("order")
        by_name = Window.partitionBy("name").orderBy("order")
        ranked = (todo.withColumn("_ri", F.row_number().over(by_id))
                  .withColumn("_rn", F.row_number().over(by_name)))
        winners = ranked.where((F.col("_ri") == 1) & (F.col("_rn") == 1)).select("id", "name", "batch_id", "order")
        if checkpoint:
            winners = winners.checkpoint()
        accepted = winners if accepted is None else accepted.unionByName(winners)
        todo = (todo.join(winners.select("id"), "id", "left_anti")
                .join(winners.select("name"), "name", "left_anti"))
        if checkpoint:
            todo = todo.checkpoint()
        if todo.isEmpty():
            break
    return accepted.select("id", F.col("name").alias("university"), "batch_id")


def register_universities(existing: DataFrame, registrations: DataFrame, checkpoint: bool = True) -> DataFrame:
    """The registry after applying ``registrations``: existing rows (``batch_id`` NULL)
    plus every accepted pair with its batch."""
    accepted = accept_pairs(existing, submitted_pairs(registrations), checkpoint)
    return (existing.select("id", "university", F.lit(None).cast("bigint").alias("batch_id"))
            .unionByName(accepted))
