"""Linking tool calls with their results in chat transcripts.

Assistant messages carry calls as JSON, ``{"tool_calls": [{"id", "name", "arguments"}]}``;
tool messages carry results, ``{"tool_call_id", "content"}``. An argument may refer to an
earlier result by ``{"$ref": "<call id>"}``, so calls are put in an order in which every
referred call comes first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curricula.operators.numbering import number_rows
from curricula.session import shared_dir

# JSON types by the beginning of the name that Spark gives a parsed value's type.
KINDS = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DECIMAL|DOUBLE", "boolean": "BOOLEAN", "array": "ARRAY", "object": "OBJECT"}


def _schema_map(tools: Mapping[str, Mapping[str, tuple[str, bool]]], required: bool) -> Column:
    """Argument types of each tool as a literal map; only the required ones, or all."""
    of_tools = []
    for tool, arguments in tools.items():
        entries = [F.lit(x) for name, (kind, needed) in arguments.items() if needed or not required for x in (name, kind)]
        of_tools += [F.lit(tool), F.create_map(*entries) if entries else F.create_map().cast("map<string,string>")]
    return F.create_map(*of_tools)


def argument_problems(name: Column, arguments: Column, tools: Mapping[str, Mapping[str, tuple[str, bool]]]) -> Column:
    """Sorted problems of parsed ``arguments`` under the schema of the tool ``name``; empty if valid."""
    declared = F.try_element_at(_schema_map(tools, False), name)
    needed = F.try_element_at(_schema_map(tools, True), name)
    given = F.try_variant_get(arguments, "$", "map<string,variant>")
    patterns = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])

    def check(key: Column, value: Column) -> Column:
        kind = F.try_element_at(declared, key)
        refers = F.try_variant_get(value, "$.$ref", "string").isNotNull()
        fits = refers | F.rlike(F.schema_of_variant(value), F.concat(F.lit("^("), F.try_element_at(patterns, kind), F.lit(")")))
        return F.when(kind.isNull(), F.concat(F.lit("unknown argument "), key)).when(~fits, F.concat(key, F.lit(" is not of type "), kind))

    wrong = F.transform(F.map_entries(given), lambda e: check(e["key"], e["value"]))
    missing = F.transform(F.array_except(F.map_keys(needed), F.map_keys(given)), lambda k: F.concat(F.lit("missing argument "), k))
    return (F.when(name.isNull() | declared.isNull(), F.array(F.lit("unknown tool")))
            .when(given.isNull(), F.array(F.lit("arguments are not an object")))
            .otherwise(F.array_sort(F.array_compact(F.concat(wrong, missing)))))


def _levels(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, level``: one more than the highest level referred to, 0 without references.

    Each round places the calls whose references are all placed, so there are as many
    rounds as the longest chain of references. Calls on a cycle, or that refer to an unknown
    call, are never placed.
    """
    edges = calls.select("conv_id", "call_id", F.explode("refs").alias("ref")).distinct().checkpoint()
    placed = calls.where(F.size("refs") == 0).select("conv_id", "call_id", F.lit(0).alias("level"))
    open_edges = edges
    while not open_edges.isEmpty():
        known = placed.select("conv_id", F.col("call_id").alias("ref"), "level")
        new = (open_edges.join(known, ["conv_id", "ref"], "left").groupBy("conv_id", "call_id")
               .agg((F.max("level") + 1).alias("level"), F.count("level").alias("n"), F.count("*").alias("all"))
               .where("n = all").select("conv_id", "call_id", "level").checkpoint())
        if new.isEmpty():
            break
        placed = placed.union(new)
        open_edges = open_edges.join(new, ["conv_id", "call_id"], "left_anti").checkpoint()
    return placed


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping[str, tuple[str, bool]]]) -> DataFrame:
    """One row per tool call and per result without a call, in order within each conversation.

    ``messages`` has ``conv_id, turn, role, text``; ``tools`` maps a tool's name to its
    arguments, each with a JSON type and whether it is required. Columns: ``conv_id``,
    ``position`` (from 0), ``call_id``, ``name``, ``call_turn``, ``result_turn``, ``status``
    (``linked``, ``no_result``, ``no_call``, or ``unordered`` for calls on a cycle of
    references or with an unknown one, which come last), ``problems`` of the arguments, and
    ``json``: the linked call with keys in alphabetical order and no white space.

    Of calls or results that repeat an id, the first one by turn counts. Messages that are
    null, no JSON or of another form hold no calls; calls and results without an id are
    left out, as are messages without a conversation.
    """
    shared_dir(messages.sparkSession)
    parsed = messages.where("conv_id is not null").select("conv_id", "turn", "role", F.try_parse_json("text").alias("v"))
    calls = (parsed.where("role = 'assistant'")
             .select("conv_id", "turn", F.posexplode(F.try_variant_get("v", "$.tool_calls", "array<variant>")).alias("at", "call"))
             .select("conv_id", "turn", "at", F.try_variant_get("call", "$.id", "string").alias("call_id"),
                     F.try_variant_get("call", "$.name", "string").alias("name"),
                     F.to_json(F.try_variant_get("call", "$.arguments", "variant")).alias("arguments"))
             .where("call_id is not null").groupBy("conv_id", "call_id")
             .agg(F.min(F.struct("turn", "at", "name", "arguments")).alias("c")).select("conv_id", "call_id", "c.*"))
    quoted = F.regexp_extract_all("arguments", F.lit(r'"\$ref":("(?:[^"\\]|\\.)*")'))
    refs = F.transform(quoted, lambda q: F.try_variant_get(F.try_parse_json(q), "$", "string"))
    calls = calls.withColumn("refs", F.coalesce(refs, F.array())).checkpoint()
    results = (parsed.where("role = 'tool'")
               .select("conv_id", "turn", F.try_variant_get("v", "$.tool_call_id", "string").alias("call_id"),
                       F.to_json(F.try_variant_get("v", "$.content", "variant")).alias("content"))
               .where("call_id is not null").groupBy("conv_id", "call_id")
               .agg(F.min(F.struct("turn", "content")).alias("r")))
    key = ["conv_id", "call_id"]
    linked = (calls.join(_levels(calls), key, "left").withColumn("called", F.lit(True))
              .join(results.hint("shuffle_hash"), key, "full"))
    arguments, content = F.try_parse_json("arguments"), F.try_parse_json(F.col("r.content"))
    rows = linked.select(
        *key, "name", F.col("turn").alias("call_turn"), F.col("r.turn").alias("result_turn"), "level", "at",
        F.when(F.col("called").isNull(), "no_call").when(F.col("level").isNull(), "unordered")
        .when(F.col("r").isNull(), "no_result").otherwise("linked").alias("status"),
        F.when(F.col("called"), argument_problems(F.col("name"), arguments, tools)).otherwise(F.array().cast("array<string>")).alias("problems"),
        F.to_json(F.struct(arguments.alias("arguments"), content.alias("content"), F.col("call_id").alias("id"), "name")).alias("json"))
    order = [F.col("level").asc_nulls_last(), F.coalesce("call_turn", "result_turn"), "at", "call_id"]
    return number_rows(rows, ["conv_id"], order, "position", first=0).select(
        "conv_id", "position", "call_id", "name", "call_turn", "result_turn", "status", "problems", "json")
