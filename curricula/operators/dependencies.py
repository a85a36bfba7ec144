"""Levels and circles of a dependency graph, computed in rounds over its distributed edges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curricula.session import shared_dir


def _trimmed(edges: DataFrame) -> DataFrame:
    """Edges between nodes that have edges both in and out, as all nodes of a circle do."""
    count = edges.count()
    while count:
        edges = (edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi")
                 .join(edges.select(F.col("a").alias("b")).distinct(), "b", "left_semi").select("a", "b").checkpoint())
        before, count = count, edges.count()
        if count == before:
            break
    return edges


def _least_ancestors(edges: DataFrame) -> DataFrame:
    """``node, low``: the least node from which each node can be reached, itself included."""
    low = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("low", F.col("node")).checkpoint()
    while True:
        passed = edges.join(low.withColumnRenamed("node", "a"), "a").select(F.col("b").alias("node"), "low")
        new = low.union(passed).groupBy("node").agg(F.min("low").alias("low")).checkpoint()
        if new.join(low, ["node", "low"], "left_anti").isEmpty():
            return new
        low = new


def circles(edges: DataFrame) -> DataFrame:
    """``node, circle`` of all nodes that reach themselves; ``circle`` is the least node that each can reach and be reached from.

    Every round gives each node its least ancestor. The nodes that lead back to that ancestor
    form its circle; edges between nodes of different ancestors can't be part of one.
    """
    found = []
    while True:
        edges = _trimmed(edges)
        if edges.isEmpty():
            break
        low = _least_ancestors(edges)
        sides = [low.select(F.col("node").alias(c), F.col("low").alias(f"low_{c}")) for c in "ab"]
        edges = edges.join(sides[0], "a").join(sides[1], "b").where("low_a = low_b").select("a", "b").checkpoint()
        members = front = low.where("node = low").checkpoint()
        while not front.isEmpty():
            back = edges.join(front.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "low").distinct()
            front = back.join(members, "node", "left_anti").checkpoint()
            members = members.union(front)
        members = members.checkpoint()
        # An ancestor that nothing leads back to is alone.
        alone = members.groupBy("low").agg(F.count("*").alias("n")).where("n = 1").select("low")
        found.append(members.join(alone, "low", "left_anti").select("node", F.col("low").alias("circle")))
        gone = members.select("node")
        edges = edges.join(gone.withColumnRenamed("node", "a"), "a", "left_anti").join(gone.withColumnRenamed("node", "b"), "b", "left_anti").select("a", "b").checkpoint()
    return reduce(DataFrame.union, found) if found else edges.toDF("node", "circle")


def dependency_levels(edges: DataFrame) -> DataFrame:
    """``node, level, circle`` of every node of ``edges`` (``a`` depends on ``b``, two different nodes).

    ``level`` is 0 for nodes that depend on none, else one more than the highest level they depend
    on. Nodes that depend on each other share a ``circle``, null for all others, and a level.
    Each round places the nodes whose dependencies are placed, so there are as many rounds
    as levels; rounds are written to the shared folder.
    """
    shared_dir(edges.sparkSession)
    edges = edges.distinct().checkpoint()
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    groups = (nodes.join(circles(edges), "node", "left").withColumn("group", F.coalesce("circle", "node"))).checkpoint()
    for side in "ab":
        edges = edges.join(groups.select(F.col("node").alias(side), F.col("group").alias(f"group_{side}")), side)
    todo = edges.where("group_a <> group_b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b")).distinct().checkpoint()
    placed = groups.select(F.col("group").alias("node")).distinct().join(todo.select(F.col("a").alias("node")), "node", "left_anti")
    placed = placed.withColumn("level", F.lit(0)).checkpoint()
    while not todo.isEmpty():
        ready = (todo.join(placed.withColumnRenamed("node", "b"), "b", "left").groupBy("a")
                 .agg((F.max("level") + 1).alias("level"), F.count("level").alias("n"), F.count("*").alias("all"))
                 .where("n = all").select(F.col("a").alias("node"), "level").checkpoint())
        placed = placed.union(ready)
        todo = todo.join(ready.select(F.col("node").alias("a")), "a", "left_anti").select("a", "b").checkpoint()
    return groups.join(placed.withColumnRenamed("node", "group"), "group").select("node", "level", "circle")
