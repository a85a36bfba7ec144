"""Ranked text search: the best texts for many queries at once, by BM25."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curricula.session import shared_dir

SATURATION, LENGTH_SHARE = 1.2, 0.75
WORD = r"[\p{L}\p{Nd}]+"
# The most texts, and the most sets of query words, that one task scores against each other.
TEXTS_AT_ONCE, SETS_AT_ONCE = 50_000, 10_000


def words_of(text: Column) -> Column:
    """Runs of letters and digits, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def word_index(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``no, doc, size, held``: each text's number of words, and how often (``f``) it holds each wanted one (``word_no``).

    ``texts`` has ``doc`` and ``text``; ``wanted`` has the numbered distinct words of all queries, a
    vocabulary that every task gets, so other words never leave the task that reads their text.
    ``no`` rises with ``doc``.
    """
    words = texts.select("doc", words_of(F.col("text")).alias("words")).select("doc", F.size("words").alias("size"), F.explode_outer("words").alias("word"))
    counts = words.join(F.broadcast(wanted), "word", "left").groupBy("doc", "size", "word_no").agg(F.count("*").alias("f"))
    held = F.collect_list(F.when(F.col("word_no").isNotNull(), F.struct("word_no", "f")))
    return counts.groupBy("doc", "size").agg(held.alias("held")).orderBy("doc").withColumn("no", F.monotonically_increasing_id()).checkpoint()


def best_of_block(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores a block of texts for a block of word sets and keeps each set's ``k`` best, ties by ``no``."""
    def score(texts: pa.Table, sets: pa.Table) -> pa.Table:
        no = texts["no"].to_numpy()
        row = np.repeat(np.arange(len(no)), pc.list_value_length(texts["words"]).to_numpy())
        word, part = pc.list_flatten(texts["words"]).to_numpy(), pc.list_flatten(texts["parts"]).to_numpy()
        by_word = np.argsort(word, kind="stable")
        distinct, starts = np.unique(word[by_word], return_index=True)
        holders = dict(zip(distinct.tolist(), zip(np.split(row[by_word], starts[1:]), np.split(part[by_word], starts[1:]))))
        found = [(np.empty(0, "int64"), np.empty(0, "int64"), np.empty(0))]
        for set_no, words in zip(sets["set_no"].to_pylist(), sets["words"].to_pylist()):
            total = np.zeros(len(no))
            for w in words:
                if w["word_no"] in holders:
                    rows, parts = holders[w["word_no"]]
                    total[rows] += w["rarity"] * parts
            hits = np.flatnonzero(total)
            if len(hits) > k:
                # Scores are compared after rounding, so a margin keeps texts that only round up to the k-th.
                hits = hits[total[hits] >= np.partition(total[hits], -k)[-k] - 1e-6]
            rounded = np.round(total[hits], 6)
            best = np.lexsort((no[hits], -rounded))[:k]
            found.append((np.full(len(best), set_no), no[hits][best], rounded[best]))
        return pa.table(dict(zip(("set_no", "no", "score"), map(np.concatenate, zip(*found)))))
    return score


def best_texts(queries: DataFrame, texts: DataFrame, k: int = 10) -> DataFrame:
    """``query, rank, doc, score``: the ``k`` texts with the highest score for each ``query``, ties by ``doc``.

    Queries that share their words, apart from those that no text holds, are scored once. Every
    block of such word sets meets every block of texts in a task, which hands on only the
    best texts of each set: scores of all other pairs are neither shuffled nor written.
    """
    spark = queries.sparkSession
    shared_dir(spark)
    asked = queries.select("query", F.explode(F.array_distinct(words_of(F.col("query")))).alias("word")).checkpoint()
    wanted = asked.select("word").distinct().withColumn("word_no", F.monotonically_increasing_id()).checkpoint()
    index = word_index(texts, wanted)
    n, mean = index.agg(F.count("*"), F.avg("size")).first()
    holders = index.select(F.explode("held.word_no").alias("word_no")).groupBy("word_no").agg(F.count("*").alias("holders"))
    rarity = F.log(1 + (F.lit(n) - F.col("holders") + 0.5) / (F.col("holders") + 0.5)) * (SATURATION + 1)
    weights = wanted.join(holders, "word_no").select("word", F.struct("word_no", rarity.alias("rarity")).alias("weight"))
    asked = asked.join(weights, "word").groupBy("query").agg(F.array_sort(F.collect_set("weight")).alias("words")).checkpoint()
    sets = asked.select("words").distinct().withColumn("set_no", F.monotonically_increasing_id()).checkpoint()

    # At least two blocks of texts per core keep the cluster busy.
    text_blocks = max(2 * spark.sparkContext.defaultParallelism, math.ceil(n / TEXTS_AT_ONCE))
    set_blocks = max(1, math.ceil(sets.count() / SETS_AT_ONCE))
    penalty = SATURATION * (1 - LENGTH_SHARE) + SATURATION * LENGTH_SHARE * F.col("size") / F.lit(mean or 1.0)
    block = ["text_block", "set_block"]
    left = index.where(F.size("held") > 0).select(
        "no", F.col("held.word_no").alias("words"), F.transform("held", lambda h: h["f"] / (h["f"] + penalty)).alias("parts"),
        (F.col("no") % text_blocks).cast("int").alias("text_block"), F.explode(F.sequence(F.lit(0), F.lit(set_blocks - 1))).alias("set_block"))
    right = sets.select("set_no", "words", F.explode(F.sequence(F.lit(0), F.lit(text_blocks - 1))).alias("text_block"),
                        (F.col("set_no") % set_blocks).cast("int").alias("set_block"))
    # The rows are few for the work they make, so Spark would merge the blocks into few tasks by their size.
    left, right = [side.repartition(text_blocks * set_blocks, *block) for side in (left, right)]
    scored = left.groupBy(*block).cogroup(right.groupBy(*block)).applyInArrow(best_of_block(k), "set_no long, no long, score double")
    ranked = (scored.withColumn("rank", F.row_number().over(Window.partitionBy("set_no").orderBy(F.col("score").desc(), "no")))
              .where(F.col("rank") <= k).join(index.select("no", "doc"), "no"))
    return asked.join(sets, "words").join(ranked, "set_no").select("query", "rank", "doc", "score")
