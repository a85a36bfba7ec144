"""Scores of pages by how prominently other pages link to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curricula.session import shared_dir

DAMPING = 0.85
# Rounds end when none adds more than this share to any page's score.
TOLERANCE = 1e-5


def page_scores(pages: DataFrame, links: DataFrame) -> DataFrame:
    """``url, score`` of every row of ``pages`` (``url``): the stationary scores of random surfing, which sum to 1.

    ``links`` has distinct pairs ``url, target`` of different pages. A surfer follows a link with
    probability ``DAMPING``, else, and on pages without links, goes to any page.

    Jumps reach all pages alike, so they only scale the result: scores are summed up from
    ever longer chains of links and scaled at the end. Each round shuffles one row per page
    with its partly summed contributions and is written to the shared folder.
    """
    shared_dir(pages.sparkSession)
    degree = links.groupBy("url").agg((F.lit(DAMPING) / F.count("*")).alias("share"))
    links = links.join(degree, "url").checkpoint()
    state = pages.select("url", F.lit(1.0).alias("added"), F.lit(1.0).alias("score")).checkpoint()
    while True:
        passed = (links.join(state.where("added > 0").select("url", "added"), "url")
                  .select(F.col("target").alias("url"), (F.col("added") * F.col("share")).alias("added"), (F.col("added") * F.col("share")).alias("score")))
        state = (state.select("url", F.lit(0.0).alias("added"), "score").union(passed)
                 .groupBy("url").agg(F.sum("added").alias("added"), F.sum("score").alias("score")).checkpoint())
        growth, total = state.agg(F.max(F.col("added") / F.col("score")), F.sum("score")).first()
        if (growth or 0) <= TOLERANCE:
            return state.select("url", (F.col("score") / F.lit(total)).alias("score"))
