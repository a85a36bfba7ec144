"""Text reports of answered summary requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curricula.session import shared_dir


def report_lines(summaries: DataFrame) -> DataFrame:
    """File layout: per request, five lines per course in position order.

    ``University: U``, ``Program: P``, the course, its summary and an empty line;
    ``line_no`` counts from 0 through the request's report.
    """
    w = Window.partitionBy("request_id").orderBy("pos")
    block = summaries.withColumn("block", F.row_number().over(w) - 1)
    lines = F.array(F.concat(F.lit("University: "), F.col("university")),
                    F.concat(F.lit("Program: "), F.col("program")),
                    F.col("course"), F.col("summary"), F.lit(""))
    return (block.select("request_id", "block", F.posexplode(lines).alias("k", "line"))
            .select("request_id", (F.col("block") * 5 + F.col("k")).cast("int").alias("line_no"), "line"))


def display_lines(summaries: DataFrame) -> DataFrame:
    """Display layout: the two header lines once per request, then course and summary blocks."""
    w = Window.partitionBy("request_id").orderBy("pos")
    block = summaries.withColumn("block", F.row_number().over(w) - 1)
    header = (block.where(F.col("block") == 0)
              .select("request_id", F.posexplode(F.array(F.concat(F.lit("University: "), F.col("university")),
                                                         F.concat(F.lit("Program: "), F.col("program"))))
                      .alias("line_no", "line")))
    body = block.select("request_id", "block",
                        F.posexplode(F.array(F.col("course"), F.col("summary"), F.lit(""))).alias("k", "line"))
    body = body.select("request_id", (F.col("block") * 3 + F.col("k") + 2).alias("line_no"), "line")
    return header.unionByName(body).select("request_id", F.col("line_no").cast("int"), "line")


def write_reports(summaries: DataFrame, path: str) -> DataFrame:
    """Write one text report per request under ``path/request_id=<id>/`` and return the lines.

    The lines are checkpointed first, so the summaries behind them are computed
    once. Only the reports of the requests written are replaced.
    """
    shared_dir(summaries.sparkSession)
    lines = report_lines(summaries).checkpoint()
    (lines.repartition("request_id").sortWithinPartitions("request_id", "line_no")
     .select("request_id", "line")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("request_id").text(path))
    return lines
