"""Joining rows with the latest event at or before their own moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(rows: DataFrame, events: DataFrame, by: str) -> DataFrame:
    """``rows`` with ``event``: the latest event of the same ``by`` that is not after the row, NULL if none is.

    Both sides have ``moment``, a struct of a timestamp ``at`` and a number ``id`` that orders
    events of one time; ``events`` has a column ``event``. Rows without a moment have no event.

    Events are gathered by month, and months without events point to the last one before.
    So each row meets exactly one short list, however often its key occurs: a key with very
    many rows can be split over tasks, and one with very many events is spread over months.
    """
    month = F.date_trunc("month", "moment.at")
    last = rows.agg(F.max(month)).first()[0]
    lists = (events.groupBy(F.col(by).alias("_key"), month.alias("_month"))
             .agg(F.array_sort(F.collect_list(F.struct("moment", "event"))).alias("_events")))
    months = Window.partitionBy("_key").orderBy("_month")
    following = F.lead("_month").over(months)
    # Up to the month before the next one with events, or to the last month of any row.
    end = F.when(following.isNotNull(), F.add_months(following, -1).cast("timestamp")).otherwise(F.greatest("_month", F.lit(last)))
    before = F.lag(F.element_at("_events", -1)).over(months)
    calendar = (lists.withColumn("_before", before).withColumn("_end", end)
                .select("_key", "_events", "_before", F.explode(F.sequence("_month", "_end", F.expr("interval 1 month"))).alias("_month")))
    joined = rows.withColumn("_at", month).join(calendar, (F.col(by) == F.col("_key")) & (F.col("_at") == F.col("_month")), "left")
    past = F.filter("_events", lambda e: e["moment"] <= F.col("moment"))
    found = F.coalesce(F.try_element_at(past, F.lit(-1)), F.col("_before"))
    return joined.withColumn("event", found["event"]).drop("_key", "_events", "_before", "_month", "_at")
