"""Alerts for routes whose arrivals run seriously late.

An alert is an unbroken series of late arrivals of a route, each at most ``pause_s``
seconds after the one before; any arrival that isn't late ends it.  Alerts are made in
two steps, so that new arrivals touch only their own days: the *pieces* of each local
day are found on their own, and pieces that meet at midnight are joined when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LATE_S = 600
PAUSE_S = 3600
ROUTE = ["agency", "route_id"]
#: ``opens`` and ``closes`` tell whether a piece has the route's first and last arrival of the day.
PIECES = (
    "route_id string, started_at long, ended_at long, arrivals long, trip_ids array<string>, worst_delay double, "
    "opens boolean, closes boolean, agency string, day date"
)


def alert_pieces(facts: DataFrame, late_s: int = LATE_S, pause_s: int = PAUSE_S) -> DataFrame:
    """The alerts within each local day, from facts without repeats.  Arrivals without a route form a route of their own."""
    late = F.col("delay_seconds") >= late_s
    in_time = Window.partitionBy("agency", "day", "route_id").orderBy("timestamp", F.col("late").desc())
    follows = F.lag("late").over(in_time) & (F.col("timestamp") - F.lag("timestamp").over(in_time) <= pause_s)
    marked = facts.select("agency", "day", "route_id", "trip_id", "timestamp", "delay_seconds", late.alias("late")).select(
        "*", F.when(F.col("late") & ~F.coalesce(follows, F.lit(False)), 1).otherwise(0).alias("_start"),
        F.lag("timestamp").over(in_time).isNull().alias("_first"), F.lead("timestamp").over(in_time).isNull().alias("_last"),
    )
    series = marked.withColumn("_n", F.sum("_start").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    return series.filter("late").groupBy("agency", "day", "route_id", "_n").agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.count("*").alias("arrivals"),
        F.collect_set("trip_id").alias("trip_ids"), F.max("delay_seconds").alias("worst_delay"),
        F.max("_first").alias("opens"), F.max("_last").alias("closes"),
    ).drop("_n")


def joined_alerts(pieces: DataFrame, pause_s: int = PAUSE_S) -> DataFrame:
    """One row per alert, its pieces of consecutive days put together.  ``pause_s`` must be less than a day."""
    in_time = Window.partitionBy(*ROUTE).orderBy("started_at", "day")
    goes_on = F.col("opens") & F.lag("closes").over(in_time) & (F.col("started_at") - F.lag("ended_at").over(in_time) <= pause_s)
    goes_on &= F.col("day") != F.lag("day").over(in_time)
    numbered = pieces.withColumn("_start", F.when(goes_on, 0).otherwise(1)).withColumn(
        "_n", F.sum("_start").over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*ROUTE, "_n").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("arrivals").alias("arrivals"),
        F.size(F.array_distinct(F.flatten(F.collect_list("trip_ids")))).cast("long").alias("trips"), F.max("worst_delay").alias("worst_delay"),
    ).drop("_n")
