"""Daily mean-delay summaries per route-stop, stop, route and agency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def route_stop_daily_stats(facts: DataFrame) -> DataFrame:
    """Per agency, day, route and stop: distinct trips, mean and sample std of delay."""
    return facts.groupBy("agency", F.col("day").alias("date"), "route_id", "stop_id").agg(
        F.count_distinct("trip_id").alias("total_trips"),
        F.avg("delay_seconds").alias("mean_delay"),
        F.stddev_samp("delay_seconds").alias("std_delay"),
    ).select("agency", "date", "route_id", "stop_id", "total_trips", "mean_delay", "std_delay")


def _weighted(stats: DataFrame, key: str) -> DataFrame:
    return stats.groupBy("agency", key, "date").agg(
        F.sum("total_trips").alias("total_trips"),
        F.try_divide(F.sum(F.col("mean_delay") * F.col("total_trips")), F.sum("total_trips")).alias("mean_delay"),
    )


def stop_daily_delay(stats: DataFrame) -> DataFrame:
    """Per stop and day: route means at the stop weighted by their distinct trips."""
    return _weighted(stats, "stop_id")


def route_daily_delay(stats: DataFrame) -> DataFrame:
    """Per route and day: stop means on the route weighted by their distinct trips.

    ``total_trips`` therefore counts trip-stop pairs.
    """
    return _weighted(stats, "route_id")


def agency_daily_delay(facts: DataFrame) -> DataFrame:
    """Per agency and day, straight from the facts: distinct trips, mean, sample std."""
    return facts.groupBy("agency", F.col("day").alias("date")).agg(
        F.count_distinct("trip_id").alias("total_trips"),
        F.avg("delay_seconds").alias("mean_delay"),
        F.stddev_samp("delay_seconds").alias("std_delay"),
    )


def approx_agency_daily_trips(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct trips per agency and day (fixed-size state)."""
    return facts.groupBy("agency", F.col("day").alias("date")).agg(
        F.approx_count_distinct("trip_id", rsd).cast("double").alias("trips_estimate")
    )


def daily_tables(facts: DataFrame) -> dict[str, DataFrame]:
    """The three stored daily tables from one day's (or many days') facts."""
    stats = route_stop_daily_stats(facts)
    return {
        "stop_mean_delay": stop_daily_delay(stats),
        "route_mean_delay": route_daily_delay(stats),
        "agency_mean_delay": agency_daily_delay(facts),
    }


# Reference statements (DuckDB) for the daily tables, over the delay facts
# (``{facts}``) or the route-stop statistics (``{stats}``).
ROUTE_STOP_DAILY_STATS_SQL = r"""
SELECT agency, day AS date, route_id, stop_id, count(DISTINCT trip_id) AS total_trips, avg(delay_seconds) AS mean_delay,
       stddev_samp(delay_seconds) AS std_delay
FROM ({facts}) GROUP BY agency, day, route_id, stop_id
"""

STOP_DAILY_DELAY_SQL = r"""
SELECT agency, stop_id, date, sum(total_trips) AS total_trips, sum(mean_delay * total_trips) / sum(total_trips) AS mean_delay
FROM ({stats}) GROUP BY agency, stop_id, date
"""

ROUTE_DAILY_DELAY_SQL = r"""
SELECT agency, route_id, date, sum(total_trips) AS total_trips, sum(mean_delay * total_trips) / sum(total_trips) AS mean_delay
FROM ({stats}) GROUP BY agency, route_id, date
"""

AGENCY_DAILY_DELAY_SQL = r"""
SELECT agency, day AS date, count(DISTINCT trip_id) AS total_trips, avg(delay_seconds) AS mean_delay,
       stddev_samp(delay_seconds) AS std_delay
FROM ({facts}) GROUP BY agency, day
"""
