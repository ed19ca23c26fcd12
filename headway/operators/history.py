"""Keeping a history of vehicle tracks right when new pings, however late, come in.

A gap of ``ttl_s`` or more between two pings of a vehicle always starts a track, and
what the gate decides from a track start on doesn't depend on anything before it.  New
pings can therefore alter tracks only between two points: the last track start before
them, and the next such gap after them.  Only these reaches are gated again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.operators.tracking import TRACK, TTL_S, VEHICLE, movement_gate, track_summary

SUMMARY = ["last_ts", "accepted", "jitter", "jump", "stale"]
_SLICE_S = 3600


def tracks_with_ends(pings: DataFrame, ttl_s: int = TTL_S) -> DataFrame:
    """The summary of every track, with ``last_ping``, the time of its last ping whether or not accepted."""
    return track_summary(movement_gate(pings, ttl_s), F.max("timestamp").alias("last_ping"))


def altered_reaches(new: DataFrame, tracks: DataFrame, ttl_s: int = TTL_S) -> DataFrame:
    """``(agency, vehicle_id, from_ts, until_ts)``: the spans, both ends included, in which new pings can alter tracks.

    ``tracks`` has the tracks known so far with their ``last_ping``.  Those that end
    ``ttl_s`` or more before all new pings may be left out.  A vehicle has at most
    two rows here for every ``ttl_s`` seconds, however many pings it sends.
    """
    none = F.lit(None).cast("long")
    fresh = new.groupBy(*VEHICLE, F.floor(F.col("timestamp") / ttl_s).alias("_b")).agg(
        F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")
    ).select(*VEHICLE, "lo", "hi", F.col("lo").alias("fresh"), none.alias("start"))
    known = tracks.join(fresh.select(*VEHICLE).distinct(), VEHICLE, "left_semi").select(
        *VEHICLE, F.col("track_start").alias("lo"), F.col("last_ping").alias("hi"), none.alias("fresh"), F.col("track_start").alias("start")
    )
    in_time = Window.partitionBy(*VEHICLE).orderBy("lo", "hi")
    before = F.max("hi").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    cut = F.when(F.col("lo") - before < ttl_s, 0).otherwise(1)
    stretches = fresh.unionByName(known).withColumn("_cut", cut).withColumn(
        "_stretch", F.sum("_cut").over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    )
    first = F.min("fresh").over(Window.partitionBy(*VEHICLE, "_stretch"))
    return stretches.withColumn("_first", first).filter(F.col("_first").isNotNull()).groupBy(*VEHICLE, "_stretch").agg(
        F.coalesce(F.max(F.when(F.col("start") <= F.col("_first"), F.col("start"))), F.min("_first")).alias("from_ts"),
        F.max("hi").alias("until_ts"),
    ).drop("_stretch")


def within(rows: DataFrame, reaches: DataFrame, at: str) -> DataFrame:
    """The rows of vehicles whose time ``at`` lies in one of the vehicle's reaches."""
    slices = F.explode(F.sequence(F.floor(F.col("from_ts") / _SLICE_S), F.floor(F.col("until_ts") / _SLICE_S)))
    met = rows.withColumn("_slice", F.floor(F.col(at) / _SLICE_S)).join(reaches.withColumn("_slice", slices), [*VEHICLE, "_slice"])
    return met.filter(F.col(at).between(F.col("from_ts"), F.col("until_ts"))).select(*rows.columns)


def track_changes(tracks: DataFrame, pings: DataFrame, reaches: DataFrame, ttl_s: int = TTL_S) -> DataFrame:
    """What gating the reaches again, over all ``pings``, changes in ``tracks``.

    One row per track that is ``added``, ``changed`` or ``removed``, with its new
    summary, or the old one if it was removed.
    """
    values = F.struct(*SUMMARY, "last_ping")
    old = within(tracks, reaches, "track_start").select(*TRACK, values.alias("old"))
    new = tracks_with_ends(within(pings, reaches, "timestamp"), ttl_s).select(*TRACK, values.alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("old") != F.col("new"), "changed")
    both = old.join(new, TRACK, "full_outer").withColumn("change", change).filter(F.col("change").isNotNull())
    return both.select(*TRACK, "change", F.coalesce("new", "old").alias("v")).select(*TRACK, "change", "v.*")
