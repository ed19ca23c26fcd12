"""Quality of feed and service: late records, timetable mismatches, punctuality and bunching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from headway.sources.messages import RECORD_KEY, decode_records, with_agency

#: Seconds of lateness, both ends included, in which an arrival is on time.
ON_TIME = (-60, 300)
#: Log offsets that one task puts in order.
CHUNK_OFFSETS = 200_000


def least_covering(share: float, value: str) -> Column:
    """The least value that at least ``share`` of all non-null values don't exceed."""
    return F.expr(f"percentile_disc({share}) within group (order by {value})")


def feed_freshness(messages: DataFrame, agencies: DataFrame) -> DataFrame:
    """Per agency and UTC hour of receipt, how long after their fix position records arrive."""
    received = messages.withColumn("received", F.unix_micros("timestamp"))
    pings = decode_records(received, keep=("received",)).filter(
        F.col("reason").isNull() | F.col("reason").isin("no_timestamp", "no_vehicle_id")
    )
    pings = with_agency(pings.select(*RECORD_KEY, "received", "timestamp").dropDuplicates(RECORD_KEY), agencies)
    hour = F.timestamp_seconds(F.floor(F.col("received") / 3_600_000_000) * 3600)
    lags = pings.select("agency", hour.alias("hour"), (F.col("received") / 1e6 - F.col("timestamp")).alias("lag"))
    return lags.groupBy("agency", "hour").agg(
        F.count("*").alias("records"), F.count_if(F.col("lag").isNull()).alias("without_time"), F.avg("lag").alias("mean_lag"),
        least_covering(0.5, "lag").alias("median_lag"), least_covering(0.95, "lag").alias("p95_lag"), F.max("lag").alias("max_lag"),
    )


def late_record_profile(valid: DataFrame, chunk_offsets: int = CHUNK_OFFSETS) -> DataFrame:
    """Per topic partition, how far pings run behind the newest fix time at smaller offsets.

    The newest time before a ping is the larger of that within its chunk of
    offsets and that of all chunks before, so no task orders a whole partition.
    """
    key = ["topic", "partition"]
    pings = valid.select(*key, "offset", "timestamp", F.floor(F.col("offset") / chunk_offsets).alias("chunk"))

    def earlier(*by):
        return W.partitionBy(*by).rowsBetween(W.unboundedPreceding, -1)

    chunks = pings.groupBy(*key, "chunk").agg(F.max("timestamp").alias("newest"))
    before = chunks.select(*key, "chunk", F.max("newest").over(earlier(*key).orderBy("chunk")).alias("before"))
    within = pings.withColumn("within", F.max("timestamp").over(earlier(*key, "chunk").orderBy("offset")))
    seen = F.greatest("before", "within")
    late = within.join(before, [*key, "chunk"]).select(*key, F.greatest(F.lit(0), F.coalesce(seen - F.col("timestamp"), F.lit(0))).alias("lateness"))
    return late.groupBy(*key).agg(
        F.count("*").alias("pings"), F.count_if(F.col("lateness") > 0).alias("late_pings"),
        least_covering(0.5, "lateness").cast("long").alias("p50_lateness"), least_covering(0.99, "lateness").cast("long").alias("p99_lateness"),
        F.max("lateness").cast("long").alias("max_lateness"),
    )


def route_on_time_share(facts: DataFrame, band: tuple[float, float] = ON_TIME) -> DataFrame:
    """Per route and day, the share of stop arrivals within ``band``."""
    delay = F.col("delay_seconds")
    return facts.groupBy("agency", F.col("day").alias("date"), "route_id").agg(
        F.count("*").alias("arrivals"), F.count_if(delay < band[0]).alias("early"),
        F.count_if(delay.between(*band)).alias("on_time"), F.count_if(delay > band[1]).alias("late"),
    ).withColumn("on_time_share", F.col("on_time") / F.col("arrivals"))


def stop_headway_regularity(arrivals: DataFrame) -> DataFrame:
    """Gaps between consecutive trips of a route at each stop and day, and their spread."""
    group = ["agency", "date", "route_id", "stop_id"]
    trips = arrivals.withColumnRenamed("day", "date").groupBy(*group, "trip_id").agg(F.min("timestamp").alias("at"))
    gaps = trips.withColumn("gap", F.col("at") - F.lag("at").over(W.partitionBy(*group).orderBy("at")))
    out = gaps.groupBy(*group).agg(
        F.count("*").alias("trips"), F.avg("gap").alias("mean_gap"), F.stddev_samp("gap").alias("std_gap"),
        F.min("gap").alias("min_gap"), F.max("gap").alias("max_gap"),
    )
    return out.withColumn("gap_cv", F.when(F.col("mean_gap") != 0, F.col("std_gap") / F.col("mean_gap")))


def timetable_match_audit(arrivals: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Per route, day and outcome, how many first arrivals find their timetable row, and where the others fail."""
    trip, stop, call = ["agency", "trip_id"], ["agency", "trip_id", "stop_id"], ["agency", "trip_id", "stop_id", "stop_sequence"]
    matched = arrivals.join(stop_times.select(*trip).distinct().withColumn("_trip", F.lit(True)), trip, "left")
    matched = matched.join(stop_times.select(*stop).distinct().withColumn("_stop", F.lit(True)), stop, "left")
    matched = matched.join(stop_times.select(*call, "service_seconds", F.lit(True).alias("_call")), call, "left")
    outcome = (
        F.when(F.col("_trip").isNull(), "unknown_trip").when(F.col("_stop").isNull(), "unknown_stop")
        .when(F.col("_call").isNull(), "wrong_sequence").when(F.col("service_seconds").isNull(), "unscheduled").otherwise("delay")
    )
    group = ["agency", "date", "route_id"]
    counted = matched.select("agency", F.col("day").alias("date"), "route_id", outcome.alias("outcome"), "trip_id").groupBy(*group, "outcome").agg(
        F.count("*").alias("arrivals"), F.countDistinct("trip_id").alias("trips")
    )
    return counted.withColumn("share", F.col("arrivals") / F.sum("arrivals").over(W.partitionBy(*group)))
