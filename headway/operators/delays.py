"""Arrival delays: first stopped report per trip stop, matched to the timetable.

The earliest report per key is chosen with ``min`` over an ordered struct,
which Spark aggregates partially on the map side.  A key that receives very
many reports (a stale feed repeating itself, a hot trip id) is reduced before
the shuffle instead of being gathered into one task, as a window would do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions.clock import local_date, local_time, nearest_delay
from headway.operators.pings import stopped_at_pings

ARRIVAL_KEY = ["agency", "day", "trip_id", "stop_id", "stop_sequence"]
ARRIVAL_COLUMNS = [
    *ARRIVAL_KEY, "route_id", "direction_id", "vehicle_id", "timestamp", "timestamp_ts",
]
FACT_COLUMNS = [*ARRIVAL_COLUMNS, "arrival_time", "delay_seconds"]
#: Delay facts as the jobs store them, with the run that wrote them.
STORED_FACT_SCHEMA = (
    "agency string, day date, trip_id string, stop_id string, stop_sequence int, route_id string, direction_id string, "
    "vehicle_id string, timestamp bigint, timestamp_ts timestamp_ntz, arrival_time string, delay_seconds double, run_id string"
)


def _tie_order(*extra: str) -> list[Column]:
    """Earliest timestamp, then least vehicle, route and direction (nulls last)."""
    cols: list[Column] = [F.col("timestamp").alias("k_ts")]
    for c in ("vehicle_id", "route_id", "direction_id"):
        cols += [F.col(c).isNull().alias(f"k_{c}_null"), F.col(c).alias(f"k_{c}")]
    cols += [F.col(c).alias(f"k_{c}") for c in extra]
    return cols


def first_arrivals(pings: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Earliest stopped report per agency, local day, trip, stop and sequence.

    Input: parsed pings with ``agency`` and ``timezone``.  Output keeps
    ``timezone`` for the delay step.  Repeated records change nothing, so the
    input need not be de-duplicated.  Extra grouping columns ``by`` (such as a
    batch id) choose one arrival per key and batch, as separate runs would.
    """
    s = stopped_at_pings(pings).filter(
        F.col("timestamp").isNotNull()
        & F.col("trip_id").isNotNull()
        & F.col("stop_id").isNotNull()
        & F.col("current_stop_sequence").isNotNull()
    )
    s = s.select(
        "agency", "timezone", "trip_id", "stop_id",
        F.col("current_stop_sequence").alias("stop_sequence"),
        local_date("timestamp", "timezone").alias("day"),
        "timestamp", "vehicle_id", "route_id", "direction_id", "topic", "partition", "offset", *by,
    )
    best = F.min(F.struct(*_tie_order("topic", "partition", "offset")))
    g = s.groupBy(*by, "agency", "timezone", "day", "trip_id", "stop_id", "stop_sequence").agg(best.alias("b"))
    return g.select(
        *by, "agency", "timezone", "day", "trip_id", "stop_id", "stop_sequence",
        F.col("b.k_route_id").alias("route_id"),
        F.col("b.k_direction_id").alias("direction_id"),
        F.col("b.k_vehicle_id").alias("vehicle_id"),
        F.col("b.k_ts").alias("timestamp"),
        local_time(F.col("b.k_ts"), F.col("timezone")).alias("timestamp_ts"),
    )


def scheduled_arrivals(arrivals: DataFrame, timetable: DataFrame) -> DataFrame:
    """First arrivals inner-joined to the typed timetable on agency, trip, stop, sequence.

    Both sides grow with the fleet, so no broadcast is forced: Spark (and AQE at
    run time) broadcasts the timetable only when its measured size allows.
    """
    tt = timetable.select("agency", "trip_id", "stop_id", "stop_sequence", "service_seconds", "arrival_time")
    return arrivals.join(tt, ["agency", "trip_id", "stop_id", "stop_sequence"], "inner")


def unscheduled_arrivals(scheduled: DataFrame) -> DataFrame:
    """Matched arrivals whose timetable row has no usable arrival time."""
    return scheduled.filter(F.col("service_seconds").isNull()).select(*ARRIVAL_COLUMNS)


def delay_facts(scheduled: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Delay of each scheduled arrival: nearest placement of the clock, positive is late."""
    return scheduled.filter(F.col("service_seconds").isNotNull()).select(
        *by, *ARRIVAL_COLUMNS,
        "arrival_time",
        nearest_delay("timestamp", "day", "service_seconds", "timezone").alias("delay_seconds"),
    )


def stop_delay_facts(pings: DataFrame, timetable: DataFrame) -> DataFrame:
    """Delay facts from parsed pings and the typed timetable."""
    return delay_facts(scheduled_arrivals(first_arrivals(pings), timetable))


def dedupe_facts(facts: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """One fact per (agency, day, trip, stop, sequence): the earliest, ties as for arrivals.

    Settles repeats left by incremental runs whose batches each chose their own
    first arrival.  ``first_day``/``last_day`` (inclusive) prune partitions.
    """
    f = facts
    if first_day is not None:
        f = f.filter(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        f = f.filter(F.col("day") <= F.lit(last_day).cast("date"))
    payload = F.struct(*[F.col(c) for c in FACT_COLUMNS if c not in ARRIVAL_KEY])
    best = F.min(F.struct(*_tie_order(), payload.alias("row")))
    return (
        f.groupBy(*ARRIVAL_KEY)
        .agg(best.alias("b"))
        .select(*ARRIVAL_KEY, *[F.col(f"b.row.{c}").alias(c) for c in FACT_COLUMNS if c not in ARRIVAL_KEY])
    )


# Reference statements (DuckDB, over the raw tables as views) for the delay
# path: JSON decoding, zone-aware local dates, first arrivals, the timetable
# match and the nearest-day delay, written independently of the Spark plan.
# ``{pings}`` is the decoded-pings statement, ``{timetable}`` the typed timetable.
FIRST_ARRIVALS_SQL = r"""
SELECT agency, day, trip_id, stop_id, stop_sequence, route_id, direction_id, vehicle_id, "timestamp", timestamp_ts, timezone
FROM (
  SELECT agency, timezone, CAST(timezone(timezone, to_timestamp("timestamp")) AS DATE) AS day, trip_id, stop_id,
         current_stop_sequence AS stop_sequence, route_id, direction_id, vehicle_id, "timestamp",
         timezone(timezone, to_timestamp("timestamp")) AS timestamp_ts,
         row_number() OVER (
           PARTITION BY agency, CAST(timezone(timezone, to_timestamp("timestamp")) AS DATE), trip_id, stop_id, current_stop_sequence
           ORDER BY "timestamp", vehicle_id NULLS LAST, route_id NULLS LAST, direction_id NULLS LAST, topic, "partition", "offset") AS rn
  FROM ({pings})
  WHERE current_status IN ('STOPPED_AT', '1') AND "timestamp" IS NOT NULL AND trip_id IS NOT NULL
    AND stop_id IS NOT NULL AND current_stop_sequence IS NOT NULL
) WHERE rn = 1
"""

SCHEDULED_ARRIVALS_SQL = r"""
SELECT f.agency, f.day, f.trip_id, f.stop_id, f.stop_sequence, f.route_id, f.direction_id, f.vehicle_id, f."timestamp",
       f.timestamp_ts, tt.service_seconds, tt.arrival_time, f.timezone
FROM ({first}) f
JOIN ({timetable}) tt ON tt.agency = f.agency AND tt.trip_id = f.trip_id AND tt.stop_id = f.stop_id
                     AND tt.stop_sequence = f.stop_sequence
"""

UNSCHEDULED_ARRIVALS_SQL = r"""
SELECT agency, day, trip_id, stop_id, stop_sequence, route_id, direction_id, vehicle_id, "timestamp", timestamp_ts
FROM ({scheduled}) WHERE service_seconds IS NULL
"""

STOP_DELAY_FACTS_SQL = r"""
WITH c AS (
  SELECT *,
    "timestamp" - epoch(make_timestamptz(year(day - 1), month(day - 1), day(day - 1), service_seconds // 3600, (service_seconds % 3600) // 60, service_seconds % 60, timezone)) AS dm,
    "timestamp" - epoch(make_timestamptz(year(day), month(day), day(day), service_seconds // 3600, (service_seconds % 3600) // 60, service_seconds % 60, timezone)) AS d0,
    "timestamp" - epoch(make_timestamptz(year(day + 1), month(day + 1), day(day + 1), service_seconds // 3600, (service_seconds % 3600) // 60, service_seconds % 60, timezone)) AS dp
  FROM ({scheduled}) WHERE service_seconds IS NOT NULL
)
SELECT agency, day, trip_id, stop_id, stop_sequence, route_id, direction_id, vehicle_id, "timestamp",
       timestamp_ts, arrival_time,
       CAST(CASE WHEN abs(dm) <= abs(d0) AND abs(dm) <= abs(dp) THEN dm WHEN abs(d0) <= abs(dp) THEN d0 ELSE dp END AS DOUBLE) AS delay_seconds
FROM c
"""
