"""Live fleet tracking: the movement gate and the per-vehicle state it leaves.

The gate decides, per vehicle and in order of ``(timestamp, lat, lon, topic,
partition, offset)``, whether a ping enters the vehicle's track:

* ``stale``  not newer than the last accepted ping L;
* ``start``  no L yet, or at least ``ttl_s`` (300 s) after the track start S,
  or more than ``max_gap_s`` after L;
* ``move``   within ``min_m``..``max_m`` metres of L; else ``jitter`` or ``jump``.

**Why it is split in three.**  The gate is a sequential fold, and one vehicle
id (an unconfigured device placeholder) can carry a large share of all pings.
The fold is therefore never run over a whole vehicle:

1. A ping at least ``ttl_s`` after S is never stale (L lies inside the track,
   before S + ttl_s) and always starts a track; any other ping never does.  So
   track starts depend on timestamps only: ``S0`` is the first timestamp and
   ``S(k+1)`` the first timestamp at or after ``S(k) + ttl_s``.  They are found
   from the vehicle's *distinct seconds* (pre-aggregated with map-side
   combine), cut into independent runs at gaps of ``ttl_s`` or more.
2. Every ping lies in ``[S, S + ttl_s)`` of exactly one track; it is matched to
   its track with an equi-join on ``ttl_s``-wide time buckets.
3. Tracks are dealt to tasks and sorted there, and the fold runs down each task's
   rows, carrying the last accepted ping from one batch of rows to the next.  No
   vehicle, day or track is ever held in memory as a whole.

Everything derived from the gate (state, trails, counts) is JVM-side
aggregation.  Decisions are causal in gate order, so the state "as of" an
instant is the same aggregation over gate rows with ``timestamp <= as_of``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.functions.clock import clock_label
from headway.functions.geo import EARTH_RADIUS_M, reverse_bearing
from headway.functions.labels import css_color, vehicle_label

TTL_S = 300
MIN_M = 5.0
MAX_M = 1000.0
MAX_GAP_S = 60000
TRAIL_POINTS = 5

VEHICLE = ["agency", "vehicle_id"]
TRACK = ["agency", "vehicle_id", "track_start"]

START_SCHEMA = T.StructType(
    [
        T.StructField("agency", T.StringType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("track_start", T.LongType()),
    ]
)

GATE_SCHEMA = T.StructType(
    [
        T.StructField("agency", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("accepted", T.BooleanType()),
        T.StructField("reason", T.StringType()),
        T.StructField("distance_m", T.DoubleType()),
        T.StructField("track_start", T.LongType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("bearing", T.DoubleType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
    ]
)

GATE_COLUMNS = [f.name for f in GATE_SCHEMA.fields][:12]
GATE_ORDER = ["timestamp", "lat", "lon", "topic", "partition", "offset"]


def chain_starts(seconds: np.ndarray, ttl_s: int = TTL_S, free_at: int | None = None) -> np.ndarray:
    """Track starts over sorted distinct seconds: each the first at or after the last + ttl.

    ``free_at`` is when the track before them ends.
    """
    starts = []
    i, n = 0 if free_at is None else int(np.searchsorted(seconds, free_at)), len(seconds)
    while i < n:
        s = seconds[i]
        starts.append(s)
        i = int(np.searchsorted(seconds, s + ttl_s, side="left"))
    return np.asarray(starts, dtype="int64")


def independent_runs(seconds: DataFrame, ttl_s: int = TTL_S) -> DataFrame:
    """Each distinct (vehicle, second) with the number of its run.

    A gap of ``ttl_s`` or more between a vehicle's consecutive seconds always
    starts a track, so the runs between such gaps are independent.  Gaps can
    only fall between ``ttl_s``-wide buckets, so they are found from per-bucket
    bounds (one row per vehicle and bucket).
    """
    b = F.floor(F.col("timestamp") / ttl_s)
    buckets = seconds.groupBy(*VEHICLE, b.alias("_b")).agg(F.min("timestamp").alias("_lo"), F.max("timestamp").alias("_hi"))
    w = Window.partitionBy(*VEHICLE).orderBy("_b")
    prev_hi = F.lag("_hi").over(w)
    first = (prev_hi.isNull() | (F.col("_lo") - prev_hi >= ttl_s)).cast("long")
    runs = buckets.withColumn("_first", first).select(*VEHICLE, "_b", F.sum("_first").over(w).alias("_run"))
    return seconds.withColumn("_b", b).join(runs, [*VEHICLE, "_b"]).drop("_b")


def track_starts(valid: DataFrame, ttl_s: int = TTL_S) -> DataFrame:
    """``(agency, vehicle_id, track_start)`` of every track of every vehicle."""
    seconds = independent_runs(valid.select(*VEHICLE, "timestamp").distinct(), ttl_s)

    def starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vehicle, free_at = None, None
        for batch in batches:
            for key, part in batch.groupby(VEHICLE, sort=False, dropna=False):
                found = chain_starts(part["timestamp"].to_numpy(dtype="int64"), ttl_s, free_at if key == vehicle else None)
                if len(found):
                    free_at = int(found[-1]) + ttl_s
                vehicle = key
                yield pd.DataFrame({"agency": key[0], "vehicle_id": key[1], "track_start": found})

    dealt = seconds.repartition(*VEHICLE, "_run").sortWithinPartitions(*VEHICLE, "timestamp")
    return dealt.select(*VEHICLE, "timestamp").mapInPandas(starts, START_SCHEMA)


def assign_tracks(valid: DataFrame, starts: DataFrame, ttl_s: int = TTL_S) -> DataFrame:
    """Each ping tagged with the start of the one track whose span holds it."""
    bucket = F.floor(F.col("track_start") / ttl_s)
    s = starts.select(*TRACK, F.explode(F.array(bucket, bucket + 1)).alias("_b"))
    p = valid.withColumn("_b", F.floor(F.col("timestamp") / ttl_s))
    j = p.join(s, [*VEHICLE, "_b"])
    return j.filter(
        (F.col("timestamp") >= F.col("track_start")) & (F.col("timestamp") < F.col("track_start") + ttl_s)
    ).drop("_b")


def _haversine(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        (math.radians(lon2) - math.radians(lon1)) / 2
    ) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(a, 1.0)))


def fold_tracks(
    pdf: pd.DataFrame, min_m: float = MIN_M, max_m: float = MAX_M, max_gap_s: int = MAX_GAP_S, before: tuple | None = None
) -> tuple[pd.DataFrame, tuple | None]:
    """Gate decisions for pings sorted by track and gate order, and what the rows after them need.

    ``before`` is that remainder of the rows before these: the last row's track and
    record, and the last accepted time and place.  Copies of a record, which the
    order puts side by side, count once.
    """
    records = list(zip(pdf["topic"], pdf["partition"], pdf["offset"]))
    tracks = list(zip(pdf["agency"], pdf["vehicle_id"], pdf["track_start"]))
    ts = pdf["timestamp"].to_numpy(dtype="int64")
    lat = pdf["lat"].to_numpy(dtype="float64")
    lon = pdf["lon"].to_numpy(dtype="float64")
    n = len(pdf)
    accepted, first = np.zeros(n, dtype=bool), np.ones(n, dtype=bool)
    reason = np.empty(n, dtype=object)
    dist = np.full(n, np.nan)
    track, record, l_ts, l_lat, l_lon = before or (None, None, 0, 0.0, 0.0)
    for i in range(n):
        if tracks[i] == track and records[i] == record:
            first[i] = False
            continue
        record = records[i]
        if tracks[i] != track or ts[i] - l_ts > max_gap_s:
            accepted[i], reason[i], track = True, "start", tracks[i]
        elif ts[i] <= l_ts:
            reason[i] = "stale"
        else:
            d = dist[i] = _haversine(l_lat, l_lon, lat[i], lon[i])
            if min_m <= d <= max_m:
                accepted[i], reason[i] = True, "move"
            else:
                reason[i] = "jitter" if d < min_m else "jump"
        if accepted[i]:
            l_ts, l_lat, l_lon = ts[i], lat[i], lon[i]
    out = pdf.assign(accepted=accepted, reason=reason, distance_m=dist)[first]
    return out[[f.name for f in GATE_SCHEMA.fields]], (track, record, l_ts, l_lat, l_lon)


def movement_gate(
    valid: DataFrame, ttl_s: int = TTL_S, min_m: float = MIN_M, max_m: float = MAX_M, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Gate decision for every valid ping (copies of a record count once).

    Output columns: the gate columns plus speed, bearing, trip and route of
    the ping, for the state aggregations.
    """
    tagged = assign_tracks(valid, track_starts(valid, ttl_s), ttl_s)
    cols = [f.name for f in GATE_SCHEMA.fields if f.name not in ("accepted", "reason", "distance_m")]

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            out, before = fold_tracks(batch, min_m, max_m, max_gap_s, before)
            yield out

    dealt = tagged.select(*cols).repartition(*TRACK).sortWithinPartitions(*TRACK, *GATE_ORDER)
    return dealt.mapInPandas(fold, GATE_SCHEMA)


def track_summary(gate: DataFrame, *more: Column) -> DataFrame:
    """One row per track: span, accepted points and rejections by reason, and ``more`` aggregates of its gate rows."""
    acc = F.col("accepted")
    return gate.groupBy(*TRACK).agg(
        F.max(F.when(acc, F.col("timestamp"))).alias("last_ts"),
        F.count_if(acc).alias("accepted"),
        F.count_if(F.col("reason") == "jitter").alias("jitter"),
        F.count_if(F.col("reason") == "jump").alias("jump"),
        F.count_if(F.col("reason") == "stale").alias("stale"),
        *more,
    )


def _newest(value: str, when: Column) -> Column:
    """The value of the newest accepted ping satisfying ``when`` (null if none)."""
    return F.max_by(F.col(value), F.when(when, F.col("timestamp")))


def fleet_state(gate: DataFrame, as_of: int | None = None, trail_points: int = TRAIL_POINTS, ttl_s: int = TTL_S) -> DataFrame:
    """Per-vehicle state left by the gate (optionally by the pings up to ``as_of``).

    Columns: agency, vehicle_id, track_start, expires_at, last_timestamp, lat,
    lon, trail (newest first), speed, bearing (newest non-null of the current
    track), trip_id and route_id (newest non-empty over all tracks).

    One pass over the gate rows: a rank within each track (Spark limits it per
    group before sorting whole tracks), one aggregate per track, then one per
    vehicle that keeps the newest track.  The gate is consumed once.
    """
    return vehicle_states(track_states(gate, as_of, trail_points), ttl_s=ttl_s)


def track_states(gate: DataFrame, as_of: int | None = None, trail_points: int = TRAIL_POINTS) -> DataFrame:
    """What each track contributes to its vehicle's state, with the times at which it last named a trip and a route."""
    acc = gate.filter(F.col("accepted"))
    if as_of is not None:
        acc = acc.filter(F.col("timestamp") <= F.lit(as_of))
    named = lambda c: F.col(c).isNotNull() & (F.col(c) != "")
    w = Window.partitionBy(*TRACK).orderBy(F.col("timestamp").desc())
    ranked = acc.withColumn("_rn", F.row_number().over(w))
    point = F.struct(F.col("timestamp"), F.col("lat"), F.col("lon"))
    return ranked.groupBy(*TRACK).agg(
        F.sort_array(F.collect_list(F.when(F.col("_rn") <= trail_points, point)), asc=False).alias("trail"),
        F.max("timestamp").alias("last_timestamp"),
        F.max_by("lat", "timestamp").alias("lat"),
        F.max_by("lon", "timestamp").alias("lon"),
        _newest("speed", F.col("speed").isNotNull()).alias("speed"),
        _newest("bearing", F.col("bearing").isNotNull()).alias("bearing"),
        _newest("trip_id", named("trip_id")).alias("trip_id"),
        F.max(F.when(named("trip_id"), F.col("timestamp"))).alias("trip_ts"),
        _newest("route_id", named("route_id")).alias("route_id"),
        F.max(F.when(named("route_id"), F.col("timestamp"))).alias("route_ts"),
    )


def vehicle_states(tracks: DataFrame, *more: Column, ttl_s: int = TTL_S) -> DataFrame:
    """The state of each vehicle from all its tracks (see ``fleet_state``), and ``more`` aggregates of them."""
    current = F.struct("track_start", "last_timestamp", "lat", "lon", "trail", "speed", "bearing")
    v = tracks.groupBy(*VEHICLE).agg(
        F.max_by(current, F.col("track_start")).alias("c"),
        F.max_by("trip_id", "trip_ts").alias("trip_id"),
        F.max_by("route_id", "route_ts").alias("route_id"),
        *more,
    )
    return v.select(
        *VEHICLE, "c.track_start", (F.col("c.track_start") + ttl_s).alias("expires_at"),
        "c.last_timestamp", "c.lat", "c.lon", "c.trail", "c.speed", "c.bearing", "trip_id", "route_id",
        *v.columns[5:],
    )


def active(state: DataFrame, as_of: int | Column) -> DataFrame:
    """Vehicles whose track has not expired at ``as_of``."""
    return state.filter(F.col("expires_at") > (as_of if isinstance(as_of, Column) else F.lit(as_of)))


def live_view(state: DataFrame, catalogue: DataFrame, agencies: DataFrame, drop_unlabelled: bool = False) -> DataFrame:
    """Display rows of the live map for active vehicles with a catalogue trip.

    Missing headsigns and route names are shown as ``''``; with
    ``drop_unlabelled`` such vehicles are left out instead.
    """
    if drop_unlabelled:
        catalogue = catalogue.filter(F.col("trip_headsign").isNotNull() & F.col("route_short_name").isNotNull())
    c = catalogue.select(
        "agency", "trip_id", F.col("route_id").alias("cat_route_id"), "trip_headsign",
        "route_short_name", "route_color",
    )
    tz = F.broadcast(agencies.select("agency", "timezone"))
    j = state.join(c, ["agency", "trip_id"], "inner").join(tz, "agency", "left")
    headsign = F.coalesce(F.col("trip_headsign"), F.lit(""))
    short = F.coalesce(F.col("route_short_name"), F.lit(""))
    return j.select(
        "agency", "vehicle_id",
        F.transform("trail", lambda p: F.struct(p["lat"].alias("lat"), p["lon"].alias("lon"))).alias("trail"),
        "lat", "lon",
        clock_label("last_timestamp", "timezone").alias("last_timestamp"),
        reverse_bearing("bearing").alias("bearing"),
        css_color("route_color").alias("route_color"),
        headsign.alias("trip_headsign"),
        short.alias("route_short_name"),
        "trip_id",
        F.col("cat_route_id").alias("route_id"),
        F.col("route_id").alias("feed_route_id"),
        vehicle_label(short, headsign).alias("vehicle_label"),
    )


def fleet_count(view: DataFrame, agencies: DataFrame) -> DataFrame:
    """Vehicles shown per registered agency (0 when none)."""
    counts = view.groupBy("agency").agg(F.count(F.lit(1)).alias("vehicles"))
    return agencies.select("agency").join(counts, "agency", "left").select(
        "agency", F.coalesce("vehicles", F.lit(0)).cast("bigint").alias("vehicles")
    )


def fleet_count_timeline(valid: DataFrame, starts: DataFrame, ttl_s: int = TTL_S, step_s: int = 60) -> DataFrame:
    """Vehicles with a live track per agency at every ``step_s`` mark of the record span.

    A vehicle is live at ``t`` exactly when one of its tracks starts in
    ``(t - ttl_s, t]``, so each track start adds one to the marks it covers;
    the fold itself is not needed.  Marks with no vehicle count 0.
    """
    span = valid.groupBy("agency").agg(F.min("timestamp").alias("_lo"), F.max("timestamp").alias("_hi"))
    first = F.ceil(F.col("_lo") / step_s) * step_s
    last = F.floor(F.col("_hi") / step_s) * step_s
    grid = span.filter(first <= last).select(
        "agency", F.explode(F.sequence(first.cast("long"), last.cast("long"), F.lit(step_s).cast("long"))).alias("at")
    )
    s = F.col("track_start")
    marks = starts.select(
        "agency",
        F.explode(
            F.sequence(
                (F.ceil(s / step_s) * step_s).cast("long"),
                (F.floor((s + ttl_s - 1) / step_s) * step_s).cast("long"),
                F.lit(step_s).cast("long"),
            )
        ).alias("at"),
    )
    # The span [S, S + ttl_s - 1] is wider than one step, so it always holds a mark.
    counts = marks.groupBy("agency", "at").agg(F.count(F.lit(1)).alias("vehicles"))
    return grid.join(counts, ["agency", "at"], "left").select(
        "agency", "at", F.coalesce("vehicles", F.lit(0)).cast("bigint").alias("vehicles")
    )


# Reference statement (DuckDB) for the movement gate over the valid pings
# (``{valid}``): the rules applied ping by ping in gate order with a recursive
# query that carries the last accepted ping and the track start.
MOVEMENT_GATE_SQL = r"""
WITH RECURSIVE v AS (
  SELECT agency, topic, "partition", "offset", vehicle_id, "timestamp" AS ts, lat, lon,
         row_number() OVER (PARTITION BY agency, vehicle_id
                            ORDER BY "timestamp", lat, lon, topic, "partition", "offset") AS rn
  FROM ({valid})
), g AS (
  SELECT agency, vehicle_id, rn, topic, "partition", "offset", ts, lat, lon, true AS accepted, 'start' AS reason,
         CAST(NULL AS DOUBLE) AS distance_m, ts AS track_start, ts AS l_ts, lat AS l_lat, lon AS l_lon
  FROM v WHERE rn = 1
  UNION ALL
  SELECT agency, vehicle_id, rn, topic, "partition", "offset", ts, lat, lon,
         reason IN ('start', 'move') AS accepted, reason,
         CASE WHEN reason IN ('start', 'stale') THEN NULL ELSE d END AS distance_m,
         CASE WHEN reason = 'start' THEN ts ELSE track_start END AS track_start,
         CASE WHEN reason IN ('start', 'move') THEN ts ELSE l_ts END AS l_ts,
         CASE WHEN reason IN ('start', 'move') THEN lat ELSE l_lat END AS l_lat,
         CASE WHEN reason IN ('start', 'move') THEN lon ELSE l_lon END AS l_lon
  FROM (
    SELECT n.agency, n.vehicle_id, n.rn, n.topic, n."partition", n."offset", n.ts, n.lat, n.lon,
           g.track_start, g.l_ts, g.l_lat, g.l_lon, x.d,
           CASE WHEN n.ts <= g.l_ts THEN 'stale'
                WHEN n.ts - g.track_start >= 300 OR n.ts - g.l_ts > 60000 THEN 'start'
                WHEN x.d < 5 THEN 'jitter'
                WHEN x.d > 1000 THEN 'jump'
                ELSE 'move' END AS reason
    FROM g JOIN v n ON n.agency = g.agency AND n.vehicle_id = g.vehicle_id AND n.rn = g.rn + 1,
    LATERAL (SELECT 2 * 6371000.0 * asin(sqrt(least(1.0,
        pow(sin((radians(n.lat) - radians(g.l_lat)) / 2), 2)
        + cos(radians(g.l_lat)) * cos(radians(n.lat)) * pow(sin((radians(n.lon) - radians(g.l_lon)) / 2), 2)))) AS d) x
  )
)
SELECT agency, topic, "partition", "offset", vehicle_id, ts AS "timestamp", lat, lon, accepted, reason, distance_m, track_start
FROM g
"""

# Per-track and per-vehicle statements over the gate rows (``{gate}``) joined
# back to the valid pings (``{valid}``) for heading, trip and route.
TRACK_SUMMARY_SQL = r"""
SELECT agency, vehicle_id, track_start, max(CASE WHEN accepted THEN "timestamp" END) AS last_ts,
       count(*) FILTER (WHERE accepted) AS accepted, count(*) FILTER (WHERE reason = 'jitter') AS jitter,
       count(*) FILTER (WHERE reason = 'jump') AS jump, count(*) FILTER (WHERE reason = 'stale') AS stale
FROM ({gate}) GROUP BY agency, vehicle_id, track_start
"""

LATEST_BEARING_SQL = r"""
WITH acc AS (
  SELECT g.agency, g.vehicle_id, g.track_start, g."timestamp", p.bearing
  FROM ({gate}) g JOIN ({valid}) p ON p.topic = g.topic AND p."partition" = g."partition" AND p."offset" = g."offset"
  WHERE g.accepted),
cur AS (SELECT agency, vehicle_id, max(track_start) AS track_start FROM acc GROUP BY agency, vehicle_id)
SELECT c.agency, c.vehicle_id,
       coalesce((SELECT a.bearing FROM acc a WHERE a.agency = c.agency AND a.vehicle_id = c.vehicle_id
                 AND a.track_start = c.track_start AND a.bearing IS NOT NULL ORDER BY a."timestamp" DESC LIMIT 1), 0.0) AS bearing
FROM cur c
"""

LATEST_ASSIGNMENT_SQL = r"""
WITH acc AS (
  SELECT g.agency, g.vehicle_id, g."timestamp", p.trip_id, p.route_id
  FROM ({gate}) g JOIN ({valid}) p ON p.topic = g.topic AND p."partition" = g."partition" AND p."offset" = g."offset"
  WHERE g.accepted)
SELECT agency, vehicle_id,
       arg_max(trip_id, "timestamp") FILTER (WHERE trip_id IS NOT NULL AND trip_id <> '') AS trip_id,
       arg_max(route_id, "timestamp") FILTER (WHERE route_id IS NOT NULL AND route_id <> '') AS route_id
FROM acc GROUP BY agency, vehicle_id
"""

# Fleet statements at the newest fix time of the valid pings, the default
# instant of the live queries (``{gate}``, ``{valid}``; ``{catalogue_trips}``
# are the agency and trip ids of the trip catalogue).
ACTIVE_VEHICLES_SQL = r"""
WITH acc AS (SELECT * FROM ({gate}) WHERE accepted),
cur AS (SELECT agency, vehicle_id, max(track_start) AS track_start FROM acc GROUP BY agency, vehicle_id)
SELECT c.agency, c.vehicle_id, c.track_start, c.track_start + 300 AS expires_at, max(a."timestamp") AS last_timestamp
FROM cur c JOIN acc a ON a.agency = c.agency AND a.vehicle_id = c.vehicle_id AND a.track_start = c.track_start
WHERE c.track_start + 300 > (SELECT max("timestamp") FROM ({valid}))
GROUP BY c.agency, c.vehicle_id, c.track_start
"""

FLEET_COUNT_SQL = r"""
WITH act AS ({active}),
named AS (
  SELECT g.agency, g.vehicle_id, arg_max(p.trip_id, g."timestamp") AS trip_id
  FROM ({gate}) g JOIN ({valid}) p ON p.topic = g.topic AND p."partition" = g."partition" AND p."offset" = g."offset"
  WHERE g.accepted AND p.trip_id IS NOT NULL AND p.trip_id <> ''
  GROUP BY g.agency, g.vehicle_id),
shown AS (
  SELECT act.agency FROM act JOIN named n ON n.agency = act.agency AND n.vehicle_id = act.vehicle_id
  JOIN ({catalogue_trips}) c ON c.agency = n.agency AND c.trip_id = n.trip_id)
SELECT a.agency, count(s.agency) AS vehicles FROM agencies a LEFT JOIN shown s ON s.agency = a.agency GROUP BY a.agency
"""

FLEET_COUNT_TIMELINE_SQL = r"""
WITH span AS (
  SELECT agency, CAST(ceil(min("timestamp") / 60.0) * 60 AS BIGINT) AS lo, CAST(floor(max("timestamp") / 60.0) * 60 AS BIGINT) AS hi
  FROM ({valid}) GROUP BY agency),
grid AS (SELECT agency, unnest(range(lo, hi + 1, 60)) AS "at" FROM span WHERE lo <= hi),
starts AS (SELECT agency, track_start FROM ({gate}) WHERE reason = 'start')
SELECT g.agency, g."at", count(s.track_start) AS vehicles
FROM grid g LEFT JOIN starts s ON s.agency = g.agency AND s.track_start <= g."at" AND g."at" < s.track_start + 300
GROUP BY g.agency, g."at"
"""
