"""How trips run: time lost between stops, arrivals still to come, and distance from the planned path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from headway.functions.clock import SECONDS_PER_DAY, instant_on, local_date, service_seconds
from headway.functions.geo import EARTH_RADIUS_M
from headway.operators.monitoring import least_covering

#: Longest time between two reports of one run of a trip.
LONGEST_SEGMENT_S = 12 * 3600
#: Neighbouring legs of a path that share a box.
BOX_LEGS = 16


def _in_order() -> W:
    """The facts of a trip as they came about; a trip's facts are bounded by its stops and days."""
    return W.partitionBy("agency", "trip_id").orderBy("timestamp", "stop_sequence", "stop_id")


def segment_run_times(facts: DataFrame) -> DataFrame:
    """Per route, pair of stops and hour, how long vehicles take and how long the timetable gives them.

    A segment joins two consecutive reports of a trip, whether or not stops
    between them went unreported.
    """
    after = F.lead(F.struct("stop_id", "stop_sequence", "timestamp", "delay_seconds")).over(_in_order())
    run = F.col("after.timestamp") - F.col("timestamp")
    segments = facts.withColumn("after", after).filter(
        (F.col("after.stop_sequence") > F.col("stop_sequence")) & (run <= LONGEST_SEGMENT_S)
    ).select(
        "agency", "route_id", F.col("stop_id").alias("from_stop_id"), F.col("after.stop_id").alias("to_stop_id"),
        F.hour("timestamp_ts").alias("hour"), run.alias("run"), (F.col("after.delay_seconds") - F.col("delay_seconds")).alias("extra"),
    )
    return segments.groupBy("agency", "route_id", "from_stop_id", "to_stop_id", "hour").agg(
        F.count("*").alias("runs"), F.median("run").alias("median_run_seconds"),
        F.median(F.col("run") - F.col("extra")).alias("median_scheduled_seconds"), F.avg("extra").alias("mean_extra_seconds"),
    )


def noons(facts: DataFrame, agencies: DataFrame) -> DataFrame:
    """``(agency, as_of)``: noon in the agency's zone on every day with facts."""
    days = facts.select("agency", "day").distinct().join(F.broadcast(agencies.select("agency", "timezone")), "agency")
    return days.select("agency", instant_on(F.col("day"), F.lit(SECONDS_PER_DAY // 2), F.col("timezone")).alias("as_of"))


def expected_arrivals(facts: DataFrame, stop_times: DataFrame, instants: DataFrame) -> DataFrame:
    """When running trips are expected at their remaining stops, as known at each of ``instants`` (agency, as_of).

    A trip's newest fact counts until the next one, and for a day at most, since no
    stop of its run is expected later than that.  So each board meets one fact of
    a trip, found by the UTC day of the instant.
    """
    since = F.col("timestamp")
    known = facts.select(
        "agency", "trip_id", "route_id", "delay_seconds", "timestamp", F.col("stop_sequence").alias("reached"),
        service_seconds("arrival_time").alias("scheduled"),
        F.least(F.lead("timestamp").over(_in_order()), since + SECONDS_PER_DAY).alias("until"),
    ).filter(F.col("until") > since)
    day = F.floor(since / SECONDS_PER_DAY)
    known = known.withColumn("utc_day", F.explode(F.sequence(day, F.floor((F.col("until") - 1) / SECONDS_PER_DAY))))
    boards = instants.withColumn("utc_day", F.floor(F.col("as_of") / SECONDS_PER_DAY)).distinct()
    latest = known.join(boards, ["agency", "utc_day"]).filter((F.col("as_of") >= since) & (F.col("as_of") < F.col("until")))

    coming = stop_times.filter("service_seconds is not null").select("agency", "trip_id", "stop_id", "stop_sequence", "service_seconds")
    ahead = F.pmod(F.col("service_seconds") - F.col("scheduled"), F.lit(SECONDS_PER_DAY))
    return (
        latest.join(coming, ["agency", "trip_id"]).filter(F.col("stop_sequence") > F.col("reached"))
        .select("agency", "as_of", "trip_id", "stop_id", "stop_sequence", "route_id", (since + ahead).alias("expected_at"), "delay_seconds")
        .filter("expected_at >= as_of")
    )


def metres_to_path(lat: Column, lon: Column, legs: Column) -> Column:
    """Least distance in metres from a point to the straight ``legs`` of a path, on a plane around the point.

    A leg has a start (``lat``, ``lon``) and what leads from there to its end (``dlat``, ``dlon``).
    """
    shrink = F.cos(F.radians(lat))
    placed = F.transform(legs, lambda p: F.struct(
        ((p["lon"] - lon) * shrink).alias("x"), (p["lat"] - lat).alias("y"), (p["dlon"] * shrink).alias("dx"), p["dlat"].alias("dy")))
    # The share of the leg at which it comes nearest.
    nearest = F.transform(placed, lambda p: F.struct(p.alias("p"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(
        F.try_divide(-(p["x"] * p["dx"] + p["y"] * p["dy"]), p["dx"] * p["dx"] + p["dy"] * p["dy"]), F.lit(0.0)))).alias("t")))
    away = F.transform(nearest, lambda n: F.hypot(n["p"]["x"] + n["t"] * n["p"]["dx"], n["p"]["y"] + n["t"] * n["p"]["dy"]))
    return F.radians(F.array_min(away)) * EARTH_RADIUS_M


def boxed(legs: Column) -> Column:
    """Legs in runs of neighbours, each with the ``south``, ``north``, ``west`` and ``east`` bounds of the box around it."""
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size(legs), F.lit(1)), F.lit(BOX_LEGS)), lambda n: F.slice(legs, n, BOX_LEGS))

    def bound(least_or_most, pick, run, at, change):
        return least_or_most(F.transform(run, lambda p: pick(p[at], p[at] + p[change])))

    return F.transform(runs, lambda run: F.struct(
        run.alias("legs"),
        bound(F.array_min, F.least, run, "lat", "dlat").alias("south"), bound(F.array_max, F.greatest, run, "lat", "dlat").alias("north"),
        bound(F.array_min, F.least, run, "lon", "dlon").alias("west"), bound(F.array_max, F.greatest, run, "lon", "dlon").alias("east"),
    ))


def legs_nearby(lat: Column, lon: Column, boxes: Column) -> Column:
    """The legs among which the one nearest to a point is: those in boxes no farther away than some point of the path is known to be."""
    shrink = F.cos(F.radians(lat))

    def gap(at, low, high):
        return F.greatest(low - at, at - high, F.lit(0.0))

    first = F.transform(boxes, lambda b: F.get(b["legs"], F.lit(0)))
    reach = F.array_min(F.transform(first, lambda p: F.hypot((p["lon"] - lon) * shrink, p["lat"] - lat)))
    # An array of one, so that the reach is worked out once and not for every box.
    near = F.transform(F.array(reach), lambda r: F.filter(
        boxes, lambda b: F.hypot(gap(lon, b["west"], b["east"]) * shrink, gap(lat, b["south"], b["north"])) <= r))
    return F.flatten(F.get(near, F.lit(0))["legs"])


def route_deviation(valid: DataFrame, agencies: DataFrame, trips: DataFrame, routes: DataFrame, paths: DataFrame) -> DataFrame:
    """Per trip and local day, how far vehicles stray from the path of the trip they report.

    Trips without a route or a path are left out.  Paths are joined by shape, so one
    that many trips share is held once.  A ping is measured against the legs in boxes near it.
    """
    size = F.size("path")
    legs = F.transform(F.sequence(F.lit(1), F.greatest(size - 1, F.lit(1))), lambda n: F.struct(
        F.element_at("path", n)["lat"].alias("lat"), F.element_at("path", n)["lon"].alias("lon"),
        (F.element_at("path", F.least(n + 1, size))["lat"] - F.element_at("path", n)["lat"]).alias("dlat"),
        (F.element_at("path", F.least(n + 1, size))["lon"] - F.element_at("path", n)["lon"]).alias("dlon"),
    ))
    whole = F.filter(legs, lambda p: (p["dlat"] + p["dlon"]).isNotNull())
    shapes = paths.filter("n_points > 0").select("agency", "shape_id", whole.alias("legs")).select("agency", "shape_id", boxed(F.col("legs")).alias("boxes"))
    shaped = trips.join(routes.select("agency", "route_id"), ["agency", "route_id"]).select("agency", "trip_id", "shape_id")
    zones = F.broadcast(agencies.select("agency", "timezone"))
    located = valid.select("agency", "trip_id", "timestamp", "lat", "lon").join(zones, "agency")
    off = located.join(shaped, ["agency", "trip_id"]).join(shapes, ["agency", "shape_id"]).select(
        "agency", local_date("timestamp", "timezone").alias("date"), "trip_id",
        metres_to_path(F.col("lat"), F.col("lon"), legs_nearby(F.col("lat"), F.col("lon"), F.col("boxes"))).alias("metres"),
    )
    return off.groupBy("agency", "date", "trip_id").agg(
        F.count("*").alias("pings"), F.median("metres").alias("median_m"), least_covering(0.9, "metres").alias("p90_m"), F.max("metres").alias("max_m")
    )
