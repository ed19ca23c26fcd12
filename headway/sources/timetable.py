"""Typing of the static GTFS tables (read as text) into the engine's tables.

Ids are opaque strings: case, leading zeros and spaces are kept.  Numbers are
typed only when their text is a plain decimal number; anything else is null
(and, for the timetable, sent to a rejects table with a reason).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.clock import CLOCK_PATTERN, clock_seconds, clock_text, service_seconds
from headway.functions.labels import css_color, hex_color, hex_to_rgb
from headway.functions.text import blank_to_null, decimal_number, integer_text, is_integer_text, trimmed

STOP_TIME_KEY = ["agency", "trip_id", "stop_id", "stop_sequence"]


def typed_stop_times(stop_times: DataFrame) -> DataFrame:
    """One scheduled arrival per (agency, trip, stop, sequence).

    ``service_seconds`` is the clock wrapped into one day and ``arrival_time``
    its zero-padded text; both are null when the clock is missing or malformed.
    When a key has several rows the least non-null ``service_seconds`` wins.
    Rows with a sequence that is not an integer are left out (see
    ``timetable_rejects``).
    """
    seq = integer_text("stop_sequence", "int")
    typed = stop_times.select(
        "agency", "trip_id", "stop_id", seq.alias("stop_sequence"),
        service_seconds("arrival_time").alias("service_seconds"),
    ).filter(F.col("stop_sequence").isNotNull())
    return (
        typed.groupBy(*STOP_TIME_KEY)
        .agg(F.min("service_seconds").alias("service_seconds"))
        .select(*STOP_TIME_KEY, "service_seconds", clock_text("service_seconds").alias("arrival_time"))
    )


def timetable_rejects(stop_times: DataFrame) -> DataFrame:
    """Timetable rows that cannot give a scheduled arrival, each with its reason."""
    arrival = trimmed("arrival_time")
    seq_ok = is_integer_text("stop_sequence") & integer_text("stop_sequence", "int").isNotNull()
    reason = (
        F.when(~seq_ok | F.col("stop_sequence").isNull(), F.lit("bad_sequence"))
        .when(F.col("arrival_time").isNull() | (arrival == ""), F.lit("no_arrival_time"))
        .when(~arrival.rlike(CLOCK_PATTERN) | service_seconds("arrival_time").isNull(), F.lit("bad_arrival_time"))
    )
    return stop_times.select(
        "agency", "trip_id", "stop_id", "stop_sequence", "arrival_time", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def timetable_problems(trips: DataFrame, stop_times: DataFrame, routes: DataFrame, stops: DataFrame, shapes: DataFrame) -> DataFrame:
    """What is wrong with agencies' raw timetables, as ``(agency, problem, id)``.

    Of trips: ``unknown_route``, ``unknown_shape``, ``no_times``, ``unknown_trip`` (it has
    times only) and ``time_runs_back`` (a stop arrives before one of a lower sequence).
    Of stops: ``unknown_stop`` (it has times only) and ``no_position``.
    """

    def problem(rows: DataFrame, name: str, key: str = "trip_id") -> DataFrame:
        return rows.select("agency", F.lit(name).alias("problem"), F.col(key).alias("id"))

    def missing(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
        return rows.join(table.select("agency", key), ["agency", key], "left_anti")

    timed_trips, timed_stops = (stop_times.select("agency", key).distinct() for key in ("trip_id", "stop_id"))
    shaped = trips.withColumn("shape_id", blank_to_null("shape_id"))  # a null finds no partner
    clocks = stop_times.select(
        "agency", "trip_id", integer_text("stop_sequence", "int").cast("long").alias("seq"), clock_seconds("arrival_time").alias("at")
    ).filter("seq is not null and at is not null")
    earlier = Window.partitionBy("agency", "trip_id").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    placed = typed_stops(stops)
    nowhere = F.col("stop_lat").isNull() | F.col("stop_lon").isNull() | ((F.col("stop_lat") == 0) & (F.col("stop_lon") == 0))
    found = [
        problem(missing(trips, routes, "route_id"), "unknown_route"),
        problem(missing(shaped, shapes.select("agency", "shape_id").distinct(), "shape_id"), "unknown_shape"),
        problem(missing(trips, timed_trips, "trip_id"), "no_times"),
        problem(missing(timed_trips, trips, "trip_id"), "unknown_trip"),
        problem(clocks.withColumn("before", F.max("at").over(earlier)).filter("at < before"), "time_runs_back"),
        problem(missing(timed_stops, stops, "stop_id"), "unknown_stop", "stop_id"),
        problem(placed.filter(nowhere), "no_position", "stop_id"),
    ]
    return reduce(DataFrame.unionByName, found).distinct()


def typed_trips(trips: DataFrame) -> DataFrame:
    """One row per (agency, trip): route, service, headsign, direction and shape.

    ``shape_id`` and ``direction_id`` are null when blank.  When a trip id has
    differing rows, the least by (route_id, shape_id, trip_headsign,
    direction_id), nulls last, is kept.  The choice is an aggregation with
    map-side combine, so a trip repeated many times never gathers in one task.
    """
    t = trips.select(
        "agency", "trip_id", "route_id", "service_id", "trip_headsign",
        blank_to_null("direction_id").alias("direction_id"),
        blank_to_null("shape_id").alias("shape_id"),
    )
    order = []
    for c in ("route_id", "shape_id", "trip_headsign", "direction_id"):
        order += [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(f"{c}_v")]
    order += [F.col("service_id").isNull().alias("service_null"), F.col("service_id").alias("service_v")]
    best = F.min(F.struct(*order, F.struct("route_id", "service_id", "trip_headsign", "direction_id", "shape_id").alias("row")))
    return t.groupBy("agency", "trip_id").agg(best.alias("b")).select(
        "agency", "trip_id",
        "b.row.route_id", "b.row.service_id", "b.row.trip_headsign", "b.row.direction_id", "b.row.shape_id",
    )


def typed_routes(routes: DataFrame) -> DataFrame:
    """Routes with their colour as CSS text and as an RGB triple; names as given."""
    h = hex_color("route_color")
    return routes.select(
        "agency", "route_id", "route_short_name", "route_long_name",
        css_color(h).alias("route_color_css"),
        hex_to_rgb("route_color").alias("rgb"),
    )


def typed_stops(stops: DataFrame) -> DataFrame:
    """Stops with coordinates typed as doubles (null when not a decimal number)."""
    return stops.select(
        "agency", "stop_id", "stop_name",
        decimal_number("stop_lat").alias("stop_lat"),
        decimal_number("stop_lon").alias("stop_lon"),
    )


def shape_points(shapes: DataFrame) -> DataFrame:
    """Distinct typed shape points; the fields of a row are null together where one is not numeric."""
    numeric = F.col("seq").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return (
        shapes.select(
            "agency", "shape_id",
            decimal_number("shape_pt_sequence").alias("seq"),
            decimal_number("shape_pt_lat").alias("lat"),
            decimal_number("shape_pt_lon").alias("lon"),
        )
        .select("agency", "shape_id", *[F.when(numeric, F.col(c)).alias(c) for c in ("seq", "lat", "lon")])
        .distinct()
    )


# Reference statements (DuckDB, over the raw tables as views) stating what the
# typed timetable and its rejects hold.
TYPED_STOP_TIMES_SQL = r"""
WITH t AS (
  SELECT agency, trip_id, stop_id,
         CASE WHEN regexp_full_match(trim(stop_sequence), '[0-9]+') THEN TRY_CAST(trim(stop_sequence) AS INTEGER) END AS stop_sequence,
         CASE WHEN regexp_full_match(trim(arrival_time), '([0-9]+):([0-5][0-9]):([0-5][0-9])')
              THEN CAST((CAST(split_part(trim(arrival_time), ':', 1) AS BIGINT) * 3600
                        + CAST(split_part(trim(arrival_time), ':', 2) AS BIGINT) * 60
                        + CAST(split_part(trim(arrival_time), ':', 3) AS BIGINT)) % 86400 AS INTEGER) END AS service_seconds
  FROM stop_times
)
SELECT agency, trip_id, stop_id, stop_sequence, min(service_seconds) AS service_seconds,
       CASE WHEN min(service_seconds) IS NOT NULL THEN
         lpad(CAST(min(service_seconds) // 3600 AS VARCHAR), 2, '0') || ':' ||
         lpad(CAST((min(service_seconds) % 3600) // 60 AS VARCHAR), 2, '0') || ':' ||
         lpad(CAST(min(service_seconds) % 60 AS VARCHAR), 2, '0') END AS arrival_time
FROM t WHERE stop_sequence IS NOT NULL
GROUP BY agency, trip_id, stop_id, stop_sequence
"""

TIMETABLE_REJECTS_SQL = r"""
SELECT * FROM (
  SELECT agency, trip_id, stop_id, stop_sequence, arrival_time,
         CASE WHEN stop_sequence IS NULL OR NOT regexp_full_match(trim(stop_sequence), '[0-9]+')
                   OR TRY_CAST(trim(stop_sequence) AS INTEGER) IS NULL THEN 'bad_sequence'
              WHEN arrival_time IS NULL OR trim(arrival_time) = '' THEN 'no_arrival_time'
              WHEN NOT regexp_full_match(trim(arrival_time), '([0-9]+):([0-5][0-9]):([0-5][0-9])') THEN 'bad_arrival_time'
         END AS reason
  FROM stop_times
) WHERE reason IS NOT NULL
"""

TYPED_STOPS_SQL = r"""
SELECT agency, stop_id, stop_name,
       CASE WHEN regexp_full_match(trim(stop_lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(stop_lat) AS DOUBLE) END AS stop_lat,
       CASE WHEN regexp_full_match(trim(stop_lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(stop_lon) AS DOUBLE) END AS stop_lon
FROM stops
"""

TYPED_TRIPS_SQL = r"""
SELECT agency, trip_id, route_id, service_id, trip_headsign, direction_id, shape_id FROM (
  SELECT agency, trip_id, route_id, service_id, trip_headsign,
         CASE WHEN trim(direction_id) <> '' THEN direction_id END AS direction_id,
         CASE WHEN trim(shape_id) <> '' THEN shape_id END AS shape_id,
         row_number() OVER (PARTITION BY agency, trip_id ORDER BY route_id NULLS LAST,
           CASE WHEN trim(shape_id) <> '' THEN shape_id END NULLS LAST, trip_headsign NULLS LAST,
           CASE WHEN trim(direction_id) <> '' THEN direction_id END NULLS LAST, service_id NULLS LAST) AS rn
  FROM trips
) WHERE rn = 1
"""

TYPED_ROUTES_SQL = r"""
WITH h AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(trim(route_color), '^#', ''), '[0-9A-Fa-f]{6}')
                 THEN regexp_replace(trim(route_color), '^#', '') END AS hex
  FROM routes
)
SELECT agency, route_id, route_short_name, route_long_name,
       CASE WHEN hex IS NOT NULL THEN '#' || hex END AS route_color_css,
       CASE WHEN hex IS NOT NULL THEN [
         (instr('0123456789abcdef', lower(substr(hex, 1, 1))) - 1) * 16 + instr('0123456789abcdef', lower(substr(hex, 2, 1))) - 1,
         (instr('0123456789abcdef', lower(substr(hex, 3, 1))) - 1) * 16 + instr('0123456789abcdef', lower(substr(hex, 4, 1))) - 1,
         (instr('0123456789abcdef', lower(substr(hex, 5, 1))) - 1) * 16 + instr('0123456789abcdef', lower(substr(hex, 6, 1))) - 1]
       END AS rgb
FROM h
"""

# Reference statement (DuckDB) for ``timetable_problems`` over the raw tables.
TIMETABLE_PROBLEMS_SQL = r"""
WITH st AS (
  SELECT DISTINCT agency, trip_id, stop_id, trim(stop_sequence, E' \t\n\x0b\f\r') AS seq, trim(arrival_time, E' \t\n\x0b\f\r') AS clock
  FROM stop_times),
timed AS (
  SELECT agency, trip_id, CAST(seq AS INT) AS seq,
         CAST(split_part(clock, ':', 1) AS BIGINT) * 3600 + CAST(split_part(clock, ':', 2) AS INT) * 60 + CAST(split_part(clock, ':', 3) AS INT) AS at
  FROM st WHERE regexp_full_match(seq, '[0-9]+') AND regexp_full_match(clock, '[0-9]+:[0-5][0-9]:[0-5][0-9]'))
SELECT agency, 'unknown_route' AS problem, trip_id AS id FROM trips t
WHERE NOT EXISTS (SELECT 1 FROM routes r WHERE r.agency = t.agency AND r.route_id = t.route_id)
UNION SELECT agency, 'unknown_shape', trip_id FROM trips t
WHERE NOT EXISTS (SELECT 1 FROM shapes s WHERE s.agency = t.agency AND s.shape_id = t.shape_id AND trim(s.shape_id) <> '')
UNION SELECT agency, 'no_times', trip_id FROM (SELECT agency, trip_id FROM trips EXCEPT SELECT agency, trip_id FROM stop_times)
UNION SELECT agency, 'unknown_trip', trip_id FROM (SELECT agency, trip_id FROM stop_times EXCEPT SELECT agency, trip_id FROM trips)
UNION SELECT a.agency, 'time_runs_back', a.trip_id FROM timed a JOIN timed b
  ON a.agency = b.agency AND a.trip_id = b.trip_id AND a.seq > b.seq AND a.at < b.at
UNION SELECT agency, 'unknown_stop', stop_id FROM (SELECT agency, stop_id FROM stop_times EXCEPT SELECT agency, stop_id FROM stops)
UNION SELECT agency, 'no_position', stop_id FROM ({stops})
WHERE stop_lat IS NULL OR stop_lon IS NULL OR (stop_lat = 0 AND stop_lon = 0)
"""
