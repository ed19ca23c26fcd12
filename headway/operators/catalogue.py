"""Trip catalogue: trips with their route's name and colour and their shape's path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOGUE_COLUMNS = [
    "agency", "trip_id", "route_id", "trip_headsign", "shape_id",
    "route_short_name", "route_color", "path",
]


def shape_paths(points: DataFrame) -> DataFrame:
    """Ordered polyline per shape from typed shape points.

    Points are sorted by numeric sequence (2 before 10), then latitude and
    longitude.  A shape without a numeric point has an empty path.
    A shape's points are one group; shapes are fixed-size
    dimension data, so the group is bounded by the longest shape.
    """
    ordered = F.array_sort(F.collect_list(F.when(F.col("seq").isNotNull(), F.struct("seq", "lat", "lon"))))
    path = F.transform(ordered, lambda p: F.struct(p["lat"].alias("lat"), p["lon"].alias("lon")))
    return (
        points.groupBy("agency", "shape_id")
        .agg(path.alias("path"))
        .select("agency", "shape_id", "path", F.size("path").alias("n_points"))
    )


def trip_catalogue(trips: DataFrame, routes: DataFrame, paths: DataFrame) -> DataFrame:
    """Typed trips with route name and raw colour (inner) and shape path (left)."""
    r = routes.select("agency", "route_id", "route_short_name", "route_color")
    p = paths.filter("n_points > 0").select("agency", "shape_id", "path")
    return (
        trips.join(r, ["agency", "route_id"], "inner")
        .join(p, ["agency", "shape_id"], "left")
        .select(*CATALOGUE_COLUMNS)
    )


def null_profile(df: DataFrame, by: list[str], columns: list[str], empties: bool = False) -> DataFrame:
    """Per group and column: null count (and empty-string count) and row count.

    One aggregation pass over the table, then an unpivot of the counters.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n__{c}"))
        if empties:
            dtype = dict(df.dtypes)[c]
            e = F.count_if(F.col(c) == "") if dtype == "string" else F.lit(0).cast("bigint")
            aggs.append(e.alias(f"e__{c}"))
    wide = df.groupBy(*by).agg(*aggs)
    parts = []
    for c in columns:
        fields = [F.lit(c).alias("column_name"), F.col(f"n__{c}").alias("nulls")]
        if empties:
            fields.append(F.col(f"e__{c}").alias("empties"))
        parts.append(F.struct(*fields))
    out = wide.select(*by, "rows", F.explode(F.array(*parts)).alias("p"))
    cols = [*by, "p.column_name", "p.nulls"] + (["p.empties"] if empties else []) + ["rows"]
    return out.select(*cols)


def representative_route_trip(trips: DataFrame, routes: DataFrame, paths: DataFrame) -> DataFrame:
    """Per route, the catalogue row of its least trip id (plain string order).

    The trip is chosen first, so paths are joined to one trip per route only.
    """
    least = trips.groupBy("agency", "route_id").agg(
        F.min_by(F.struct("trip_id", "trip_headsign", "shape_id"), F.col("trip_id")).alias("t")
    )
    chosen = trip_catalogue(least.select("agency", "route_id", "t.*"), routes, paths)
    return chosen.select("agency", "route_id", "trip_id", "trip_headsign", "shape_id", "route_short_name", "route_color", "path")


# Null count per catalogue column and agency (DuckDB), with the catalogue
# restated over the typed trips (``{trips}``): routes inner, shapes left; a
# trip has a path when its shape has at least one numeric point.
TRIP_CATALOGUE_NULLS_SQL = r"""
WITH pts AS (
  SELECT DISTINCT agency, shape_id FROM shapes
  WHERE regexp_full_match(trim(shape_pt_sequence), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND regexp_full_match(trim(shape_pt_lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
    AND regexp_full_match(trim(shape_pt_lon), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')),
cat AS (
  SELECT t.agency, t.trip_id, t.route_id, t.trip_headsign, t.shape_id, r.route_short_name, r.route_color,
         p.shape_id IS NULL AS no_path
  FROM ({trips}) t JOIN routes r ON r.agency = t.agency AND r.route_id = t.route_id
  LEFT JOIN pts p ON p.agency = t.agency AND p.shape_id = t.shape_id)
SELECT agency, column_name, nulls, rows FROM (
  SELECT agency, 'trip_id' AS column_name, count(*) FILTER (WHERE trip_id IS NULL) AS nulls, count(*) AS rows FROM cat GROUP BY agency
  UNION ALL SELECT agency, 'route_id', count(*) FILTER (WHERE route_id IS NULL), count(*) FROM cat GROUP BY agency
  UNION ALL SELECT agency, 'trip_headsign', count(*) FILTER (WHERE trip_headsign IS NULL), count(*) FROM cat GROUP BY agency
  UNION ALL SELECT agency, 'shape_id', count(*) FILTER (WHERE shape_id IS NULL), count(*) FROM cat GROUP BY agency
  UNION ALL SELECT agency, 'route_short_name', count(*) FILTER (WHERE route_short_name IS NULL), count(*) FROM cat GROUP BY agency
  UNION ALL SELECT agency, 'route_color', count(*) FILTER (WHERE route_color IS NULL), count(*) FROM cat GROUP BY agency
  UNION ALL SELECT agency, 'path', count(*) FILTER (WHERE no_path), count(*) FROM cat GROUP BY agency)
"""
