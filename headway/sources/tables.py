"""Readers of the raw input tables, each with a declared schema.

A *table root* is a folder holding one Parquet dataset per table, named
``<table>.parquet``.  Timetable tables arrive as their CSV readers give them:
every column a string.  ``read_csv_table`` reads the same tables from GTFS text
files instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


SCHEMAS: dict[str, T.StructType] = {
    "agencies": T.StructType(
        [
            T.StructField("agency", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("timezone", T.StringType()),
            T.StructField("lat", T.DoubleType()),
            T.StructField("lon", T.DoubleType()),
            T.StructField("topic", T.StringType()),
        ]
    ),
    "position_messages": T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("timestamp", T.TimestampType()),
            T.StructField("timestampType", T.IntegerType()),
            T.StructField("key", T.BinaryType()),
            T.StructField("value", T.BinaryType()),
        ]
    ),
    "offset_marks": T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("job_type", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("next_offset", T.LongType()),
            T.StructField("saved_at", T.TimestampType()),
        ]
    ),
    "trips": _strings(
        "agency", "route_id", "service_id", "trip_id", "trip_headsign",
        "direction_id", "block_id", "shape_id", "wheelchair_accessible",
    ),
    "stop_times": _strings(
        "agency", "trip_id", "arrival_time", "departure_time", "stop_id",
        "stop_sequence", "pickup_type", "drop_off_type", "shape_dist_traveled", "timepoint",
    ),
    "routes": _strings(
        "agency", "route_id", "agency_id", "route_short_name", "route_long_name",
        "route_desc", "route_type", "route_url", "route_color", "route_text_color",
        "route_division",
    ),
    "stops": _strings(
        "agency", "stop_id", "stop_code", "stop_name", "stop_lat", "stop_lon",
        "location_type", "parent_station",
    ),
    "shapes": _strings(
        "agency", "shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence",
        "shape_dist_traveled",
    ),
    "feed_snapshots": T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("modificationTime", T.TimestampType()),
            T.StructField("length", T.LongType()),
            T.StructField("content", T.BinaryType()),
        ]
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table of a table root, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_csv_table(spark: SparkSession, path: str, name: str, agency: str) -> DataFrame:
    """A GTFS text file read by header, every column a string, tagged with its agency.

    Columns are bound by name (an explicit CSV schema would bind by position),
    doubled quotes are unescaped, and columns the file lacks are null.  Quoted fields
    may hold line breaks, so one task reads a file.
    """
    from pyspark.sql import functions as F

    raw = spark.read.options(header=True, escape='"', multiLine=True).csv(path)
    cols = []
    for field in SCHEMAS[name].fields:
        if field.name == "agency":
            cols.append(F.lit(agency).alias("agency"))
        elif field.name in raw.columns:
            cols.append(F.col(f"`{field.name}`").cast("string").alias(field.name))
        else:
            cols.append(F.lit(None).cast("string").alias(field.name))
    return raw.select(*cols)


class Tables:
    """Lazy access to the raw tables of one table root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str):
        if name in SCHEMAS:
            return lambda: read_table(self.spark, self.root, name)
        raise AttributeError(name)


def combine_agencies(frames: dict[str, DataFrame]) -> DataFrame:
    """One table from per-agency tables: each tagged with its agency, then unioned by name."""
    from functools import reduce

    from pyspark.sql import functions as F

    tagged = [df.withColumn("agency", F.lit(a)) for a, df in frames.items()]
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), tagged)
