"""Archived GTFS-Realtime feed polls: protobuf decoding and publishing as messages.

A feed poll is one serialized ``FeedMessage``.  The message classes are built
at run time from the public specification's field numbers (only the fields
read here are declared; others are kept as unknown fields).  Decoding runs in
``mapInPandas`` over batches of files, one row per vehicle entity; a file that
does not parse yields one marker row instead, which becomes the rejects table.
Fields that are not set in the message are null, never the protobuf default.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.sources.messages import PING_COLUMNS, canonical_json
from headway.sources.store import run_dir
from headway.sources.tables import Tables

# Field numbers and types of the GTFS-Realtime messages read here, from the
# public gtfs-realtime.proto: (message, [(field, number, label, type, type_name)]).
_REQ, _OPT, _REP = 2, 1, 3
_STRING, _UINT64, _UINT32, _FLOAT, _DOUBLE, _ENUM, _MSG = 9, 4, 13, 2, 1, 14, 11
GTFS_RT_MESSAGES = [
    ("FeedMessage", [("header", 1, _REQ, _MSG, "FeedHeader"), ("entity", 2, _REP, _MSG, "FeedEntity")]),
    ("FeedHeader", [("gtfs_realtime_version", 1, _REQ, _STRING, None), ("incrementality", 2, _OPT, _UINT32, None),
                    ("timestamp", 3, _OPT, _UINT64, None)]),
    ("FeedEntity", [("id", 1, _REQ, _STRING, None), ("vehicle", 4, _OPT, _MSG, "VehiclePosition")]),
    ("VehiclePosition", [("trip", 1, _OPT, _MSG, "TripDescriptor"), ("position", 2, _OPT, _MSG, "Position"),
                         ("current_stop_sequence", 3, _OPT, _UINT32, None), ("current_status", 4, _OPT, _UINT32, None),
                         ("timestamp", 5, _OPT, _UINT64, None), ("stop_id", 7, _OPT, _STRING, None),
                         ("vehicle", 8, _OPT, _MSG, "VehicleDescriptor")]),
    ("TripDescriptor", [("trip_id", 1, _OPT, _STRING, None), ("route_id", 5, _OPT, _STRING, None),
                        ("direction_id", 6, _OPT, _UINT32, None)]),
    ("Position", [("latitude", 1, _REQ, _FLOAT, None), ("longitude", 2, _REQ, _FLOAT, None),
                  ("bearing", 3, _OPT, _FLOAT, None), ("odometer", 4, _OPT, _DOUBLE, None),
                  ("speed", 5, _OPT, _FLOAT, None)]),
    ("VehicleDescriptor", [("id", 1, _OPT, _STRING, None), ("label", 2, _OPT, _STRING, None)]),
]

DECODED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("entity_index", T.IntegerType()),
        T.StructField("feed_timestamp", T.LongType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("direction_id", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("bearing", T.DoubleType()),
        T.StructField("odometer", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("stop_id", T.StringType()),
        T.StructField("current_status", T.StringType()),
        T.StructField("current_stop_sequence", T.IntegerType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

_PANDAS_TYPES = {T.StringType: "object", T.IntegerType: "Int32", T.LongType: "Int64", T.DoubleType: "float64"}


def feed_message_class():
    """The ``FeedMessage`` class, built from ``GTFS_RT_MESSAGES``."""
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fdp = descriptor_pb2.FileDescriptorProto(name="headway_gtfs_rt.proto", package="headway_rt", syntax="proto2")
    for name, fields in GTFS_RT_MESSAGES:
        m = fdp.message_type.add(name=name)
        for fname, number, label, ftype, tname in fields:
            f = m.field.add(name=fname, number=number, label=label, type=ftype)
            if tname:
                f.type_name = f".headway_rt.{tname}"
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("headway_rt.FeedMessage"))


def _opt(msg, field: str, cast=None):
    if msg is None or not msg.HasField(field):
        return None
    v = getattr(msg, field)
    return cast(v) if cast else v


def decode_file(feed_class, path: str, content: bytes) -> list[dict]:
    """Rows of one poll: one per vehicle entity, or one marker row when it does not parse."""
    feed = feed_class()
    try:
        feed.ParseFromString(content)
        if not feed.IsInitialized():
            raise ValueError("missing required fields")
    except Exception as e:  # a cut-short or corrupt file is rejected whole
        return [{"path": path, "error": f"{type(e).__name__}: {e}"}]
    feed_ts = _opt(feed.header, "timestamp", int)
    rows = []
    for i, ent in enumerate(feed.entity):
        if not ent.HasField("vehicle"):
            continue
        v = ent.vehicle
        trip = v.trip if v.HasField("trip") else None
        pos = v.position if v.HasField("position") else None
        veh = v.vehicle if v.HasField("vehicle") else None
        rows.append({
            "path": path, "entity_index": i, "feed_timestamp": feed_ts,
            "entity_id": _opt(ent, "id"),
            "trip_id": _opt(trip, "trip_id"), "route_id": _opt(trip, "route_id"),
            "direction_id": _opt(trip, "direction_id", str),
            "lat": _opt(pos, "latitude", float), "lon": _opt(pos, "longitude", float),
            "bearing": _opt(pos, "bearing", float), "odometer": _opt(pos, "odometer", float),
            "speed": _opt(pos, "speed", float),
            "timestamp": _opt(v, "timestamp", int), "stop_id": _opt(v, "stop_id"),
            "current_status": _opt(v, "current_status", str),
            "current_stop_sequence": _opt(v, "current_stop_sequence", int),
            "vehicle_id": _opt(veh, "id"), "label": _opt(veh, "label"), "error": None,
        })
    return rows


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = [f.name for f in DECODED_SCHEMA.fields]
    feed_class = feed_message_class()
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            out = pd.DataFrame(decode_file(feed_class, path, bytes(content)), columns=cols)
            for f in DECODED_SCHEMA.fields:
                out[f.name] = out[f.name].astype(_PANDAS_TYPES[type(f.dataType)])
            yield out


def decode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Decoded entities and unparsable-file markers (``error`` set) of feed polls."""
    return snapshots.select("path", "content").mapInPandas(_decode_batches, DECODED_SCHEMA)


def with_city_agency(decoded: DataFrame, agencies: DataFrame) -> DataFrame:
    """Agency whose city is the first folder after the bucket in the file's path."""
    city = F.regexp_extract("path", r"^[A-Za-z0-9+.-]+://[^/]+/([^/]+)/", 1)
    reg = F.broadcast(agencies.select(F.col("city").alias("_city"), "agency", "topic"))
    return decoded.withColumn("_city", city).join(reg, "_city", "left").drop("_city")


ENTITY_COLUMNS = ["path", "entity_index", "agency", "feed_timestamp", *PING_COLUMNS]


def _decoded_store(spark: SparkSession, root: str, store: str | None, job: str) -> tuple[DataFrame, str]:
    """Decode every poll once into the store, split into entities and rejects."""
    store = store.rstrip("/") if store else run_dir(spark, job)
    t = Tables(spark, root)
    decoded = with_city_agency(decode_snapshots(t.feed_snapshots()), t.agencies())
    decoded.write.mode("overwrite").parquet(f"{store}/decoded")
    stored = spark.read.parquet(f"{store}/decoded")
    rejects = stored.filter(F.col("error").isNotNull()).select("path", "agency", "error")
    rejects.write.mode("overwrite").parquet(f"{store}/feed_rejects")
    return stored.filter(F.col("error").isNull()), store


def decode_feed_snapshots(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """One flat row per vehicle entity of the archived polls; bad files to ``feed_rejects``."""
    entities, _ = _decoded_store(spark, root, store, "decode_feed_snapshots")
    return entities.select(*ENTITY_COLUMNS)


def feed_rejects(spark: SparkSession, store: str) -> DataFrame:
    """Files that did not parse, as written by the decoding job."""
    return spark.read.parquet(f"{store.rstrip('/')}/feed_rejects")


def feed_to_log(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Publish every decoded vehicle entity as the producer's JSON on its agency's topic.

    Records are appended per topic under ``<store>/log`` in entity order within
    a file; unparsable files are listed in ``<store>/feed_rejects``.
    """
    entities, store = _decoded_store(spark, root, store, "feed_to_log")
    out = entities.select("path", "entity_index", "topic", canonical_json(entities).alias("value"))
    (
        out.repartition("topic", "path").sortWithinPartitions("topic", "path", "entity_index")
        .write.mode("append").partitionBy("topic").parquet(f"{store}/log")
    )
    return out
