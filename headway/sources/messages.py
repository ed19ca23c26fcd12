"""Decoding of position messages: JSON feed entities stored in a message log.

Each log record holds one GTFS-Realtime entity as UTF-8 JSON.  Producers differ:
numbers may be quoted, keys may be missing or null, extra keys appear and a
few values are cut short.  Decoding is one ``from_json`` with a declared
schema; fields whose JSON type varies are read as text and typed afterwards,
so that a quoted number is told apart from a malformed one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.functions.text import INTEGER_PATTERN

CORRUPT = "_corrupt_record"

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField(
            "vehicle",
            T.StructType(
                [
                    T.StructField(
                        "trip",
                        T.StructType(
                            [
                                T.StructField("tripId", T.StringType()),
                                T.StructField("routeId", T.StringType()),
                                T.StructField("directionId", T.StringType()),
                            ]
                        ),
                    ),
                    T.StructField(
                        "position",
                        T.StructType(
                            [
                                T.StructField("latitude", T.DoubleType()),
                                T.StructField("longitude", T.DoubleType()),
                                T.StructField("bearing", T.DoubleType()),
                                T.StructField("odometer", T.DoubleType()),
                                T.StructField("speed", T.DoubleType()),
                            ]
                        ),
                    ),
                    T.StructField("currentStopSequence", T.StringType()),
                    T.StructField("currentStatus", T.StringType()),
                    T.StructField("timestamp", T.StringType()),
                    T.StructField("stopId", T.StringType()),
                    T.StructField(
                        "vehicle",
                        T.StructType(
                            [
                                T.StructField("id", T.StringType()),
                                T.StructField("label", T.StringType()),
                            ]
                        ),
                    ),
                ]
            ),
        ),
    ]
)

# The text is parsed as the first of two fields: were anything to follow its value, the second would not be found.
WRAPPED_SCHEMA = T.StructType(
    [T.StructField("m", MESSAGE_SCHEMA), T.StructField("end", T.IntegerType()), T.StructField(CORRUPT, T.StringType())]
)
STRICT_JSON = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}

PING_COLUMNS = [
    "entity_id", "trip_id", "route_id", "direction_id", "lat", "lon", "bearing",
    "odometer", "speed", "timestamp", "stop_id", "current_status",
    "current_stop_sequence", "vehicle_id", "label",
]

RECORD_KEY = ["topic", "partition", "offset"]


def _digits(c: Column, to: str) -> Column:
    """Digit-only text (a JSON integer read as text, or a digit string) as a number."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast(to))


def decode_records(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Log records with their entity decoded into flat typed ping columns.

    Adds ``reason``: ``bad_json`` (not valid UTF-8 JSON), ``no_vehicle`` (not an
    object holding a ``vehicle`` object), ``no_timestamp``, ``no_vehicle_id``,
    or null for a usable ping.  Columns that are not in the message are null.
    Columns named in ``keep`` are carried through unchanged.
    """
    text = F.col("value").cast("string")
    wrapped = F.concat(F.lit('{"m":'), text, F.lit(',"end":1}'))
    m = F.from_json(wrapped, WRAPPED_SCHEMA, STRICT_JSON)
    # The one-element ``inline`` makes the parsed struct a generator output:
    # filters on its fields then run after the single parse instead of being
    # pushed below it, which would repeat the parse once per field they read.
    decoded = messages.select(
        *RECORD_KEY, *keep, "value", text.alias("_text"), F.inline(F.array(F.struct(m.alias("_m"))))
    )
    v = F.col("_m.m.vehicle")
    # The corrupt-record column is also set for valid JSON with an unexpected
    # type somewhere; only then is the text parsed again to tell the two apart.
    bad_json = (
        F.col("value").isNull()
        | ~F.is_valid_utf8(F.col("_text"))
        | F.col("_m.end").isNull()
        | (F.col(f"_m.{CORRUPT}").isNotNull() & F.try_parse_json(F.concat(F.lit('{"m":'), F.col("_text"), F.lit(',"end":1}'))).isNull())
    )
    ts = _digits(v.getField("timestamp"), "long")
    vid = v.getField("vehicle").getField("id")
    reason = (
        F.when(bad_json, F.lit("bad_json"))
        .when(v.isNull(), F.lit("no_vehicle"))
        .when(ts.isNull(), F.lit("no_timestamp"))
        .when(vid.isNull(), F.lit("no_vehicle_id"))
    )
    pos = v.getField("position")
    trip = v.getField("trip")
    return decoded.select(
        *RECORD_KEY,
        *keep,
        "value",
        reason.alias("reason"),
        F.col("_m.m.id").alias("entity_id"),
        trip.getField("tripId").alias("trip_id"),
        trip.getField("routeId").alias("route_id"),
        trip.getField("directionId").alias("direction_id"),
        pos.getField("latitude").alias("lat"),
        pos.getField("longitude").alias("lon"),
        pos.getField("bearing").alias("bearing"),
        pos.getField("odometer").alias("odometer"),
        pos.getField("speed").alias("speed"),
        ts.alias("timestamp"),
        v.getField("stopId").alias("stop_id"),
        v.getField("currentStatus").alias("current_status"),
        _digits(v.getField("currentStopSequence"), "int").alias("current_stop_sequence"),
        vid.alias("vehicle_id"),
        v.getField("vehicle").getField("label").alias("label"),
    )


def with_agency(df: DataFrame, agencies: DataFrame) -> DataFrame:
    """Tag rows with the agency (and its zone) whose topic carries them.

    The registry has one row per agency, so it is broadcast.
    """
    reg = agencies.select("topic", "agency", "timezone")
    return df.join(F.broadcast(reg), "topic", "left")


def parse_position_messages(
    messages: DataFrame, agencies: DataFrame, distinct: bool = True
) -> DataFrame:
    """One flat typed ping per log record whose value holds a vehicle object.

    With ``distinct`` (the default) records stored twice appear once.  The
    duplicate removal is an aggregation with map-side combine on the record key.
    """
    d = decode_records(messages).filter(
        F.col("reason").isNull() | F.col("reason").isin("no_timestamp", "no_vehicle_id")
    )
    d = d.select(*RECORD_KEY, *PING_COLUMNS)
    if distinct:
        d = d.dropDuplicates(RECORD_KEY)
    d = with_agency(d, agencies)
    return d.select("agency", "timezone", *RECORD_KEY, *PING_COLUMNS)


def message_rejects(messages: DataFrame) -> DataFrame:
    """Records that yield no usable ping, with the first reason that applies."""
    return (
        decode_records(messages)
        .filter(F.col("reason").isNotNull())
        .select(*RECORD_KEY, "reason", "value")
        .dropDuplicates(RECORD_KEY)
    )


def canonical_json(pings: DataFrame) -> Column:
    """The producer's JSON entity for a ping, every key present, nulls written out.

    ``timestamp`` is written as digit text and ``currentStopSequence`` as a number;
    the other fields keep the ping's types.  Decoding the text with
    ``decode_records`` gives back the same ping.
    """
    entity = F.struct(
        F.col("entity_id").alias("id"),
        F.struct(
            F.struct(
                F.col("trip_id").alias("tripId"),
                F.col("route_id").alias("routeId"),
                F.col("direction_id").alias("directionId"),
            ).alias("trip"),
            F.struct(
                F.col("lat").alias("latitude"),
                F.col("lon").alias("longitude"),
                F.col("bearing").alias("bearing"),
                F.col("odometer").alias("odometer"),
                F.col("speed").alias("speed"),
            ).alias("position"),
            F.col("current_stop_sequence").alias("currentStopSequence"),
            F.col("current_status").alias("currentStatus"),
            F.col("timestamp").cast("string").alias("timestamp"),
            F.col("stop_id").alias("stopId"),
            F.struct(F.col("vehicle_id").alias("id"), F.col("label").alias("label")).alias("vehicle"),
        ).alias("vehicle"),
    )
    return F.to_json(entity, {"ignoreNullFields": "false"})


# Reference statement (DuckDB, over the raw tables as views) for the decoded
# pings: one per distinct record of ``{records}`` (the log, or part of it)
# whose value is a JSON object holding a vehicle object, typed by the same
# rules, tagged with agency and zone.
PINGS_SQL = r"""
WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", decode(value) AS v FROM {records}
), ok AS (
  SELECT * FROM rec WHERE json_valid(v) AND json_type(v, '$.vehicle') = 'OBJECT'
)
SELECT a.agency, a.timezone, ok.topic, ok."partition", ok."offset",
       json_extract_string(v, '$.id') AS entity_id,
       json_extract_string(v, '$.vehicle.trip.tripId') AS trip_id,
       json_extract_string(v, '$.vehicle.trip.routeId') AS route_id,
       json_extract_string(v, '$.vehicle.trip.directionId') AS direction_id,
       CASE WHEN json_type(v, '$.vehicle.position.latitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(v, '$.vehicle.position.latitude') AS DOUBLE) END AS lat,
       CASE WHEN json_type(v, '$.vehicle.position.longitude') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(v, '$.vehicle.position.longitude') AS DOUBLE) END AS lon,
       CASE WHEN json_type(v, '$.vehicle.position.bearing') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(v, '$.vehicle.position.bearing') AS DOUBLE) END AS bearing,
       CASE WHEN json_type(v, '$.vehicle.position.odometer') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(v, '$.vehicle.position.odometer') AS DOUBLE) END AS odometer,
       CASE WHEN json_type(v, '$.vehicle.position.speed') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN CAST(json_extract(v, '$.vehicle.position.speed') AS DOUBLE) END AS speed,
       CASE WHEN regexp_full_match(json_extract_string(v, '$.vehicle.timestamp'), '[0-9]+')
            THEN TRY_CAST(json_extract_string(v, '$.vehicle.timestamp') AS BIGINT) END AS "timestamp",
       json_extract_string(v, '$.vehicle.stopId') AS stop_id,
       json_extract_string(v, '$.vehicle.currentStatus') AS current_status,
       CASE WHEN regexp_full_match(json_extract_string(v, '$.vehicle.currentStopSequence'), '[0-9]+')
            THEN TRY_CAST(json_extract_string(v, '$.vehicle.currentStopSequence') AS INTEGER) END AS current_stop_sequence,
       json_extract_string(v, '$.vehicle.vehicle.id') AS vehicle_id,
       json_extract_string(v, '$.vehicle.vehicle.label') AS label
FROM ok LEFT JOIN agencies a ON a.topic = ok.topic
"""

MESSAGE_REJECTS_SQL = r"""
WITH rec AS (
  SELECT DISTINCT topic, "partition", "offset", value, decode(value) AS v FROM position_messages
), r AS (
  SELECT topic, "partition", "offset", value,
    CASE WHEN NOT json_valid(v) THEN 'bad_json'
         WHEN json_type(v, '$.vehicle') IS DISTINCT FROM 'OBJECT' THEN 'no_vehicle'
         WHEN NOT coalesce(regexp_full_match(json_extract_string(v, '$.vehicle.timestamp'), '[0-9]+'), false)
              OR TRY_CAST(json_extract_string(v, '$.vehicle.timestamp') AS BIGINT) IS NULL THEN 'no_timestamp'
         WHEN json_extract_string(v, '$.vehicle.vehicle.id') IS NULL THEN 'no_vehicle_id'
    END AS reason
  FROM rec
)
SELECT topic, "partition", "offset", reason, value FROM r WHERE reason IS NOT NULL
"""
