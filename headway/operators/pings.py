"""Selections over parsed pings: local times, live-tracking input, stop reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.functions.clock import local_date, local_time
from headway.sources.messages import PING_COLUMNS, RECORD_KEY

STOPPED_STATUSES = ["STOPPED_AT", "1"]


def ping_local_times(pings: DataFrame) -> DataFrame:
    """Local wall time and date of each timed ping in its agency's zone."""
    return pings.filter(F.col("timestamp").isNotNull()).select(
        *RECORD_KEY, "agency", "timestamp",
        local_time("timestamp", "timezone").alias("local_ts"),
        local_date("timestamp", "timezone").alias("local_date"),
    )


def valid_pings(pings: DataFrame) -> DataFrame:
    """Pings fit for live tracking: time, vehicle id and both coordinates present.

    A bad row is dropped alone; coordinates 0, 0 and the placeholder id ``0``
    are ordinary values.
    """
    return pings.filter(
        F.col("timestamp").isNotNull()
        & F.col("vehicle_id").isNotNull()
        & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
    ).select(
        "agency", *RECORD_KEY, "vehicle_id", "timestamp", "lat", "lon",
        "speed", "bearing", "trip_id", "route_id",
    )


def stopped_at_pings(pings: DataFrame) -> DataFrame:
    """Pings whose status is exactly ``STOPPED_AT`` or ``1`` (no trimming or folding)."""
    return pings.filter(F.col("current_status").isin(*STOPPED_STATUSES))


def ping_null_profile(pings: DataFrame) -> DataFrame:
    """Per agency and ping column: nulls, empty strings and the ping count."""
    from headway.operators.catalogue import null_profile

    return null_profile(pings, ["agency"], PING_COLUMNS, empties=True)


# Reference statements (DuckDB) over the decoded pings (``{pings}``).
VALID_PINGS_SQL = r"""
SELECT agency, topic, "partition", "offset", vehicle_id, "timestamp", lat, lon, speed, bearing, trip_id, route_id
FROM ({pings}) WHERE "timestamp" IS NOT NULL AND vehicle_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
"""

STOPPED_AT_PINGS_SQL = r"""
SELECT agency, topic, "partition", "offset", trip_id, route_id, direction_id, stop_id, current_stop_sequence,
       vehicle_id, "timestamp"
FROM ({pings}) WHERE current_status IN ('STOPPED_AT', '1')
"""

PING_LOCAL_TIMES_SQL = r"""
SELECT topic, "partition", "offset", agency, "timestamp", timezone(timezone, to_timestamp("timestamp")) AS local_ts,
       CAST(timezone(timezone, to_timestamp("timestamp")) AS DATE) AS local_date
FROM ({pings}) WHERE "timestamp" IS NOT NULL
"""

_TEXT_PING_COLUMNS = {"entity_id", "trip_id", "route_id", "direction_id", "stop_id", "current_status", "vehicle_id", "label"}

# Per agency and ping column: nulls, empty strings (0 for non-text columns)
# and rows, over the decoded pings (``{pings}``); one branch per column.
PING_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT agency, '{c}' AS column_name, count(*) FILTER (WHERE "{c}" IS NULL) AS nulls,
       {f'count(*) FILTER (WHERE "{c}" = {chr(39)}{chr(39)})' if c in _TEXT_PING_COLUMNS else 'CAST(0 AS BIGINT)'} AS empties,
       count(*) AS rows
FROM ({{pings}}) GROUP BY agency"""
    for c in PING_COLUMNS
)
