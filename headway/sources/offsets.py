"""Read positions of the incremental delay job over the message log.

Positions are rows ``(topic, partition, next_offset, saved_at)`` appended after
each run.  The table is tiny next to the log (one row per partition and run),
and every operator here is an aggregate or an equi-join on
``(topic, partition)``, so no record of the log passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

JOB_TYPE = "batch_job"
PARTITION_KEY = ["topic", "partition"]

MARK_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("job_type", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("next_offset", T.LongType()),
        T.StructField("saved_at", T.TimestampType()),
    ]
)


def saved_positions(marks: DataFrame, job_type: str = JOB_TYPE) -> DataFrame:
    """Largest saved next offset per partition and the first save that recorded it."""
    m = marks.filter(F.col("job_type") == job_type)
    best = m.groupBy(*PARTITION_KEY).agg(F.max("next_offset").alias("next_offset"))
    first_save = m.join(best, [*PARTITION_KEY, "next_offset"]).groupBy(*PARTITION_KEY, "next_offset").agg(
        F.min("saved_at").alias("saved_at")
    )
    return first_save


def resume_positions(messages: DataFrame, marks: DataFrame, job_type: str = JOB_TYPE) -> DataFrame:
    """Start offset per partition of the log for the next incremental run.

    Saved partitions resume at their largest saved position (a save that went
    backwards never lowers it); unsaved ones start at their least offset.
    """
    present = messages.groupBy(*PARTITION_KEY).agg(F.min("offset").alias("_least"))
    saved = saved_positions(marks, job_type)
    j = present.join(saved, PARTITION_KEY, "left")
    return j.select(
        *PARTITION_KEY,
        F.coalesce("next_offset", "_least").alias("start_offset"),
        F.col("next_offset").isNull().alias("from_earliest"),
        F.col("saved_at"),
    )


def unprocessed(messages: DataFrame, starts: DataFrame, distinct: bool = True) -> DataFrame:
    """Records at or after their partition's start offset; copies appear once."""
    s = starts.select(*PARTITION_KEY, "start_offset")  # one row per partition of the log
    out = messages.join(F.broadcast(s), PARTITION_KEY).filter(F.col("offset") >= F.col("start_offset")).drop("start_offset")
    if distinct:
        out = out.dropDuplicates(["topic", "partition", "offset"])
    return out.select("topic", "partition", "offset", "timestamp", "timestampType", "key", "value")


def unread_ranges(messages: DataFrame, marks: DataFrame) -> DataFrame:
    """Start and end offset of what each partition of the log holds unread; the end is not included."""
    ends = messages.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("_end"))
    return resume_positions(messages, marks).join(ends, PARTITION_KEY).select(
        *PARTITION_KEY, "start_offset", F.greatest("_end", "start_offset").alias("end_offset")
    )


def after_expiry(messages: DataFrame, starts: DataFrame, retention_s: int, as_of: int | None = None) -> DataFrame:
    """What a run can still read of each partition, and what it lost, when the log keeps records for ``retention_s`` seconds.

    ``starts`` has the partitions' start offsets.  Everything below the first record
    received within ``retention_s`` of ``as_of`` (an epoch second, by default and at
    least the partition's newest receipt time) is gone.  Reading begins at ``resumed_at``
    and ends before ``end_offset``.  Copies of a record count once.
    """
    clock = F.greatest(F.unix_micros(F.max("timestamp")), F.lit(as_of).cast("long") * 1_000_000)
    ends = messages.groupBy(*PARTITION_KEY).agg(clock.alias("_clock"), (F.max("offset") + 1).alias("_end"))
    held = messages.select(*PARTITION_KEY, "offset", "timestamp").join(F.broadcast(ends), PARTITION_KEY)  # one row per partition
    kept = F.unix_micros("timestamp") >= F.col("_clock") - retention_s * 1_000_000
    first_kept = held.groupBy(*PARTITION_KEY, "_end").agg(F.coalesce(F.min(F.when(kept, F.col("offset"))), F.col("_end")).alias("_kept"))
    spans = first_kept.join(starts.select(*PARTITION_KEY, "start_offset"), PARTITION_KEY).select(
        *PARTITION_KEY, "start_offset", F.greatest("start_offset", "_kept").alias("resumed_at"), F.greatest("start_offset", "_end").alias("end_offset")
    )
    unread = messages.select(*PARTITION_KEY, "offset", "timestamp").join(F.broadcast(spans), PARTITION_KEY).filter("offset >= start_offset")
    lost = F.col("offset") < F.col("resumed_at")
    counts = unread.dropDuplicates([*PARTITION_KEY, "offset"]).groupBy(*PARTITION_KEY).agg(
        F.count_if(lost).alias("lost_records"), F.count_if(~lost).alias("read_records"),
        F.min(F.when(lost, F.col("timestamp"))).alias("lost_from"), F.max(F.when(lost, F.col("timestamp"))).alias("lost_until"),
    )
    return spans.join(counts, PARTITION_KEY, "left").fillna(0, ["lost_records", "read_records"])


def part_of(spans: list, n: int, parts: int) -> list[dict]:
    """The ``n``-th (from 0) of equal parts of every collected span of offsets; short spans leave some parts empty."""

    def cut(r, k):  # a part begins at the first offset that is not below its share
        return r["start_offset"] - (r["start_offset"] - r["end_offset"]) * k // parts

    return [{"topic": r["topic"], "partition": r["partition"], "start_offset": cut(r, n), "end_offset": cut(r, n + 1)} for r in spans]


def in_ranges(ranges: list) -> Column:
    """Whether a record lies in one of the collected ranges, as a filter that the scan can use."""
    terms = [
        (F.col("topic") == r["topic"]) & (F.col("partition") == r["partition"])
        & (F.col("offset") >= r["start_offset"]) & (F.col("offset") < r["end_offset"])
        for r in ranges
    ] or [F.lit(False)]
    while len(terms) > 1:  # in pairs, so that the expression stays shallow
        terms = [a | b for a, b in zip(terms[::2], terms[1::2])] + terms[len(terms) // 2 * 2 :]
    return terms[0]


def high_water_marks(messages: DataFrame, marks: DataFrame, job_type: str = JOB_TYPE) -> DataFrame:
    """Next read position per partition: one past the newest record, never below a save."""
    read = messages.groupBy(*PARTITION_KEY).agg((F.max("offset") + 1).alias("_read"))
    saved = marks.filter(F.col("job_type") == job_type).groupBy(*PARTITION_KEY).agg(
        F.max("next_offset").alias("_saved")
    )
    j = read.join(saved, PARTITION_KEY, "full_outer")
    return j.select(*PARTITION_KEY, F.greatest("_read", "_saved").alias("next_offset"))


def as_marks(positions: DataFrame, saved_at, job_type: str = JOB_TYPE) -> DataFrame:
    """Position rows in the layout of the saved-positions table."""
    return positions.select(
        "topic", F.lit(job_type).alias("job_type"), F.col("partition").cast("int"),
        F.col("next_offset").cast("long"), F.lit(saved_at).cast("timestamp").alias("saved_at"),
    )


# Reference statements (DuckDB, over the raw tables as views) for the read positions.
RESUME_POSITIONS_SQL = r"""
WITH present AS (SELECT topic, "partition", min("offset") AS least_offset FROM position_messages GROUP BY 1, 2),
saved AS (SELECT topic, "partition", max(next_offset) AS next_offset FROM offset_marks WHERE job_type = 'batch_job' GROUP BY 1, 2),
first_save AS (
  SELECT m.topic, m."partition", s.next_offset, min(m.saved_at) AS saved_at
  FROM offset_marks m JOIN saved s ON m.topic = s.topic AND m."partition" = s."partition" AND m.next_offset = s.next_offset
  WHERE m.job_type = 'batch_job' GROUP BY 1, 2, 3)
SELECT p.topic, p."partition", coalesce(f.next_offset, p.least_offset) AS start_offset,
       f.next_offset IS NULL AS from_earliest, f.saved_at
FROM present p LEFT JOIN first_save f ON p.topic = f.topic AND p."partition" = f."partition"
"""

HIGH_WATER_MARKS_SQL = r"""
WITH r AS (SELECT topic, "partition", max("offset") + 1 AS n FROM position_messages GROUP BY 1, 2),
s AS (SELECT topic, "partition", max(next_offset) AS n FROM offset_marks WHERE job_type = 'batch_job' GROUP BY 1, 2)
SELECT coalesce(r.topic, s.topic) AS topic, coalesce(r."partition", s."partition") AS "partition",
       greatest(coalesce(r.n, s.n), coalesce(s.n, r.n)) AS next_offset
FROM r FULL OUTER JOIN s ON r.topic = s.topic AND r."partition" = s."partition"
"""


def starting_offsets_json(starts: DataFrame) -> str:
    """Start positions as the Kafka source's ``startingOffsets`` JSON.

    One small row per topic partition reaches the driver; the log itself is
    then read only from those offsets.
    """
    import json

    out: dict[str, dict[str, int]] = {}
    for r in starts.select(*PARTITION_KEY, "start_offset").collect():
        out.setdefault(r["topic"], {})[str(r["partition"])] = int(r["start_offset"])
    return json.dumps(out, sort_keys=True)

UNPROCESSED_MESSAGES_SQL = r"""
SELECT DISTINCT m.topic, m."partition", m."offset", m."timestamp", m."timestampType", m."key", m.value
FROM position_messages m JOIN ({starts}) s ON s.topic = m.topic AND s."partition" = m."partition"
WHERE m."offset" >= s.start_offset
"""

AFTER_EXPIRY_SQL = r"""
WITH ends AS (SELECT topic, "partition", max("timestamp") AS clock, max("offset") + 1 AS past FROM position_messages GROUP BY 1, 2),
kept AS (
  SELECT e.topic, e."partition", coalesce(min(m."offset") FILTER (m."timestamp" >= e.clock - INTERVAL 2 HOUR), any_value(e.past)) AS first_kept
  FROM ends e JOIN position_messages m ON m.topic = e.topic AND m."partition" = e."partition" GROUP BY 1, 2),
spans AS (
  SELECT s.topic, s."partition", s.start_offset, greatest(s.start_offset, k.first_kept) AS resumed_at
  FROM ({starts}) s JOIN kept k ON k.topic = s.topic AND k."partition" = s."partition"),
unread AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM position_messages)
SELECT s.topic, s."partition", s.start_offset, s.resumed_at,
       count(*) FILTER (u."offset" < s.resumed_at) AS lost_records, count(*) FILTER (u."offset" >= s.resumed_at) AS read_records,
       min(u."timestamp") FILTER (u."offset" < s.resumed_at) AS lost_from, max(u."timestamp") FILTER (u."offset" < s.resumed_at) AS lost_until
FROM spans s LEFT JOIN unread u ON u.topic = s.topic AND u."partition" = s."partition" AND u."offset" >= s.start_offset
GROUP BY ALL
"""
