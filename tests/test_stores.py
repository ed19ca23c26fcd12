"""Stores: spread writes, empty results, late records and incremental runs."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from headway.operators import tracking
from headway.plans import jobs
from headway.plans import queries as q
from headway.sources import messages, store
from headway.sources.tables import Tables
from headway.streaming import fleet
from headway.streaming.sources import log_files_stream
from tests.conftest import rows

LOG = "topic string, partition int, offset bigint, timestamp timestamp, timestampType int, key binary, value binary"


def _log(spark, values):
    """A made-up log with one record per value."""
    data = [("t", 0, n, v if isinstance(v, bytes) else v.encode()) for n, v in enumerate(values)]
    df = spark.createDataFrame(data, "topic string, partition int, offset bigint, value binary")
    return df.select("topic", "partition", "offset", F.timestamp_seconds(F.lit(0)).alias("timestamp"), F.lit(0).alias("timestampType"),
                     F.lit(None).cast("binary").alias("key"), "value")


def _entity(at, lat=33.0, trip=None):
    return json.dumps({"id": "e", "vehicle": {"trip": {"tripId": trip}, "position": {"latitude": lat, "longitude": -112.0},
                                              "timestamp": str(at), "vehicle": {"id": "v"}}})


def test_text_that_is_not_json_is_rejected(spark):
    good = _entity(1)
    bad = [good + " xyz", good + good, good.replace('"', "'"), good.replace("33.0", "NaN"), good + "}", "", "{", b"\xff"]
    found = {r["offset"]: r["reason"] for r in rows(messages.decode_records(_log(spark, [good, good + " \n", *bad])))}
    assert found == {0: None, 1: None, **{n + 2: "bad_json" for n in range(len(bad))}}


def test_large_partition_is_written_by_several_tasks(spark, workdir):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    df = spark.range(200_000).select(F.lit("one").alias("topic"), F.sha2(F.col("id").cast("string"), 256).alias("text")).repartition(8)
    store.overwrite_partitions(df, workdir + "/t", ["topic"])
    spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    written = spark.read.parquet(workdir + "/t")
    assert written.select(F.input_file_name()).distinct().count() > 1 and written.count() == 200_000


def test_hourly_run_reads_only_what_was_there_and_ends_empty(spark, sf001, workdir):
    tables = Tables(spark, sf001)
    first = jobs.hourly_stop_delays(spark, sf001, workdir)
    assert first.count() > 0
    marks = {(r["topic"], r["partition"]): r["next_offset"] for r in rows(spark.read.parquet(workdir + "/offset_marks"))}
    ends = {(r["topic"], r["partition"]): r["e"] for r in rows(
        tables.position_messages().groupBy("topic", "partition").agg((F.max("offset") + 1).alias("e")))}
    assert marks == ends
    assert jobs.hourly_stop_delays(spark, sf001, workdir).count() == 0
    empty = tables.position_messages().limit(0)
    assert jobs.hourly_stop_delays(spark, sf001, workdir + "/new", empty).count() == 0


def test_ping_later_than_the_buffer_counts(spark, sf001, workdir):
    """A ping 13 hours late is the only one that names a trip."""
    agencies = Tables(spark, sf001).agencies()
    topic = agencies.first()["topic"]
    day = 1_772_500_000
    parts = [[_entity(day + 60 * n, 33 + n / 1000) for n in range(3)], [_entity(day - 46_800, trip="T")], [_entity(day + 240, 33.004)]]
    offset = 0
    for part in parts:
        df = _log(spark, part).withColumn("topic", F.lit(topic)).withColumn("offset", F.col("offset") + offset)
        df.coalesce(1).write.mode("append").parquet(workdir + "/log")
        offset += len(part)

    def log():
        return spark.read.parquet(workdir + "/log")

    fleet.run_tracking(spark, log_files_stream(spark, workdir + "/log", 1), log, agencies, workdir + "/s")
    got = fleet.current_states(fleet.read_changelog(spark, workdir + "/s"))
    valid = messages.parse_position_messages(log(), agencies)
    want = tracking.fleet_state(tracking.movement_gate(valid))
    assert rows(got.select(*want.columns)) == rows(want)
    assert got.first()["trip_id"] == "T"


def test_backlog_of_one_vehicle_is_shared_out(spark, sf001, workdir, monkeypatch):
    """Twenty hours of one vehicle come at once, then more out of order, and the log isn't needed again."""
    monkeypatch.setattr(fleet, "MOST_CHANGES", 1)
    tasks, gate = [], tracking.movement_gate

    def counted(*args):
        tasks.append(gate(*args).select(F.spark_partition_id()).distinct().count())
        return gate(*args)

    agencies = Tables(spark, sf001).agencies()
    topic = agencies.first()["topic"]
    day, hour = 1_772_500_000, 3600
    # Only one early ping names a trip.
    spans = [range(0, 20 * hour, 50), range(21 * hour, 22 * hour, 70), range(12 * hour + 7, 20 * hour, 900), range(22 * hour, 23 * hour, 45)]
    offset = 0
    for span in spans:
        values = [_entity(day + at, 33 + at % 1300 / 100_000, "T" if at == 300 else None) for at in span]
        df = _log(spark, values).withColumn("topic", F.lit(topic)).withColumn("offset", F.col("offset") + offset)
        df.coalesce(1).write.mode("append").parquet(workdir + "/log")
        offset += len(values)
    monkeypatch.setattr(tracking, "movement_gate", counted)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few pings go to one task
    fleet.run_tracking(spark, log_files_stream(spark, workdir + "/log", 1), lambda: None, agencies, workdir + "/s")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) == len(spans) and tasks[0] > 1
    want = tracking.fleet_state(gate(messages.parse_position_messages(spark.read.parquet(workdir + "/log"), agencies)))
    got = rows(fleet.vehicle_states(spark, workdir + "/s"))
    assert got == rows(want) and got[0]["trip_id"] == "T"


def test_view_from_states_equals_view_from_log(spark, sf001, workdir):
    fleet.live_fleet_tracking(spark, sf001, workdir)
    newest = q.live_fleet_state(spark, sf001).agg(F.max("last_timestamp")).first()[0]
    got = fleet.live_view_from_states(spark, sf001, workdir, newest)
    assert rows(got, "agency", "vehicle_id") == rows(q.live_fleet_view(spark, sf001, newest), "agency", "vehicle_id")


def test_white_space_and_shapes_without_points(spark):
    from headway.functions.clock import service_seconds
    from headway.operators.catalogue import shape_paths
    from headway.sources.timetable import shape_points

    assert spark.range(1).select(service_seconds(F.lit("\t8:00:00\n"))).first()[0] == 28_800
    shapes = spark.createDataFrame([("a", "s", "x", "1", "1"), ("a", "r", "1", "2", "1")],
                                   "agency string, shape_id string, shape_pt_lat string, shape_pt_lon string, shape_pt_sequence string")
    assert {r["shape_id"]: r["n_points"] for r in rows(shape_paths(shape_points(shapes)))} == {"s": 0, "r": 1}
