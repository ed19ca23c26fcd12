"""Streaming jobs give the batch results whatever the micro-batch cut, and survive replays."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from headway.operators import delays
from headway.plans import queries as q
from headway.sources.tables import Tables
from headway.sources.versions import pointer
from headway.streaming import delays as stream_delays
from headway.streaming import fleet
from headway.streaming.sources import log_files_stream
from tests.conftest import rows


def _log_in_receipt_order(spark, root, path, pieces=6):
    """The log written as files in the order the records were received."""
    msgs = Tables(spark, root).position_messages()
    lo, hi = msgs.agg(F.min("timestamp"), F.max("timestamp")).first()
    step = (hi - lo) / pieces
    for i in range(pieces):
        a = lo + step * i
        cond = F.col("timestamp") >= a
        if i < pieces - 1:
            cond = cond & (F.col("timestamp") < lo + step * (i + 1))
        msgs.filter(cond).coalesce(1).write.mode("append").parquet(path)
        time.sleep(0.02)


def test_stream_delays_equal_batch(spark, sf001, workdir):
    _log_in_receipt_order(spark, sf001, workdir + "/log")
    store = workdir + "/sd"
    stream_delays.run_stop_delays(spark, log_files_stream(spark, workdir + "/log", 2), sf001, store)
    # A restart from the checkpoint finds nothing new and changes nothing.
    stream_delays.run_stop_delays(spark, log_files_stream(spark, workdir + "/log", 2), sf001, store)
    got = delays.dedupe_facts(spark.read.parquet(store + "/stop_delays"))
    key = ("agency", "day", "trip_id", "stop_id", "stop_sequence")
    assert rows(got, *key) == rows(q.stop_delay_facts(spark, sf001), *key)
    assert spark.read.parquet(store + "/stop_delays").select("run_id").distinct().count() > 1


def test_stream_fleet_equals_batch(spark, sf001, workdir):
    _log_in_receipt_order(spark, sf001, workdir + "/log")
    store = workdir + "/fl"
    agencies = Tables(spark, sf001).agencies()
    fleet.run_tracking(spark, log_files_stream(spark, workdir + "/log", 2), Tables(spark, sf001).position_messages, agencies, store)
    fleet.run_tracking(spark, log_files_stream(spark, workdir + "/log", 2), Tables(spark, sf001).position_messages, agencies, store)
    got = fleet.current_states(spark.read.parquet(store + "/changelog"))
    want = q.live_fleet_state(spark, sf001)
    key = ("agency", "vehicle_id")
    assert rows(got.select(*want.columns), *key) == rows(want, *key)


def test_state_table_stays_small_and_whole(spark, sf001, workdir, monkeypatch):
    monkeypatch.setattr(fleet, "MOST_CHANGES", 3)
    _log_in_receipt_order(spark, sf001, workdir + "/log", pieces=9)
    store, tables = workdir + "/fl", Tables(spark, sf001)
    fleet.run_tracking(spark, log_files_stream(spark, workdir + "/log", 1), tables.position_messages, tables.agencies(), store)
    want, key = rows(q.live_fleet_state(spark, sf001), "agency", "vehicle_id"), ("agency", "vehicle_id")
    assert rows(fleet.vehicle_states(spark, store), *key) == want
    head = pointer(spark, store + "/states")
    assert head["last"] == 8 and head["snapshot"] == 7 and head["changes"] == [8]
    assert not any("changelog/batch_id=" + str(n) in f for f in fleet.vehicle_states(spark, store).inputFiles() for n in range(8))

    states = fleet.vehicle_states(spark, store).withColumn("late_pings", F.lit(0).cast("long"))
    moved = states.withColumn("lat", F.lit(0.0))
    fleet.publish_states(moved, 8, tables.position_messages, tables.agencies(), store)  # replayed: already published
    assert rows(fleet.vehicle_states(spark, store), *key) == want
    moved.limit(1).write.parquet(store + "/changelog/batch_id=9")  # stopped before the pointer was replaced
    assert rows(fleet.vehicle_states(spark, store), *key) == want
    fleet.publish_states(moved, 9, tables.position_messages, tables.agencies(), store)
    assert {r["lat"] for r in rows(fleet.vehicle_states(spark, store))} == {0.0}
