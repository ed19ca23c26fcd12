"""First arrivals, delay facts, daily rollups and their laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from headway.operators import delays, rollups
from headway.plans import jobs
from headway.plans import queries as q
from tests.conftest import rows

PING = ("agency string, timezone string, topic string, partition int, offset long, trip_id string, route_id string, "
        "direction_id string, stop_id string, current_status string, current_stop_sequence int, vehicle_id string, timestamp long")


def test_first_arrival_ties(spark):
    base = ("A", "America/Phoenix", "t", 0)
    data = [
        (*base, 1, "T1", "R1", "0", "S1", "1", 1, "V2", 1704207750),
        (*base, 2, "T1", "R1", "0", "S1", "STOPPED_AT", 1, None, 1704207750),
        (*base, 3, "T1", "R1", "0", "S1", "STOPPED_AT", 1, "V1", 1704207750),
        (*base, 4, "T1", "R1", "0", "S1", "1", 1, "V0", 1704207760),
        (*base, 5, "T1", "R1", "0", "S1", "2", 1, "A0", 1704207700),
        (*base, 6, "T1", "R1", "0", "S1", " 1", 1, "A0", 1704207700),
        (*base, 7, "", "R1", "0", "S1", "1", 1, "V7", 1704207800),
        (*base, 8, "T1", "R1", "0", "S1", "1", 1, "V9", 1704300000),
    ]
    a = {(r["trip_id"], r["day"]): r for r in rows(delays.first_arrivals(spark.createDataFrame(data, PING)))}
    assert a[("T1", dt.date(2024, 1, 2))]["vehicle_id"] == "V1"
    assert a[("T1", dt.date(2024, 1, 2))]["timestamp_ts"] == dt.datetime(2024, 1, 2, 8, 2, 30)
    assert a[("", dt.date(2024, 1, 2))]["vehicle_id"] == "V7"
    assert a[("T1", dt.date(2024, 1, 3))]["vehicle_id"] == "V9" and len(a) == 3


FACT = "agency string, day date, trip_id string, stop_id string, stop_sequence int, route_id string, delay_seconds double"


def _golden_facts(spark):
    d = dt.date(2024, 1, 2)
    data = [("A", d, "T1", "S1", 1, "R1", 60.0), ("A", d, "T1", "S2", 2, "R1", 30.0), ("A", d, "T1", "S1", 3, "R1", 180.0),
            ("A", d, "T2", "S1", 1, "R1", 0.0), ("A", d, "T3", "S1", 1, "R2", -40.0)]
    return spark.createDataFrame(data, FACT)


def test_rollup_golden(spark):
    f = _golden_facts(spark)
    stats = {(r["route_id"], r["stop_id"]): r for r in rows(rollups.route_stop_daily_stats(f))}
    assert stats[("R1", "S1")]["total_trips"] == 2 and stats[("R1", "S1")]["mean_delay"] == 80
    assert stats[("R1", "S1")]["std_delay"] == pytest.approx(91.651514, abs=1e-6)
    assert stats[("R1", "S2")]["std_delay"] is None
    s = rollups.route_stop_daily_stats(f)
    stop = {r["stop_id"]: r for r in rows(rollups.stop_daily_delay(s))}
    assert (stop["S1"]["total_trips"], stop["S1"]["mean_delay"]) == (3, 40.0)
    route = {r["route_id"]: r for r in rows(rollups.route_daily_delay(s))}
    assert route["R1"]["total_trips"] == 3 and route["R1"]["mean_delay"] == pytest.approx(63.333333, abs=1e-6)
    assert route["R2"]["mean_delay"] == -40.0
    ag = rows(rollups.agency_daily_delay(f))[0]
    assert ag["total_trips"] == 3 and ag["mean_delay"] == 46.0
    assert ag["std_delay"] == pytest.approx(83.546394, abs=1e-6)
    ap = rows(rollups.approx_agency_daily_trips(f))[0]
    assert ap["trips_estimate"] == 3.0


def test_facts_cover_scheduled(spark, sf01):
    sched = q.scheduled_arrivals(spark, sf01)
    facts = q.stop_delay_facts(spark, sf01)
    uns = q.unscheduled_arrivals(spark, sf01)
    assert facts.count() + uns.count() == sched.count()
    assert facts.filter("delay_seconds is null or abs(delay_seconds) > 43200").count() == 0
    key = ["agency", "day", "trip_id", "stop_id", "stop_sequence"]
    assert facts.select(*key).distinct().count() == facts.count()


def test_batch_split_law(spark, sf01):
    """Facts settled across hourly batches equal the facts of one run over everything."""
    settled = jobs.deduped_delay_facts(spark, sf01)
    whole = q.stop_delay_facts(spark, sf01)
    key = ("agency", "day", "trip_id", "stop_id", "stop_sequence")
    assert rows(settled, *key) == rows(whole, *key)
    first, last = dt.date(2026, 3, 5), dt.date(2026, 3, 7)
    part = jobs.deduped_delay_facts(spark, sf01, first, last)
    assert rows(part, *key) == rows(whole.filter(F.col("day").between(first, last)), *key)


def test_repeated_records_change_nothing(spark, sf001):
    from headway.plans.inputs import Inputs
    from headway.sources import messages

    inp = Inputs(spark, sf001)
    doubled = inp.messages.unionByName(inp.messages)
    p = messages.parse_position_messages(doubled, inp.agencies, distinct=False)
    f2 = delays.stop_delay_facts(p, inp.stop_times)
    key = ("agency", "day", "trip_id", "stop_id", "stop_sequence")
    assert rows(f2, *key) == rows(inp.facts, *key)
