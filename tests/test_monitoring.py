"""Feed and service quality: worked examples and sums that must agree with the facts."""

from __future__ import annotations

import collections
import math

from pyspark.sql import functions as F

from headway.operators import monitoring
from headway.plans import queries as q
from headway.sources.tables import Tables
from tests.conftest import rows


def test_late_records(spark):
    data = [("t", 0, n, t) for n, t in enumerate([10, 30, 20, 30, 5])]
    valid = spark.createDataFrame(data, "topic string, partition int, offset bigint, timestamp bigint")
    for chunk in (2, 100):
        assert rows(monitoring.late_record_profile(valid, chunk)) == [
            {"topic": "t", "partition": 0, "pings": 5, "late_pings": 2, "p50_lateness": 0, "p99_lateness": 25, "max_lateness": 25}]


def test_on_time_share(spark):
    facts = spark.createDataFrame([(float(d),) for d in (-61, -60, 0, 300, 301)], "delay_seconds double").select(
        F.lit("a").alias("agency"), F.lit("d").alias("day"), F.lit(None).cast("string").alias("route_id"), "delay_seconds")
    r = monitoring.route_on_time_share(facts).first()
    assert (r["arrivals"], r["early"], r["on_time"], r["late"], r["on_time_share"]) == (5, 1, 3, 1, 0.6)


def test_headways(spark):
    arrivals = spark.createDataFrame([(f"t{n}", t) for n, t in enumerate([0, 600, 660, 1800])] + [("t0", 50)], "trip_id string, timestamp bigint")
    arrivals = arrivals.select(*[F.lit("x").alias(c) for c in ("agency", "day", "route_id", "stop_id")], "trip_id", "timestamp")
    r = monitoring.stop_headway_regularity(arrivals).first()
    assert (r["trips"], r["mean_gap"], r["std_gap"], r["min_gap"], r["max_gap"], r["gap_cv"]) == (4, 600, 540, 60, 1140, 0.9)
    one = monitoring.stop_headway_regularity(arrivals.filter("trip_id = 't0'")).first()
    assert (one["trips"], one["mean_gap"], one["std_gap"], one["gap_cv"]) == (1, None, None, None)


def test_audit_adds_up(spark, sf001):
    found = collections.Counter()
    for r in rows(q.timetable_match_audit(spark, sf001)):
        found[r["outcome"]] += r["arrivals"]
    assert found.total() == q.first_arrivals(spark, sf001).count()
    assert found["delay"] == q.stop_delay_facts(spark, sf001).count()
    assert found["unscheduled"] == q.unscheduled_arrivals(spark, sf001).count()


def test_freshness(spark, sf001):
    log = {(r["topic"], r["partition"], r["offset"]): r["us"] for r in rows(
        Tables(spark, sf001).position_messages().select("topic", "partition", "offset", F.unix_micros("timestamp").alias("us")))}
    groups = collections.defaultdict(list)
    for p in rows(q.parse_position_messages(spark, sf001)):
        us = log[p["topic"], p["partition"], p["offset"]]
        groups[p["agency"], us // 3_600_000_000].append(None if p["timestamp"] is None else us / 1e6 - p["timestamp"])
    got = {(r["agency"], r["h"]): r for r in rows(q.feed_freshness(spark, sf001).withColumn("h", F.unix_seconds("hour") / 3600))}
    assert got.keys() == groups.keys()
    for key, lags in groups.items():
        known, r = sorted(x for x in lags if x is not None), got[key]
        assert (r["records"], r["without_time"]) == (len(lags), len(lags) - len(known))
        if known:
            assert r["median_lag"] == known[math.ceil(0.5 * len(known)) - 1] and r["p95_lag"] == known[math.ceil(0.95 * len(known)) - 1]
            assert r["max_lag"] == known[-1]
