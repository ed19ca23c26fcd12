"""Alerts on late routes against a plain walk down each route's arrivals."""

from __future__ import annotations

import datetime as dt
import random

from headway.operators import alerts
from headway.plans import queries as q
from headway.streaming import alerts as stream_alerts
from headway.streaming.sources import log_files_stream
from tests.conftest import rows
from tests.test_streaming import _log_in_receipt_order


def _walk(facts):
    """All alerts, from facts as dicts."""
    found, open_ones, last = [], {}, {}
    for f in sorted(facts, key=lambda f: (f["timestamp"], f["delay_seconds"] < 600)):
        route = f["agency"], f["route_id"]
        if f["delay_seconds"] < 600:
            open_ones.pop(route, None)
            continue
        if route not in open_ones or f["timestamp"] - last[route] > 3600:
            open_ones[route] = []
            found.append((route, open_ones[route]))
        open_ones[route].append(f)
        last[route] = f["timestamp"]
    return {
        (*route, fs[0]["timestamp"], fs[-1]["timestamp"], len(fs), len({f["trip_id"] for f in fs}), max(f["delay_seconds"] for f in fs))
        for route, fs in found
    }


def test_alerts_over_midnight(spark):
    """Made-up arrivals, several a second, on routes that run through the night."""
    rng, facts = random.Random(3), []
    for route in [None, *"abcdefgh"]:
        at, calm = 1_772_000_000, rng.choice([0.0, 0.02, 0.3])
        for _ in range(300):
            at += rng.choice([0, 60, 900, 3600] * 30 + [3601])
            day = dt.date(1970, 1, 1) + dt.timedelta(days=at // 86_400)
            facts.append(("A", day, route, f"t{rng.randint(0, 9)}", at, 0.0 if rng.random() < calm else float(rng.randint(600, 900))))
    df = spark.createDataFrame(facts, "agency string, day date, route_id string, trip_id string, timestamp long, delay_seconds double")
    got = [tuple(r) for r in alerts.joined_alerts(alerts.alert_pieces(df)).collect()]
    want = _walk(rows(df))
    assert len(got) == len(want) and set(got) == want
    assert any(end // 86_400 - start // 86_400 > 1 for _, _, start, end, *_ in got)


def test_stream_of_alerts_equals_one_pass(spark, sf001, workdir):
    _log_in_receipt_order(spark, sf001, workdir + "/log", 4)
    for _ in range(2):  # a restart finds nothing new
        stream_alerts.run_alerts(spark, log_files_stream(spark, workdir + "/log", 2), sf001, workdir + "/s")
    got = [tuple(r) for r in stream_alerts.read_alerts(spark, workdir + "/s").collect()]
    want = _walk(rows(q.stop_delay_facts(spark, sf001)))
    assert want and len(got) == len(want) and set(got) == want
