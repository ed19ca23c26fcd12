"""Movement gate and vehicle state: golden cases and a brute-force check."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from headway.operators import tracking
from headway.plans import queries as q
from tests.conftest import rows

VALID = ("agency string, topic string, partition int, offset long, vehicle_id string, timestamp long, "
         "lat double, lon double, speed double, bearing double, trip_id string, route_id string")


def _valid(spark, pts):
    data = [("A", "t", 0, i, "V1", t, la, -112.0, None, None, "T1", "R1") for i, (t, la) in enumerate(pts)]
    return spark.createDataFrame(data, VALID)


def test_gate_golden(spark):
    pts = [(0, 33.4), (10, 33.40003), (20, 33.40006), (30, 33.42006), (40, 33.40056), (40, 33.40056), (300, 33.40056)]
    g = rows(tracking.movement_gate(_valid(spark, pts)), "offset")
    assert [r["reason"] for r in g] == ["start", "jitter", "move", "jump", "move", "stale", "start"]
    assert g[1]["distance_m"] == pytest.approx(3.34, abs=0.01)
    assert g[2]["distance_m"] == pytest.approx(6.67, abs=0.01)
    assert g[3]["distance_m"] == pytest.approx(2223.90, abs=0.01)
    assert g[4]["distance_m"] == pytest.approx(55.60, abs=0.01)
    assert [r["track_start"] for r in g] == [0, 0, 0, 0, 0, 0, 300]
    s = rows(tracking.fleet_state(tracking.movement_gate(_valid(spark, pts))))[0]
    assert s["track_start"] == 300 and s["expires_at"] == 600 and len(s["trail"]) == 1


def _haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((math.radians(d) - math.radians(b)) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(min(h, 1.0)))


def brute_force_gate(pings):
    """The gate rules applied to each vehicle's pings one by one, in order."""
    out = {}
    by_vehicle = {}
    for p in pings:
        by_vehicle.setdefault((p["agency"], p["vehicle_id"]), []).append(p)
    for ps in by_vehicle.values():
        ps.sort(key=lambda p: (p["timestamp"], p["lat"], p["lon"], p["topic"], p["partition"], p["offset"]))
        last, start = None, None
        for p in ps:
            t = p["timestamp"]
            if last is not None and t <= last["timestamp"]:
                out[(p["topic"], p["partition"], p["offset"])] = ("stale", start)
                continue
            if last is None or t - start >= 300 or t - last["timestamp"] > 60000:
                start, last = t, p
                out[(p["topic"], p["partition"], p["offset"])] = ("start", start)
                continue
            d = _haversine(last["lat"], last["lon"], p["lat"], p["lon"])
            r = "jitter" if d < 5 else "jump" if d > 1000 else "move"
            if r == "move":
                last = p
            out[(p["topic"], p["partition"], p["offset"])] = (r, start)
    return out


def test_gate_equals_brute_force(spark, sf01):
    valid = q.valid_pings(spark, sf01)
    want = brute_force_gate(rows(valid))
    got = {(r["topic"], r["partition"], r["offset"]): (r["reason"], r["track_start"]) for r in rows(q.movement_gate(spark, sf01))}
    assert got == want
    starts = {(r["agency"], r["vehicle_id"], r["track_start"]) for r in rows(tracking.track_starts(valid))}
    assert starts == {(a, v, s) for (a, v, s) in
                               {(p["agency"], p["vehicle_id"], t[1]) for p in rows(valid)
                                for t in [want[(p["topic"], p["partition"], p["offset"])]]}}


def test_state_queries(spark, sf01):
    trails = rows(q.vehicle_trails(spark, sf01))
    assert all(1 <= r["n_points"] <= 5 for r in trails)
    assert all([p["timestamp"] for p in r["trail"]] == sorted((p["timestamp"] for p in r["trail"]), reverse=True) for r in trails)
    summary = rows(q.track_summary(spark, sf01))
    gate = q.movement_gate(spark, sf01)
    assert sum(r["accepted"] + r["jitter"] + r["jump"] + r["stale"] for r in summary) == gate.count()
    bearing = rows(q.latest_bearing(spark, sf01))
    assert len(bearing) == len(trails) and all(r["bearing"] is not None for r in bearing)


def test_timeline_matches_active_vehicles(spark, sf001):
    tl = q.fleet_count_timeline(spark, sf001)
    sample = rows(tl.filter("vehicles > 0").orderBy("at").limit(3)) + rows(tl.filter("vehicles = 0").orderBy("at").limit(2))
    for r in sample:
        act = q.active_vehicles(spark, sf001, as_of=r["at"]).filter(F.col("agency") == r["agency"])
        assert act.count() == r["vehicles"]


def test_live_view(spark, sf01):
    view = rows(q.live_fleet_view(spark, sf01))
    counts = {r["agency"]: r["vehicles"] for r in rows(q.fleet_count(spark, sf01))}
    assert sum(counts.values()) == len(view)
    for r in view:
        assert 0 <= r["bearing"] < 360 and r["last_timestamp"].endswith(("AM", "PM"))
        assert r["trail"][0] == {"lat": r["lat"], "lon": r["lon"]}
