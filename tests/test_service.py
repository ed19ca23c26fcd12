"""Run times, arrival boards and path deviation against plain restatements over the same facts and pings."""

from __future__ import annotations

import collections
import math
import statistics

import pytest
from pyspark.sql import functions as F

from headway.operators import service
from headway.plans import queries as q
from tests.conftest import rows


def trips_of(facts):
    trips = collections.defaultdict(list)
    for f in sorted(facts, key=lambda f: (f["timestamp"], f["stop_sequence"], f["stop_id"])):
        trips[f["agency"], f["trip_id"]].append(f)
    return trips


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_segments(spark, tables, request):
    root = request.getfixturevalue(tables)
    groups = collections.defaultdict(list)
    for trip in trips_of(rows(q.stop_delay_facts(spark, root))).values():
        for a, b in zip(trip, trip[1:], strict=False):
            run = b["timestamp"] - a["timestamp"]
            if b["stop_sequence"] > a["stop_sequence"] and run <= 43200:
                groups[a["agency"], a["route_id"], a["stop_id"], b["stop_id"], a["timestamp_ts"].hour].append(
                    (run, b["delay_seconds"] - a["delay_seconds"]))
    got = {tuple(r[c] for c in ("agency", "route_id", "from_stop_id", "to_stop_id", "hour")): r for r in rows(q.segment_run_times(spark, root))}
    assert got.keys() == groups.keys()
    for key, seen in groups.items():
        r = got[key]
        assert (r["runs"], r["median_run_seconds"]) == (len(seen), statistics.median(x for x, _ in seen))
        assert r["median_scheduled_seconds"] == statistics.median(x - e for x, e in seen)
        assert r["mean_extra_seconds"] == pytest.approx(statistics.fmean(e for _, e in seen))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_arrival_boards(spark, tables, request):
    root = request.getfixturevalue(tables)
    board = rows(q.expected_arrivals(spark, root))
    trips, calls = trips_of(rows(q.stop_delay_facts(spark, root))), collections.defaultdict(list)
    for c in rows(q.typed_stop_times(spark, root)):
        if c["service_seconds"] is not None:
            calls[c["agency"], c["trip_id"]].append(c)
    noons = collections.defaultdict(set)
    for r in board:
        noons[r["agency"]].add(r["as_of"])
    want = set()
    for (agency, trip_id), facts in trips.items():
        for as_of in noons[agency]:
            known = [f for f in facts if f["timestamp"] <= as_of]
            if not known:
                continue
            f = known[-1]
            h, m, s = map(int, f["arrival_time"].split(":"))
            for c in calls[agency, trip_id]:
                at = f["timestamp"] + (c["service_seconds"] - h * 3600 - m * 60 - s) % 86400
                if c["stop_sequence"] > f["stop_sequence"] and at >= as_of:
                    want.add((agency, as_of, trip_id, c["stop_id"], c["stop_sequence"], f["route_id"], at, f["delay_seconds"]))
    got = [tuple(r.values()) for r in board]
    assert len(got) == len(want) and set(got) == want
    if board:  # a given instant makes the same board as the default one
        some = board[0]
        again = {tuple(r.values()) for r in rows(q.expected_arrivals(spark, root, as_of=[some["as_of"]])) if r["agency"] == some["agency"]}
        assert again == {w for w in want if w[:2] == (some["agency"], some["as_of"])}


def metres(lat, lon, path):
    """Least distance to a path, point by point."""
    at = [(math.radians(p["lon"] - lon) * math.cos(math.radians(lat)) * 6371000, math.radians(p["lat"] - lat) * 6371000) for p in path]
    best = min(math.hypot(*p) for p in at)
    for (x, y), (u, v) in zip(at, at[1:], strict=False):
        length = (u - x) ** 2 + (v - y) ** 2
        t = min(1, max(0, -(x * (u - x) + y * (v - y)) / length)) if length else 0
        best = min(best, math.hypot(x + t * (u - x), y + t * (v - y)))
    return best


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_deviation(spark, tables, request):
    root = request.getfixturevalue(tables)
    paths = collections.defaultdict(list)
    for t in rows(q.trip_catalogue(spark, root)):
        if t["path"]:
            paths[t["agency"], t["trip_id"]].append(t["path"])
    dates = {(p["topic"], p["partition"], p["offset"]): p["local_date"] for p in rows(q.ping_local_times(spark, root))}
    groups = collections.defaultdict(list)
    for p in rows(q.valid_pings(spark, root)):
        for path in paths[p["agency"], p["trip_id"]]:
            groups[p["agency"], dates[p["topic"], p["partition"], p["offset"]], p["trip_id"]].append(metres(p["lat"], p["lon"], path))
    got = {(r["agency"], r["date"], r["trip_id"]): r for r in rows(q.route_deviation(spark, root))}
    assert got.keys() == groups.keys() and got
    for key, away in groups.items():
        away.sort()
        want = (len(away), statistics.median(away), away[math.ceil(len(away) * 9 / 10) - 1], away[-1])
        assert tuple(got[key][c] for c in ("pings", "median_m", "p90_m", "max_m")) == pytest.approx(want, abs=1e-3)


def test_legs_nearby_hold_the_nearest(spark):
    """Points on, near and far from a winding path of many boxes."""
    path = [(40 + math.sin(n / 9) / 50, -70 + n / 5000 + math.cos(n / 5) / 90) for n in range(200)]
    legs = [(a, b, c - a, d - b) for (a, b), (c, d) in zip(path, path[1:], strict=False)]
    points = [path[70], (40.001, -69.99), (39.9, -70.2), (0.0, 0.0), (40.015, -69.97)]
    made = spark.createDataFrame([(*p, legs) for p in points], "lat double, lon double, legs array<struct<lat:double,lon:double,dlat:double,dlon:double>>")
    near = made.withColumn("near", service.legs_nearby(F.col("lat"), F.col("lon"), service.boxed(F.col("legs"))))
    measured = near.select(F.size("near"), *[service.metres_to_path(F.col("lat"), F.col("lon"), F.col(c)) for c in ("near", "legs")]).collect()
    assert all(a == b for _, a, b in measured)
    assert min(n for n, _, _ in measured) < len(legs) / 4
