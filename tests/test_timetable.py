"""Typing of timetable and dimension text, and the trip catalogue."""

from __future__ import annotations

from headway.operators import catalogue
from headway.plans import queries as q
from headway.sources import timetable
from tests.conftest import rows

ST = "agency string, trip_id string, arrival_time string, departure_time string, stop_id string, stop_sequence string, pickup_type string, drop_off_type string, shape_dist_traveled string, timepoint string"


def _st(spark, data):
    return spark.createDataFrame([(a, t, arr, None, s, seq, None, None, None, None) for a, t, arr, s, seq in data], ST)


def test_typed_stop_times_and_rejects(spark):
    st = _st(spark, [
        ("A", "T1", "25:10:00", "001", "1"),
        ("A", "T1", "7:05:00", "002", " 2"),
        ("A", "T1", "", "003", "3"),
        ("A", "T1", None, "004", "4"),
        ("A", "T1", "8:5:00", "005", "5"),
        ("A", "T1", "08:00:00", "006", "x6"),
        ("A", "T1", "10:00:00", "007", "7"),
        ("A", "T1", "09:00:00", "007", "7"),
        ("A", "T1", None, "007", "7"),
        ("A", "T1", "09:00:00", "007", "7"),
    ])
    typed = {r["stop_id"]: r for r in rows(timetable.typed_stop_times(st))}
    assert typed["001"]["service_seconds"] == 4200 and typed["001"]["arrival_time"] == "01:10:00"
    assert typed["002"]["stop_sequence"] == 2 and typed["002"]["service_seconds"] == 25500
    assert typed["003"]["service_seconds"] is None and typed["005"]["arrival_time"] is None
    assert "006" not in typed
    assert typed["007"]["service_seconds"] == 32400 and len(typed) == 6
    rej = sorted((r["stop_id"], r["reason"]) for r in rows(timetable.timetable_rejects(st)))
    assert rej == [("003", "no_arrival_time"), ("004", "no_arrival_time"), ("005", "bad_arrival_time"),
                   ("006", "bad_sequence"), ("007", "no_arrival_time")]


def test_trips_routes_stops(spark):
    trips = spark.createDataFrame(
        [("A", "R2", "S", "T1", "h", " ", None, "SH1", None), ("A", "R1", "S", "T1", "h", "1", None, "", None),
         ("A", "R1", "S", "T1", "h", "1", None, "", None), ("A", "R9", "S", "T2", None, "0", None, "SH9", None)],
        "agency string, route_id string, service_id string, trip_id string, trip_headsign string, direction_id string, block_id string, shape_id string, wheelchair_accessible string")
    t = {r["trip_id"]: r for r in rows(timetable.typed_trips(trips))}
    assert t["T1"]["route_id"] == "R1" and t["T1"]["shape_id"] is None and t["T1"]["direction_id"] == "1"
    routes = spark.createDataFrame(
        [("A", "R1", "1", "001", "L", None, "3", None, "#0a0B0c", None, None), ("A", "007", "1", "7", "L", None, "3", None, "", None, None),
         ("A", "R3", "1", "x", 'Say "hi", ok', None, "3", None, "000000", None, None)],
        "agency string, route_id string, agency_id string, route_short_name string, route_long_name string, route_desc string, route_type string, route_url string, route_color string, route_text_color string, route_division string")
    r = {x["route_id"]: x for x in rows(timetable.typed_routes(routes))}
    assert r["R1"]["route_color_css"] == "#0a0B0c" and r["R1"]["rgb"] == [10, 11, 12]
    assert r["007"]["route_color_css"] is None and r["007"]["rgb"] is None
    assert r["R3"]["rgb"] == [0, 0, 0] and r["R3"]["route_long_name"] == 'Say "hi", ok'
    stops = spark.createDataFrame([("A", "00123", None, " Main  St ", "33.5", " -112.1 ", None, None), ("A", "2", None, "X", "", "0", None, None)],
                                  "agency string, stop_id string, stop_code string, stop_name string, stop_lat string, stop_lon string, location_type string, parent_station string")
    s = {x["stop_id"]: x for x in rows(timetable.typed_stops(stops))}
    assert s["00123"]["stop_lat"] == 33.5 and s["00123"]["stop_lon"] == -112.1 and s["00123"]["stop_name"] == " Main  St "
    assert s["2"]["stop_lat"] is None and s["2"]["stop_lon"] == 0.0


def test_shape_paths_order(spark):
    shapes = spark.createDataFrame(
        [("A", "SH", "3.0", "-1", "10", None), ("A", "SH", "2.0", "-1", "2", None), ("A", "SH", "1.0", "-1", "1", None),
         ("A", "SH", "1.0", "-1", "1", None), ("A", "SH", "x", "-1", "5", None)],
        "agency string, shape_id string, shape_pt_lat string, shape_pt_lon string, shape_pt_sequence string, shape_dist_traveled string")
    p = rows(catalogue.shape_paths(timetable.shape_points(shapes)))[0]
    assert [pt["lat"] for pt in p["path"]] == [1.0, 2.0, 3.0] and p["n_points"] == 3


def test_catalogue_on_tables(spark, odd):
    cat = q.trip_catalogue(spark, odd)
    assert cat.count() == cat.select("agency", "trip_id").distinct().count()
    trips = q.typed_trips(spark, odd)
    known = trips.join(q.typed_routes(spark, odd).select("agency", "route_id"), ["agency", "route_id"], "left_semi")
    assert cat.count() == known.count()
    nulls = rows(q.trip_catalogue_nulls(spark, odd), "agency", "column_name")
    for r in nulls:
        want = cat.filter(f"agency = '{r['agency']}' and `{r['column_name']}` is null").count()
        assert r["nulls"] == want
    rep = rows(q.representative_route_trip(spark, odd), "agency", "route_id")
    for r in rep:
        least = min(x["trip_id"] for x in rows(cat.filter(f"agency = '{r['agency']}' and route_id = '{r['route_id']}'")))
        assert r["trip_id"] == least


def test_faults_of_a_timetable(spark):
    def table(columns, *data):
        return spark.createDataFrame(list(data), ", ".join(f"{c} string" for c in columns.split()))

    trips = table("agency trip_id route_id shape_id", ("A", "ok", "r", "s"), ("A", "ok", "r", "s"), ("A", "bad", "R", " "), ("B", "ok", "r", None))
    times = [("ok", "x", "1", "24:50:00"), ("ok", "x", "2", "25:10:00"), ("gone", "y", "9", "24:50:00"), ("gone", "z", "10", "01:10:00"),
             ("ok", "x", "3", "no time"), ("ok", "x", "one", "00:00:00"), ("ok", "x", "4", "99999999999999999999:00:00")]
    stop_times = table("agency trip_id stop_id stop_sequence arrival_time", *[("A", *t) for t in times])
    stops = table("agency stop_id stop_name stop_lat stop_lon", ("A", "x", "", "0", "0.0"), ("A", "y", "", "0", "7"), ("A", "w", "", "", "7"))
    found = timetable.timetable_problems(trips, stop_times, table("agency route_id", ("A", "r")), stops, table("agency shape_id", ("A", "s"), ("A", " ")))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("A", "no_position", "w"), ("A", "no_position", "x"), ("A", "no_times", "bad"), ("A", "time_runs_back", "gone"), ("A", "unknown_route", "bad"),
        ("A", "unknown_shape", "bad"), ("A", "unknown_stop", "z"), ("A", "unknown_trip", "gone"),
        ("B", "no_times", "ok"), ("B", "unknown_route", "ok"), ("B", "unknown_shape", "ok"),
    ]
