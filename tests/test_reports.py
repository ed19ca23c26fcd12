"""Seven-day reports: windows, quartiles, scaling, extremes, all end dates."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from headway.operators import reports
from headway.plans import queries as q
from headway.plans.inputs import Inputs
from tests.conftest import rows

DAILY = "agency string, stop_id string, date date, total_trips long, mean_delay double"


def test_window_and_period_mean(spark):
    d = lambda n: dt.date(2024, 1, n)
    daily = spark.createDataFrame(
        [("A", "S1", d(4), 1, 10.0), ("A", "S1", d(10), 99, 30.0), ("A", "S1", d(3), 5, 1000.0),
         ("A", "S1", d(11), 5, 1000.0), ("A", "S2", d(5), 1, None)], DAILY)
    p = {r["stop_id"]: r for r in rows(reports.period_means(reports.in_window(daily, "2024-01-10"), "stop_id"))}
    assert (p["S1"]["mean_delay"], p["S1"]["total_trips"]) == (20.0, 100)
    assert p["S2"]["mean_delay"] is None


def _period(spark, means, agency="A"):
    data = [(agency, dt.date(2024, 1, 10), f"S{i}", float(m), 1) for i, m in enumerate(means)]
    return spark.createDataFrame(data, "agency string, end_date date, stop_id string, mean_delay double, total_trips long")


def test_quartiles_fences_and_scaling(spark):
    period = _period(spark, [-20, -10, 0, 10, 40, 500])
    qs = rows(reports.quartiles(period))[0]
    assert (qs["n"], qs["q1"], qs["q3"], qs["lower"], qs["upper"]) == (6, -7.5, 32.5, -67.5, 92.5)
    kept = reports.drop_outliers(period, reports.quartiles(period))
    scaled = {r["mean_delay"]: r["scaled_delay"] for r in rows(reports.scale_delays(kept))}
    assert scaled == {-20: 0.25, -10: 0.375, 0: 0.5, 10: 0.625, 40: 1.0}
    approx = rows(reports.quartiles(period, exact=False))[0]
    assert approx["q1"] in (-20, -10, 0) and approx["upper"] == approx["q3"] + 1.5 * (approx["q3"] - approx["q1"])
    zeros = reports.scale_delays(_period(spark, [0, 0, 0]))
    assert {r["scaled_delay"] for r in rows(zeros)} == {0.5}


def test_extremes_ties_and_short_lists(spark):
    period = _period(spark, [5, 5, 1, 9]).unionByName(_period(spark, [3], agency="B"))
    ext = rows(reports.extremes(period, "stop_id", k=2), "agency", "list", "rank")
    a_top = [(r["stop_id"], r["rank"]) for r in ext if r["agency"] == "A" and r["list"] == "top"]
    a_bot = [(r["stop_id"], r["rank"]) for r in ext if r["agency"] == "A" and r["list"] == "bottom"]
    assert a_top == [("S3", 1), ("S0", 2)] and a_bot == [("S2", 1), ("S0", 2)]
    assert [r["stop_id"] for r in ext if r["agency"] == "B"] == ["S0", "S0"]


def test_report_queries(spark, sf01):
    rep = q.stop_delay_report(spark, sf01)
    assert rep.filter("scaled_delay < 0 or scaled_delay > 1 or band is null").count() == 0
    kept = q.stop_outliers_removed(spark, sf01)
    assert rep.count() == kept.count()
    heat = q.stop_heat_points(spark, sf01)
    assert heat.count() == rep.filter("stop_lat is not null and stop_lon is not null").count()
    ext = q.extreme_stops(spark, sf01)
    assert ext.groupBy("agency", "list").count().filter("count > 5").count() == 0
    routes = q.route_delay_report(spark, sf01)
    assert routes.filter("route_color is not null and not route_color like '#%'").count() == 0
    ag = rows(q.agency_delay_report(spark, sf01), "agency", "rank")
    assert all(r["rank"] <= 7 for r in ag) and all("." in r["delay_label"] for r in ag)
    old = q.oldest_report_date(spark, sf01)
    assert old.count() == Inputs(spark, sf01).agencies.count()


def test_all_dates_match_single_dates(spark, sf01):
    allr = q.stop_reports_all_dates(spark, sf01)
    for e in [dt.date(2026, 3, 3), dt.date(2026, 3, 9), dt.date(2026, 3, 14)]:
        single = q.stop_delay_report(spark, sf01, end_date=e)
        key = ("agency", "stop_id")
        got = rows(allr.filter(F.col("end_date") == e).drop("end_date"), *key)
        assert got == rows(single, *key)
    routes = q.route_extremes_all_dates(spark, sf01)
    e = dt.date(2026, 3, 9)
    key = ("agency", "list", "rank")
    assert rows(routes.filter(F.col("end_date") == e).drop("end_date"), *key) == rows(q.route_delay_report(spark, sf01, end_date=e), *key)


def test_date_range(spark, sf001):
    r = {x["agency"]: x for x in rows(q.report_date_range(spark, sf001, as_of=1773500000))}
    # 1773500000 is 2026-03-14 14:53 UTC: after 03:00 local in every zone here.
    assert all(x["latest_date"] == dt.date(2026, 3, 13) for x in r.values())
    assert r["SunvaleTransit"]["label"] == "Sunvale Transit"
