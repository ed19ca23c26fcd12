"""Approximate queries stay within their allowed error of the exact ones."""

from __future__ import annotations

from headway.plans import queries as q
from tests.conftest import rows


def test_approx_trips_within_five_percent(spark, sf01):
    exact = {(r["agency"], r["date"]): r["total_trips"] for r in rows(q.agency_daily_delay(spark, sf01))}
    approx = {(r["agency"], r["date"]): r["trips_estimate"] for r in rows(q.approx_agency_daily_trips(spark, sf01))}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quartiles_rank_error(spark, sf01):
    means = {}
    for r in rows(q.stop_period_delay(spark, sf01)):
        if r["mean_delay"] is not None:
            means.setdefault(r["agency"], []).append(r["mean_delay"])
    for r in rows(q.approx_stop_quartiles(spark, sf01)):
        vals = sorted(means[r["agency"]])
        n = len(vals)
        assert r["n"] == n
        for p, qv in ((0.25, r["q1"]), (0.75, r["q3"])):
            ranks = [i for i, x in enumerate(vals) if x == qv]
            assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= 0.01 * n + 1
        assert r["iqr"] == r["q3"] - r["q1"] and r["lower"] == r["q1"] - 1.5 * r["iqr"]
