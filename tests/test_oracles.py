"""Queries against their DuckDB reference statements on the same tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from headway.plans import jobs
from headway.plans import queries as q
from headway.plans.sql import ORACLES
from headway.streaming import delays as stream_delays

TABLES = ["agencies", "position_messages", "offset_marks", "trips", "stop_times", "routes", "stops", "shapes"]

JOBS = {
    "deduped_delay_facts": jobs.deduped_delay_facts,
    "streaming_stop_delays": stream_delays.streaming_stop_delays,
    "rollup_backfill": jobs.rollup_backfill,
    "daily_rollup_job": jobs.daily_rollup_job,
    "hourly_stop_delays": jobs.hourly_stop_delays,
    "resume_after_expiry": jobs.resume_after_expiry,
}
QUERIES = {name: JOBS[name] if name in JOBS else getattr(q, name) for name in ORACLES}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _canon(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_query_matches_sql_statement(spark, data_dir, name, table_set):
    root = str(data_dir / table_set)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    ref = con.execute(ORACLES[name])
    cols = [d[0] for d in ref.description]
    want = _canon(ref.fetchall())
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        got = _canon([tuple(r) for r in QUERIES[name](spark, root).select(*cols).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    assert got == want


def test_registry_covers_oracles():
    assert set(ORACLES) <= set(QUERIES) and jobs is not None
