"""Read positions and the writing jobs: resume, rerun without duplicates, replace a date."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from headway.plans import jobs
from headway.plans import queries as q
from headway.sources import log_files, offsets
from headway.sources.tables import Tables
from tests.conftest import close, rows

MSG = "topic string, partition int, offset long, timestamp timestamp, timestampType int, key binary, value binary"
MARK = "topic string, job_type string, partition int, next_offset long, saved_at timestamp"


def test_positions(spark):
    t0, t1, t2 = dt.datetime(2026, 3, 2, 1), dt.datetime(2026, 3, 2, 2), dt.datetime(2026, 3, 2, 3)
    msgs = spark.createDataFrame(
        [("a", 0, o, t0, 0, None, b"{}") for o in (10, 11, 12, 13)] + [("a", 1, 5, t0, 0, None, b"{}"),
                                                                         ("a", 1, 5, t0, 0, None, b"{}")], MSG)
    marks = spark.createDataFrame(
        [("a", "batch_job", 0, 12, t0), ("a", "batch_job", 0, 13, t1), ("a", "batch_job", 0, 11, t2),
         ("a", "other", 1, 99, t0), ("b", "batch_job", 3, 7, t0)], MARK)
    starts = {r["partition"]: r for r in rows(offsets.resume_positions(msgs, marks))}
    assert (starts[0]["start_offset"], starts[0]["from_earliest"], starts[0]["saved_at"]) == (13, False, t1)
    assert (starts[1]["start_offset"], starts[1]["from_earliest"], starts[1]["saved_at"]) == (5, True, None)
    assert set(starts) == {0, 1}
    un = rows(offsets.unprocessed(msgs, offsets.resume_positions(msgs, marks)), "partition", "offset")
    assert [(r["partition"], r["offset"]) for r in un] == [(0, 13), (1, 5)]
    hw = {(r["topic"], r["partition"]): r["next_offset"] for r in rows(offsets.high_water_marks(msgs, marks))}
    assert hw == {("a", 0): 14, ("a", 1): 6, ("b", 3): 7}


def test_hourly_job_reruns(spark, sf001, workdir):
    store = workdir + "/store"
    first = jobs.hourly_stop_delays(spark, sf001, store)
    n = first.count()
    # A rerun before the positions are saved: drop the saved marks, run again.
    stored = spark.read.parquet(store + "/stop_delays").count()
    marks = spark.read.parquet(store + "/offset_marks")
    marks.write.mode("overwrite").parquet(workdir + "/marks_copy")
    import shutil

    shutil.rmtree(store + "/offset_marks")
    again = jobs.hourly_stop_delays(spark, sf001, store)
    assert again.count() == n and spark.read.parquet(store + "/stop_delays").count() == stored
    # After the save, nothing is left to read.
    assert jobs.hourly_stop_delays(spark, sf001, store).count() == 0
    saved = spark.read.parquet(store + "/offset_marks").groupBy("topic", "partition").agg(F.max("next_offset").alias("m"))
    hw = q.high_water_marks(spark, sf001)
    assert rows(saved, "topic", "partition") == rows(hw.withColumnRenamed("next_offset", "m"), "topic", "partition")


def test_daily_rollup_replaces_date(spark, sf001, workdir):
    store = workdir + "/daily"
    day = dt.date(2026, 3, 5)
    a = rows(jobs.daily_rollup_job(spark, sf001, processing_day=day, store=store), "agency", "stop_id")
    b = rows(jobs.daily_rollup_job(spark, sf001, processing_day=day, store=store), "agency", "stop_id")
    assert a == b and len(a) > 0
    jobs.daily_rollup_job(spark, sf001, processing_day=dt.date(2026, 3, 6), store=store)
    for t in jobs.DAILY_TABLES:
        got = spark.read.parquet(f"{store}/{t}")
        assert {r["date"] for r in got.select("date").distinct().collect()} <= {day, dt.date(2026, 3, 6)}
    want = q.stop_daily_delay(spark, sf001).filter(F.col("date") == day)
    assert a == rows(want, "agency", "stop_id")
    empty = jobs.daily_rollup_job(spark, sf001, processing_day=dt.date(2020, 1, 1), store=workdir + "/none")
    assert empty.count() == 0


def test_backfill_equals_daily_runs(spark, sf001, workdir):
    bf = jobs.rollup_backfill(spark, sf001, store=workdir + "/bf")
    key = ("agency", "date")
    assert rows(bf, *key) == close(rows(q.agency_daily_delay(spark, sf001), *key))
    n = bf.count()
    again = jobs.rollup_backfill(spark, sf001, store=workdir + "/bf")
    assert again.count() == n


def test_starting_offsets_json(spark):
    import json

    starts = spark.createDataFrame([("a", 0, 13), ("a", 1, 5), ("b", 2, 7)], "topic string, partition int, start_offset long")
    assert json.loads(offsets.starting_offsets_json(starts)) == {"a": {"0": 13, "1": 5}, "b": {"2": 7}}


def test_reports_from_stored_daily_tables(spark, sf001, workdir):
    store = workdir + "/daily_all"
    jobs.rollup_backfill(spark, sf001, store=store).count()
    e = dt.date(2026, 3, 10)
    for fn, key in [(q.stop_delay_report, ("agency", "stop_id")), (q.route_delay_report, ("agency", "list", "rank")),
                    (q.agency_delay_report, ("agency", "date"))]:
        assert rows(fn(spark, sf001, end_date=e, daily_store=store), *key) == close(rows(fn(spark, sf001, end_date=e), *key))
    plan = q.stop_period_delay(spark, sf001, end_date=e, daily_store=store)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "date" in plan.split("PartitionFilters")[1][:200]
    assert rows(q.oldest_report_date(spark, sf001, daily_store=store), "agency") == rows(q.oldest_report_date(spark, sf001), "agency")


def test_jobs_take_records_and_fact_store(spark, sf001, workdir):
    from headway.plans.inputs import Inputs

    store = workdir + "/facts"
    # The log handed over as a DataFrame (as a bounded Kafka read would be) gives the same run.
    given = jobs.hourly_stop_delays(spark, sf001, store, records=Inputs(spark, sf001).messages)
    key = ("agency", "day", "trip_id", "stop_id", "stop_sequence")
    own = jobs.hourly_stop_delays(spark, sf001, workdir + "/facts2")
    assert rows(given, *key) == rows(own, *key)
    # The daily job reading that fact store sees exactly the stored facts of the date.
    day = sorted({r["day"] for r in rows(given)})[0]
    from_store = jobs.daily_rollup_job(spark, sf001, processing_day=day, store=workdir + "/d1", fact_store=store)
    stored = spark.read.parquet(store + "/stop_delays").filter(F.col("day") == day)
    from headway.operators import rollups

    want = rollups.stop_daily_delay(rollups.route_stop_daily_stats(stored)).select(
        "agency", "stop_id", "date", "total_trips", "mean_delay")
    assert rows(from_store, "agency", "stop_id") == rows(want, "agency", "stop_id")


def test_parts_of_spans():
    spans = [{"topic": "t", "partition": n, "start_offset": 7, "end_offset": 7 + n} for n in (0, 1, 3, 10, 11)]
    for r, *parts in zip(spans, *[offsets.part_of(spans, n, 4) for n in range(4)], strict=True):
        size = r["end_offset"] - 7
        for n, part in enumerate(parts):
            assert list(range(part["start_offset"], part["end_offset"])) == [7 + o for o in range(size) if 4 * o // size == n]


def test_catch_up_equals_one_run(spark, sf001, workdir):
    key = ("agency", "day", "trip_id", "stop_id", "stop_sequence")
    made = jobs.delay_catch_up(spark, sf001, store=workdir + "/parts")
    assert {r["run"] for r in made.select("run").distinct().collect()} == {1, 2, 3, 4}
    whole = jobs.hourly_stop_delays(spark, sf001, workdir + "/whole")
    assert rows(jobs.delays.dedupe_facts(made.drop("run")), *key) == rows(whole, *key)
    saved = spark.read.parquet(workdir + "/parts/offset_marks").groupBy("topic", "partition").agg(F.max("next_offset").alias("next_offset"))
    assert rows(saved, "topic", "partition") == rows(q.high_water_marks(spark, sf001), "topic", "partition")
    assert jobs.delay_catch_up(spark, sf001, store=workdir + "/parts").count() == 0


def test_refresh_equals_backfill(spark, sf001, workdir):
    store, key = workdir + "/live", ("agency", "date")
    touched = rows(jobs.rollup_refresh(spark, sf001, store), *key)
    whole = {(r["agency"], r["date"]): r for r in rows(jobs.rollup_backfill(spark, sf001, workdir + "/all"))}
    assert touched and len(touched) < len(whole)
    assert any(r["old_trips"] is None for r in touched) and any(r["old_trips"] for r in touched)
    for r in touched:
        want = whole[r["agency"], r["date"]]
        assert [{c: r[c] for c in ("total_trips", "mean_delay", "std_delay")}] == close([{c: want[c] for c in ("total_trips", "mean_delay", "std_delay")}])

    def tables(folder):
        daily = {t: jobs.read_daily(spark, folder, t) for t in jobs.DAILY_TABLES}
        return {t: rows(d, *[c for c in d.columns if c.endswith("_id")], *key) for t, d in daily.items()}

    first = tables(store)
    assert first == {t: close(r) for t, r in tables(workdir + "/all").items()}
    assert jobs.rollup_refresh(spark, sf001, store).count() == 0 and tables(store) == first


def stopped(*args):
    raise InterruptedError


def test_catch_up_goes_on_after_a_stop(spark, sf001, workdir, monkeypatch):
    key = ("run", "agency", "day", "trip_id", "stop_id", "stop_sequence")
    whole = rows(jobs.delay_catch_up(spark, sf001, store=workdir + "/whole"), *key)
    with monkeypatch.context() as m:  # the first run stores its facts, but not its positions
        m.setattr(jobs, "save_positions", stopped)
        with pytest.raises(InterruptedError):
            jobs.delay_catch_up(spark, sf001, store=workdir + "/parts")
    assert rows(jobs.delay_catch_up(spark, sf001, store=workdir + "/parts"), *key) == whole
    assert jobs.read_facts(spark, workdir + "/parts").count() == len(whole)
    assert jobs.delay_catch_up(spark, sf001, store=workdir + "/parts").count() == 0


def daily_tables(spark, store):
    daily = {t: jobs.read_daily(spark, store, t) for t in jobs.DAILY_TABLES}
    return {t: rows(d, *[c for c in d.columns if c.endswith("_id")], "agency", "date") for t, d in daily.items()}


def test_refresh_covers_all_jobs_of_a_store(spark, sf001, workdir):
    store = workdir + "/one"
    hourly = jobs.hourly_stop_delays(spark, sf001, store).select("agency", "day").distinct().count()
    jobs.daily_rollup_job(spark, sf001, store=store)
    jobs.delay_catch_up(spark, sf001, runs=8, store=store)
    jobs.merge_runs(spark, store)
    assert jobs.rollup_refresh(spark, sf001, store).count() >= hourly > 0
    jobs.rollup_backfill(spark, sf001, workdir + "/all")
    assert daily_tables(spark, store) == {t: close(r) for t, r in daily_tables(spark, workdir + "/all").items()}
    assert jobs.rollup_refresh(spark, sf001, store).count() == 0


def test_a_stop_between_daily_tables_shows_the_old_version(spark, sf001, workdir, monkeypatch):
    store = workdir + "/daily"
    jobs.rollup_backfill(spark, sf001, store)
    before, write, calls = daily_tables(spark, store), jobs.overwrite_partitions, []

    def once(*args):
        calls.append(args) or len(calls) < 2 or stopped()
        write(*args)

    facts = q.stop_delay_facts(spark, sf001).withColumn("delay_seconds", F.lit(7.0))
    with monkeypatch.context() as m:
        m.setattr(jobs, "overwrite_partitions", once)
        with pytest.raises(InterruptedError):
            jobs._write_daily(facts, store)
    assert daily_tables(spark, store) == before
    jobs._write_daily(facts, store)
    assert {r["mean_delay"] for t in daily_tables(spark, store).values() for r in t} == {7.0}


def test_merged_runs(spark, sf001, workdir, monkeypatch):
    store, key = workdir + "/facts", ("agency", "day", "trip_id", "stop_id", "stop_sequence")
    jobs.overwrite_partitions(jobs.hourly_batches(jobs.Inputs(spark, sf001)).withColumnRenamed("batch", "run_id").withColumn("run_id", F.date_format("run_id", "yyyyMMddHH")), store + "/stop_delays", jobs.FACT_PARTITIONS)
    facts = jobs.read_facts(spark, store)
    stored = facts.count()
    with monkeypatch.context() as m:  # merged copies are there, but not yet published
        m.setattr(jobs, "publish", stopped)
        with pytest.raises(InterruptedError):
            jobs.merge_runs(spark, store)
    assert jobs.read_facts(spark, store).count() == stored
    told = rows(jobs.merge_runs(spark, store))
    want = rows(q.stop_delay_facts(spark, sf001), *key)
    assert rows(jobs.read_facts(spark, store).select(*jobs.delays.FACT_COLUMNS), *key) == want
    assert sum(r["stored_facts"] for r in told) == stored and sum(r["merged_facts"] for r in told) == len(want)
    assert all(r["runs"] == 1 and r["stored_facts"] == r["merged_facts"] for r in rows(jobs.merge_runs(spark, store)))
    assert jobs.read_facts(spark, store).count() == len(want)
    # facts of a later run are merged in
    facts.limit(5).withColumn("run_id", F.lit("later")).transform(lambda d: jobs.overwrite_partitions(d, store + "/stop_delays", jobs.FACT_PARTITIONS) or d)
    assert sum(r["runs"] > 1 for r in rows(jobs.merge_runs(spark, store))) > 0
    assert rows(jobs.read_facts(spark, store).select(*jobs.delays.FACT_COLUMNS), *key) == want


def test_hourly_run_with_an_imported_timetable(spark, sf001, workdir):
    key = ("agency", "day", "trip_id", "stop_id", "stop_sequence")
    tables = Tables(spark, sf001)
    folders = {}
    for name in ("trips", "routes", "stops", "stop_times"):
        table = getattr(tables, name)()
        for agency in sorted(r[0] for r in table.select("agency").distinct().collect()):
            folders[agency] = f"{workdir}/{agency}"
            table.filter(F.col("agency") == agency).drop("agency").write.csv(f"{workdir}/{agency}/{name}.txt", header=True, escape='"', emptyValue="", ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    jobs.import_timetable(spark, folders, workdir + "/timetable")
    got = jobs.hourly_stop_delays(spark, sf001, workdir + "/a", timetable_store=workdir + "/timetable")
    assert rows(got, *key) == rows(jobs.hourly_stop_delays(spark, sf001, workdir + "/b"), *key)


def test_runs_open_only_files_with_unread_records(spark, sf001, workdir, monkeypatch):
    log, root, key = Tables(spark, sf001).position_messages(), workdir + "/my root", ("agency", "day", "trip_id", "stop_id", "stop_sequence")
    Tables(spark, sf001).agencies().write.parquet(root + "/agencies.parquet")
    Tables(spark, sf001).stop_times().write.parquet(root + "/stop_times.parquet")
    Tables(spark, sf001).offset_marks().limit(0).write.parquet(root + "/offset_marks.parquet")
    cut = log.select(F.percentile("offset", F.array(F.lit(0.3), F.lit(0.6)))).first()[0]
    parts = [log.filter(c) for c in (F.col("offset") < cut[0], F.col("offset").between(cut[0], cut[1]), F.col("offset") > cut[1])]
    opened, read = [], log_files._read

    def counted(spark, *paths):
        opened.extend(p for p in paths if "part-" in p)
        return read(spark, *paths)

    monkeypatch.setattr(log_files, "_read", counted)
    runs = []
    for n, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(root + "/position_messages.parquet")
        opened.clear()
        runs.append(jobs.hourly_stop_delays(spark, root, workdir + "/store").count())
        assert len(opened) == 2 and len(set(opened)) == 1, n  # the new file, for its offsets and for its records
    opened.clear()
    assert all(runs) and jobs.hourly_stop_delays(spark, root, workdir + "/store").count() == 0 and not opened
    facts = jobs.delays.dedupe_facts(jobs.read_facts(spark, workdir + "/store"))
    assert rows(facts, *key) == rows(q.stop_delay_facts(spark, sf001), *key)


def test_run_after_the_log_expired(spark, sf001, workdir):
    got = rows(jobs.resume_after_expiry(spark, sf001, store=workdir), "topic", "partition")
    unread = q.unprocessed_messages(spark, sf001).count()
    assert sum(r["lost_records"] + r["read_records"] for r in got) == unread and any(r["lost_records"] for r in got)
    lost = rows(spark.read.parquet(workdir + "/lost_spans"), "topic", "partition")
    assert [(r["start_offset"], r["end_offset"]) for r in lost] == [(r["start_offset"], r["resumed_at"]) for r in got if r["lost_records"]]
    assert jobs.read_facts(spark, workdir).count() > 0
    again = rows(jobs.resume_after_expiry(spark, sf001, store=workdir))
    assert not any(r["lost_records"] or r["read_records"] for r in again)
    late = rows(jobs.resume_after_expiry(spark, sf001, as_of=4_000_000_000, store=workdir + "/late"))
    assert not any(r["read_records"] for r in late) and sum(r["lost_records"] for r in late) == unread
    assert jobs.hourly_stop_delays(spark, sf001, workdir + "/late").isEmpty()
