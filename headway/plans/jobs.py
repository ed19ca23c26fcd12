"""Jobs that write: the hourly delay job, the daily rollup, the backfill, publishers.

Each job takes a session, a table root and a *store* folder, writes its
outputs under the store and returns what it wrote, read back from the store.
Without a store it writes to a fresh folder under the session's shared folder.

Idempotence comes from the layout, not from bookkeeping on the driver:

* before a run reads anything, the ranges of offsets it will read are saved as a
  plan.  After a stop the next run resumes that plan.  Delay facts are partitioned
  by ``agency``, ``day`` and ``run_id``, a hash of the run's ranges, so what is done
  again replaces itself;
* merging puts the runs of an agency day into one copy, and a published list tells
  readers which copy counts;
* a run of a daily job writes all three tables beside what is there.  A published list
  names the version of every agency day, so all tables change together, only for
  the dates of the run, and a stop leaves readers on the old version;
* read positions are appended only after the facts are stored, and a saved
  position never goes below the one it resumes from.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.clock import processing_date
from headway.operators import delays, rollups
from headway.plans.inputs import Inputs
from headway.sources import log_files, messages, offsets, timetable
from headway.sources.offsets import MARK_SCHEMA, PARTITION_KEY
from headway.sources.store import checkpointed, overwrite_partitions, read_store, run_dir
from headway.sources.tables import read_csv_table, table_path
from headway.sources.versions import publish, published

log = logging.getLogger(__name__)

FACT_PARTITIONS = ["agency", "day", "run_id"]
DAILY_PARTITIONS = ["agency", "date"]
DAILY_TABLES = ["stop_mean_delay", "route_mean_delay", "agency_mean_delay"]
DAILY_SCHEMAS = {
    "stop_mean_delay": "agency string, stop_id string, date date, total_trips bigint, mean_delay double",
    "route_mean_delay": "agency string, route_id string, date date, total_trips bigint, mean_delay double",
    "agency_mean_delay": "agency string, date date, total_trips bigint, mean_delay double, std_delay double",
}


#: Which version of its daily rows counts for each agency day, and the fact runs that they were made from.
DAILY_VERSIONS = "agency string, date date, version string, runs array<string>"
#: Fact runs that were merged, and the run that holds their facts now.
MERGED_RUNS = "agency string, day date, run_id string, merged_into string"
MERGED = "merged-"
#: Offset ranges of the runs planned last.  ``facts_from`` is the offset from which on the store has facts of a partition.
RUN_PLAN = "run int, topic string, partition int, start_offset long, end_offset long, facts_from long"


def read_daily(spark: SparkSession, store: str, table: str) -> DataFrame:
    """A stored daily table (empty when nothing was written yet)."""
    current = published(spark, f"{store}/daily_versions", DAILY_VERSIONS).select("version", *DAILY_PARTITIONS)
    stored = read_store(spark, f"{store}/{table}", f"{DAILY_SCHEMAS[table]}, version string")
    return stored.join(current, ["version", *DAILY_PARTITIONS]).select(*[c for c in stored.columns if c != "version"])


def read_runs(spark: SparkSession, store: str) -> DataFrame:
    """The delay facts that runs stored, whether or not they were merged since, and all merged copies."""
    return read_store(spark, f"{store.rstrip('/')}/stop_delays", delays.STORED_FACT_SCHEMA)


def read_facts(spark: SparkSession, store: str) -> DataFrame:
    """The stored delay facts that count: merged runs from their merged copy (empty when nothing was written yet)."""
    store, stored = store.rstrip("/"), read_runs(spark, store)
    merges = published(spark, f"{store}/merged_runs", MERGED_RUNS)
    gone = merges.select(*FACT_PARTITIONS)
    copies = merges.select("agency", "day", F.col("merged_into").alias("run_id")).distinct()
    is_copy = F.startswith("run_id", F.lit(MERGED))
    listed = stored.filter(is_copy).join(copies, FACT_PARTITIONS, "left_semi")  # a merge that stopped half-way is not
    return stored.filter(~is_copy).unionByName(listed).join(gone, FACT_PARTITIONS, "left_anti").select(*stored.columns)


def _store(spark: SparkSession, job: str, store: str | None) -> str:
    return store.rstrip("/") if store else run_dir(spark, job)


def saved_marks(spark: SparkSession, inp: Inputs, store: str) -> DataFrame:
    """Read positions: the given table plus those this store's runs have saved."""
    return inp.marks.unionByName(read_store(spark, f"{store}/offset_marks", MARK_SCHEMA))


def run_id(ranges: list) -> str:
    """Stable id of a run: a hash of the ranges that it reads."""
    told = sorted([r["topic"], r["partition"], r["start_offset"], r["end_offset"]] for r in ranges)
    return hashlib.sha256(json.dumps(told).encode()).hexdigest()[:16]


def planned_runs(
    spark: SparkSession, inp: Inputs, store: str, runs: int = 1, records: DataFrame | None = None
) -> tuple[list[list[dict]], list[list[dict]]]:
    """The ranges of every planned run, and of those still to do, over ``records`` or else the root's log.

    A plan that a stop left unfinished is resumed as it is.  Otherwise what is unread
    is cut into ``runs`` parts, and these are saved before any of them is read.
    """
    marks = saved_marks(spark, inp, store)
    saved = {(r["topic"], r["partition"]): r["next_offset"] for r in offsets.saved_positions(marks).collect()}
    plan = [r.asDict() for r in published(spark, f"{store}/run_plan", RUN_PLAN).collect()]

    def to_do(ranges):
        return any(r["end_offset"] > max(r["start_offset"], saved.get((r["topic"], r["partition"]), 0)) for r in ranges)

    if not to_do(plan):
        known = {(r["topic"], r["partition"]): r["facts_from"] for r in plan}
        held = records if records is not None else log_files.log_ends(_log_index(inp, store))
        spans = offsets.unread_ranges(held, marks).collect()
        plan = [
            r | {"run": n + 1, "facts_from": known.get((r["topic"], r["partition"]), s["start_offset"])}
            for n in range(runs) for r, s in zip(offsets.part_of(spans, n, runs), spans)
        ]
        _save_plan(spark, plan, store)
    numbered = [[r for r in plan if r["run"] == n] for n in sorted({r["run"] for r in plan})]
    return numbered, [ranges for ranges in numbered if to_do(ranges)]


def _log_index(inp: Inputs, store: str) -> DataFrame:
    return log_files.file_index(inp.spark, table_path(inp.root, "position_messages"), store)


def _save_plan(spark: SparkSession, plan: list[dict], store: str) -> None:
    names = [part.split()[0] for part in RUN_PLAN.split(", ")]
    publish(spark.createDataFrame([tuple(r[n] for n in names) for r in plan], RUN_PLAN), f"{store}/run_plan")


def hourly_stop_delays(
    spark: SparkSession, root: str, store: str | None = None, records: DataFrame | None = None, timetable_store: str | None = None
) -> DataFrame:
    """Incremental delay job: facts from unread records, then the read positions saved.

    The range of offsets to read is fixed first, one per topic partition, and is
    what the scan filters by and what is saved in the end: records that arrive
    while the job runs are left to the next one.  Writes ``stop_delays``
    (partitioned by agency, day, run_id) and ``unscheduled_arrivals`` under the
    store, then appends to ``offset_marks``.  Returns this run's facts.
    ``records`` replaces the root's log table, e.g. with a bounded Kafka read
    starting at ``starting_offsets_json`` of the resume positions, and
    ``timetable_store`` its timetable with one that ``import_timetable`` stored.
    """
    store = _store(spark, "hourly_stop_delays", store)
    inp = Inputs(spark, root, timetable_store=timetable_store)
    _, left = planned_runs(spark, inp, store, records=records)
    done = [_run(inp, ranges, store, records) for ranges in left]
    return read_runs(spark, store).filter(F.col("run_id").isin(done)).select(*delays.FACT_COLUMNS)


def _run(inp: Inputs, ranges: list, store: str, records: DataFrame | None = None) -> str:
    """One planned run: its facts stored, then its read positions saved."""
    rid = _store_facts(inp, ranges, store, records)
    save_positions(inp.spark, ranges, store)
    return rid


def pings_in(inp: Inputs, ranges: list, store: str, records: DataFrame | None = None) -> DataFrame:
    """The parsed pings of the records in ``ranges``, copies included."""
    if records is None:
        records = log_files.records_in(inp.spark, _log_index(inp, store), ranges)
    return messages.parse_position_messages(records.filter(offsets.in_ranges(ranges)), inp.agencies, distinct=False)


def earlier_ranges(planned: list[list[dict]]) -> list[dict]:
    """The ranges before a store's first run, as long as it has not taken them in."""
    past = [r | {"start_offset": 0, "end_offset": r["facts_from"]} for r in planned[0]] if planned else []
    return past if any(r["end_offset"] for r in past) else []


def earlier_ranges_done(spark: SparkSession, planned: list[list[dict]], store: str) -> None:
    """Note that the store has taken in what lies before its first run."""
    _save_plan(spark, [r | {"facts_from": 0} for ranges in planned for r in ranges], store)


def _store_facts(inp: Inputs, ranges: list, store: str, records: DataFrame | None = None) -> str:
    """Store the facts and unscheduled arrivals of the records in ``ranges``; return the run's id."""
    store_run(inp, pings_in(inp, ranges, store, records), run_id(ranges), store)
    return run_id(ranges)


def store_run(inp: Inputs, pings: DataFrame, rid: str, store: str) -> None:
    """Store the facts and unscheduled arrivals of a run's pings, in place of what the run stored before."""
    scheduled = delays.scheduled_arrivals(delays.first_arrivals(pings), inp.stop_times).persist()
    tag = F.lit(rid).alias("run_id")
    overwrite_partitions(delays.delay_facts(scheduled).select("*", tag), f"{store}/stop_delays", FACT_PARTITIONS)
    overwrite_partitions(
        delays.unscheduled_arrivals(scheduled).select("*", tag), f"{store}/unscheduled_arrivals", FACT_PARTITIONS
    )
    scheduled.unpersist()


def save_positions(spark: SparkSession, ranges: list, store: str) -> None:
    """Append the end of every range that held something to the saved read positions."""
    read = [(r["topic"], r["partition"], r["end_offset"]) for r in ranges if r["end_offset"] > r["start_offset"]]
    if read:
        done = spark.createDataFrame(read, "topic string, partition int, next_offset bigint")
        offsets.as_marks(done, F.current_timestamp()).write.mode("append").parquet(f"{store}/offset_marks")


def delay_catch_up(spark: SparkSession, root: str, runs: int = 4, store: str | None = None) -> DataFrame:
    """Work off the unread log in ``runs`` incremental runs of bounded size; return their facts with ``run``.

    Every partition's unread span is cut into equal parts, one for each run, and the
    parts are saved before the first run.  A run saves its read positions once its facts
    are stored.  After a stop, a further call goes on with the run that was not finished
    and returns what an undisturbed call would have.
    """
    store = _store(spark, "delay_catch_up", store)
    inp = Inputs(spark, root)
    planned, left = planned_runs(spark, inp, store, runs)
    for ranges in left:
        _run(inp, ranges, store)
    numbers = [(run_id(ranges), ranges[0]["run"]) for ranges in planned] if left else []
    made = F.broadcast(spark.createDataFrame(numbers, "run_id string, run int"))  # one row per run
    return read_runs(spark, store).join(made, "run_id").select("run", *delays.FACT_COLUMNS)


def resume_after_expiry(
    spark: SparkSession, root: str, retention_s: int = 7200, as_of: int | None = None, store: str | None = None
) -> DataFrame:
    """Delay run after an outage that outlasted the log's retention: store what is left, and tell what was lost.

    One row per topic partition.  The lost spans are kept in the table ``lost_spans``
    of the store, for a backfill from other archives.  Read positions are saved last,
    so a call that was stopped can be repeated.
    """
    store = _store(spark, "resume_after_expiry", store)
    inp = Inputs(spark, root)
    starts = offsets.resume_positions(inp.messages, saved_marks(spark, inp, store))
    report = checkpointed(offsets.after_expiry(inp.messages, starts, retention_s, as_of))
    spans = [r.asDict() for r in report.collect()]  # one per partition
    left = [r | {"start_offset": r["resumed_at"]} for r in spans]
    lost = report.filter("lost_records > 0").select(
        *PARTITION_KEY, "start_offset", F.col("resumed_at").alias("end_offset"), "lost_records", "lost_from", "lost_until"
    )
    overwrite_partitions(lost.withColumn("run_id", F.lit(run_id(left))), f"{store}/lost_spans", ["run_id"])
    _store_facts(inp, left, store)
    save_positions(spark, spans, store)
    return report.drop("end_offset")


def merge_runs(spark: SparkSession, store: str) -> DataFrame:
    """Merge the runs of every agency day into one copy with one fact per key.

    Returns ``runs``, ``stored_facts`` and ``merged_facts`` per agency day: how many
    copies there were, their facts, and those left.  Readers see the runs until all
    merged copies are complete, and then only those.  Days with one copy are left alone.
    """
    facts = read_facts(spark, store)
    day = ["agency", "day"]
    held = checkpointed(facts.groupBy(*day).agg(
        F.sort_array(F.collect_set("run_id")).alias("ids"), F.count(F.lit(1)).alias("stored_facts")
    ))
    several = held.filter(F.size("ids") > 1).select(*day, "ids", F.concat(F.lit(MERGED), F.sha2(F.array_join("ids", ","), 256)).alias("merged_into"))
    merged = delays.dedupe_facts(facts.join(several, day, "left_semi")).join(several.drop("ids"), day)
    overwrite_partitions(merged.withColumnRenamed("merged_into", "run_id"), f"{store}/stop_delays", FACT_PARTITIONS)
    merges = published(spark, f"{store}/merged_runs", MERGED_RUNS)
    publish(merges.unionByName(several.select(*day, F.explode("ids").alias("run_id"), "merged_into")), f"{store}/merged_runs")
    left = read_facts(spark, store).groupBy(*day).agg(F.count(F.lit(1)).alias("merged_facts"))
    return held.join(left, day).select(*day, F.size("ids").cast("long").alias("runs"), "stored_facts", "merged_facts")


def delay_store_compaction(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Merge a fact store's many runs; without a store, the one that hourly runs over the whole log leave."""
    if store is None:
        store = run_dir(spark, "delay_store_compaction")
        hourly = hourly_batches(Inputs(spark, root)).withColumn("run_id", F.date_format("batch", "yyyyMMddHH")).drop("batch")
        overwrite_partitions(hourly, f"{store}/stop_delays", FACT_PARTITIONS)
    return merge_runs(spark, store.rstrip("/"))


def rollup_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Read what is new in the log and bring the daily tables up to date for the agency days it touches.

    Facts of records from before the store's first run are added first.  Then every
    agency day is computed anew, from all its stored facts, that has facts of a run
    which its daily rows were not made from, whichever job stored them.  Returns these
    agency days, with their trips and mean delay before and after.
    """
    store = _store(spark, "rollup_refresh", store)
    inp = Inputs(spark, root)
    planned, left = planned_runs(spark, inp, store)
    past = earlier_ranges(planned)
    if past:
        rid = _store_facts(inp, past, store)
        known = published(spark, f"{store}/daily_versions", DAILY_VERSIONS).withColumnRenamed("date", "day")
        facts = read_facts(spark, store).filter(F.col("run_id") == rid).join(known, ["agency", "day"], "left_anti")
        _write_daily(delays.dedupe_facts(facts), store, _runs_of_days(facts))
        earlier_ranges_done(spark, planned, store)
    for ranges in left:
        _run(inp, ranges, store)

    facts = read_runs(spark, store).filter(~F.startswith("run_id", F.lit(MERGED)))
    used = published(spark, f"{store}/daily_versions", DAILY_VERSIONS).select(*DAILY_PARTITIONS, F.col("runs").alias("used"))
    runs = checkpointed(_runs_of_days(facts).join(used, DAILY_PARTITIONS, "left").filter(~F.col("runs").eqNullSafe(F.col("used"))).drop("used"))
    before = checkpointed(runs.join(read_daily(spark, store, "agency_mean_delay"), DAILY_PARTITIONS, "left").select(
        *DAILY_PARTITIONS, F.col("total_trips").alias("old_trips"), F.col("mean_delay").alias("old_mean_delay")
    ))
    touched = runs.select("agency", F.col("date").alias("day"))
    _write_daily(delays.dedupe_facts(read_facts(spark, store).join(touched, ["agency", "day"], "left_semi")), store, runs)
    after = read_daily(spark, store, "agency_mean_delay")
    return before.join(after, DAILY_PARTITIONS).select(
        *DAILY_PARTITIONS, "old_trips", "old_mean_delay", "total_trips", "mean_delay", "std_delay"
    )


def _runs_of_days(facts: DataFrame) -> DataFrame:
    """The runs that stored facts of each agency day."""
    return facts.groupBy("agency", F.col("day").alias("date")).agg(F.sort_array(F.collect_set("run_id")).alias("runs"))


def import_timetable(spark: SparkSession, folders: dict[str, str], store: str | None = None) -> DataFrame:
    """Read agencies' published timetable files; return every scheduled stop with its trip, route and stop names.

    ``folders`` has the folder of each agency's ``trips.txt``, ``routes.txt``,
    ``stops.txt`` and ``stop_times.txt``.  An empty field is null.  Rows without a
    trip or stop id are left out.  The typed timetable is stored for the delay jobs.
    """
    store = _store(spark, "import_timetable", store)

    def read(name: str) -> DataFrame:
        files = [read_csv_table(spark, f"{folder.rstrip('/')}/{name}.txt", name, agency) for agency, folder in folders.items()]
        table = reduce(DataFrame.unionByName, files)
        return table.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in table.columns])

    typed = timetable.typed_stop_times(read("stop_times").filter("trip_id is not null and stop_id is not null"))
    overwrite_partitions(typed, f"{store}/stop_times", ["agency"])
    calls = read_store(spark, f"{store}/stop_times", typed.schema)
    trips = timetable.typed_trips(read("trips")).select("agency", "trip_id", "route_id", "trip_headsign")
    routes = read("routes").select("agency", "route_id", "route_short_name")
    named = calls.join(trips, ["agency", "trip_id"], "left").join(routes, ["agency", "route_id"], "left")
    return named.join(timetable.typed_stops(read("stops")), ["agency", "stop_id"], "left").select(
        *timetable.STOP_TIME_KEY, "arrival_time", "route_id", "trip_headsign", "route_short_name", "stop_name", "stop_lat", "stop_lon"
    )


def hourly_batches(inp: Inputs) -> DataFrame:
    """The fact store that hourly runs leave: one fact per key and receipt hour.

    Records are cut into batches by the hour in which the log received them,
    and each batch chooses its own first arrivals, as separate runs would.
    """
    recs = inp.messages.withColumn("batch", F.date_trunc("hour", F.col("timestamp")))
    decoded = messages.decode_records(recs, keep=("batch",)).filter(
        F.col("reason").isNull() | F.col("reason").isin("no_timestamp", "no_vehicle_id")
    )
    pings = messages.with_agency(decoded, inp.agencies)
    arrivals = delays.first_arrivals(pings, by=("batch",))
    return delays.delay_facts(delays.scheduled_arrivals(arrivals, inp.stop_times), by=("batch",))


def deduped_delay_facts(
    spark: SparkSession, root: str, first_day=None, last_day=None, store: str | None = None
) -> DataFrame:
    """Facts of a day range with repeats across hourly runs settled.

    Reads the fact store left by ``hourly_stop_delays`` when ``store`` is given;
    otherwise the store that hourly runs over the log would leave.
    """
    if store:
        facts = read_facts(spark, store)
    else:
        facts = hourly_batches(Inputs(spark, root))
    return delays.dedupe_facts(facts, first_day, last_day)


def _write_daily(facts: DataFrame, store: str, runs: DataFrame | None = None) -> None:
    """Replace the daily rows of all agency days with facts, in all three tables at once.

    ``runs`` tells the fact runs that the facts of each day come from, if they are known.
    """
    version = F.lit(f"v{uuid.uuid4().hex}").alias("version")
    facts = facts.persist()  # all three tables come from them
    for name, df in rollups.daily_tables(facts).items():
        overwrite_partitions(df.select("*", version), f"{store}/{name}", ["version", *DAILY_PARTITIONS])
    days = facts.select("agency", F.col("day").alias("date")).distinct()
    made = days.join(runs, DAILY_PARTITIONS, "left") if runs is not None else days.select("*", F.lit(None).cast("array<string>").alias("runs"))
    others = published(facts.sparkSession, f"{store}/daily_versions", DAILY_VERSIONS).join(days, DAILY_PARTITIONS, "left_anti")
    publish(others.unionByName(made.select("*", version)), f"{store}/daily_versions")
    facts.unpersist()


def daily_rollup_job(
    spark: SparkSession, root: str, processing_day=None, as_of: int | None = None, store: str | None = None,
    fact_store: str | None = None,
) -> DataFrame:
    """Write the three daily tables for one processing date; return its stop rows.

    The date is ``processing_day`` for every agency, or else the day before the
    local date at ``as_of`` in each agency's zone.  ``as_of`` defaults to the
    receipt time of the newest log record (the current time in live operation;
    the archive's own clock when it is replayed).  Facts come from the fact
    store of ``hourly_stop_delays`` when ``fact_store`` is given (only the
    date's partitions are read), else from the log.  The date's facts are
    de-duplicated first; rerunning a date replaces it in all three tables.
    """
    store = _store(spark, "daily_rollup_job", store)
    inp = Inputs(spark, root)
    if processing_day is not None:
        day = F.lit(processing_day).cast("date")
    else:
        t = as_of if as_of is not None else inp.newest_receipt()
        day = processing_date(F.lit(t).cast("long"), F.col("timezone"))
    days = F.broadcast(inp.agencies.select("agency", day.alias("day")))
    if fact_store:
        stored = read_facts(spark, fact_store)
        if processing_day is not None:
            stored = stored.filter(F.col("day") == F.lit(processing_day).cast("date"))
        source = stored.select(*delays.FACT_COLUMNS)
    else:
        source = inp.facts
    facts = delays.dedupe_facts(source.join(days, ["agency", "day"], "left_semi"))
    _write_daily(facts, store)
    out = read_daily(spark, store, "stop_mean_delay").join(
        days.withColumnRenamed("day", "date"), ["agency", "date"], "left_semi"
    )
    return out.select("agency", "stop_id", "date", "total_trips", "mean_delay")


def rollup_backfill(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Rebuild the three daily tables for every date with facts; return the agency rows."""
    store = _store(spark, "rollup_backfill", store)
    inp = Inputs(spark, root)
    _write_daily(delays.dedupe_facts(inp.facts), store)
    return read_daily(spark, store, "agency_mean_delay").select("agency", "date", "total_trips", "mean_delay", "std_delay")


def publish_timetable(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write the typed timetable per agency and its rejects; return the timetable."""
    store = _store(spark, "typed_stop_times", store)
    inp = Inputs(spark, root)
    overwrite_partitions(inp.stop_times, f"{store}/stop_times", ["agency"])
    overwrite_partitions(timetable.timetable_rejects(inp.tables.stop_times()), f"{store}/timetable_rejects", ["agency"])
    return read_store(spark, f"{store}/stop_times", inp.stop_times.schema).select(*timetable.STOP_TIME_KEY, "service_seconds", "arrival_time")


def quarantine_messages(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write log records that yield no usable ping to a quarantine table; return it."""
    store = _store(spark, "message_rejects", store)
    rejects = messages.message_rejects(Inputs(spark, root).messages)
    overwrite_partitions(rejects, f"{store}/message_rejects", ["topic"])
    return read_store(spark, f"{store}/message_rejects", rejects.schema).select("topic", "partition", "offset", "reason", "value")


def quarantine_unscheduled(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write unscheduled arrivals to a rejects table, log their count per agency; return them."""
    store = _store(spark, "unscheduled_arrivals", store)
    rejects = delays.unscheduled_arrivals(Inputs(spark, root).scheduled)
    overwrite_partitions(rejects, f"{store}/unscheduled_arrivals", ["agency", "day"])
    out = read_store(spark, f"{store}/unscheduled_arrivals", rejects.schema)
    for row in out.groupBy("agency").count().collect():
        log.warning("unscheduled arrivals: agency=%s count=%d", row["agency"], row["count"])
    return out.select(*delays.ARRIVAL_COLUMNS)


def save_high_water_marks(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Append the merged next positions (job type ``batch_job``) to ``offset_marks``."""
    store = _store(spark, "high_water_marks", store)
    inp = Inputs(spark, root)
    marks = offsets.high_water_marks(inp.messages, saved_marks(spark, inp, store))
    offsets.as_marks(marks, F.current_timestamp()).write.mode("append").parquet(f"{store}/offset_marks")
    saved = read_store(spark, f"{store}/offset_marks", MARK_SCHEMA)
    return saved.groupBy(*PARTITION_KEY).agg(F.max("next_offset").alias("next_offset"))


def publish_canonical_json(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write every ping as the producer's JSON entity to a folder per topic; return them."""
    store = _store(spark, "canonical_messages_json", store)
    p = Inputs(spark, root).pings
    out = p.select(*messages.RECORD_KEY, messages.canonical_json(p).alias("value"))
    overwrite_partitions(out, f"{store}/messages", ["topic"])
    return read_store(spark, f"{store}/messages", out.schema).select(*messages.RECORD_KEY, "value")


# Reference statement (DuckDB) for one run of the daily job with its default
# date: each agency's stop rows (``{stop_daily}``) of the day before the local
# date at the newest receipt time of the log.
DAILY_ROLLUP_JOB_SQL = r"""
SELECT d.agency, d.stop_id, d.date, d.total_trips, d.mean_delay
FROM ({stop_daily}) d JOIN agencies a ON a.agency = d.agency
WHERE d.date = CAST(timezone(a.timezone, to_timestamp((SELECT CAST(epoch(max("timestamp")) AS BIGINT)
                                                       FROM position_messages))) AS DATE) - 1
"""
