"""The stored history of vehicle tracks, kept up to date by incremental runs.

Under the store are the valid pings by agency and day of their fix, and the tracks by
agency and day of their start.  A run adds its pings, finds what they alter (see
``headway.operators.history``), and writes the days concerned anew.  A published list
names the version of every day, so readers see all of a run's changes or none.  Days are
counted from 1970-01-01 in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import history, pings
from headway.operators.tracking import TRACK, TTL_S
from headway.plans import jobs
from headway.plans.inputs import Inputs
from headway.sources.store import checkpointed, overwrite_partitions, read_store, run_dir
from headway.sources.versions import publish, published

DAY = ["agency", "day"]
DAY_S = 86_400
VERSIONS = "agency string, day long, version string"
_SUMMARY = "vehicle_id string, track_start long, last_ts long, accepted long, jitter long, jump long, stale long, last_ping long"
TRACKS = f"{_SUMMARY}, version string, agency string, day long"
CHANGES = f"agency string, {_SUMMARY}, change string, run_id string"
PINGS = (
    "topic string, partition int, offset long, vehicle_id string, timestamp long, lat double, lon double, speed double, "
    "bearing double, trip_id string, route_id string, agency string, day long, run_id string"
)


def _day(at: str) -> Column:
    return F.floor(F.col(at) / DAY_S).alias("day")


def read_tracks(spark: SparkSession, store: str) -> DataFrame:
    """The stored tracks (none before the first run)."""
    folder = f"{store.rstrip('/')}/track_history"
    current = published(spark, f"{folder}/versions", VERSIONS)
    return read_store(spark, f"{folder}/tracks", TRACKS).join(current, ["version", *DAY], "left_semi").drop("version")


def track_history_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Bring the stored track history up to date with the log; return the tracks that changed.

    A new store first takes in all records before the saved read positions, and these
    changes aren't returned.  ``change`` is ``added``, ``changed`` or ``removed``; a
    removed track has its old values.  After a stop, the next call resumes the same
    records and returns their changes.
    """
    store = store.rstrip("/") if store else run_dir(spark, "track_history_refresh")
    folder = f"{store}/track_history"  # with read positions of its own
    inp = Inputs(spark, root)
    planned, left = jobs.planned_runs(spark, inp, folder)
    past = jobs.earlier_ranges(planned)
    if past:
        _take_in(inp, past, store)
        jobs.earlier_ranges_done(spark, planned, folder)
    done = []
    for ranges in left:
        done.append(_take_in(inp, ranges, store))
        jobs.save_positions(spark, ranges, folder)
    changes = read_store(spark, f"{folder}/changes", CHANGES).filter(F.col("run_id").isin(done))
    return changes.select(*TRACK, "change", *history.SUMMARY)


def _take_in(inp: Inputs, ranges: list, store: str) -> str:
    """Add the records in ``ranges`` to the history; return the run's id.  A run that was published changes nothing."""
    spark, rid, folder = inp.spark, jobs.run_id(ranges), f"{store}/track_history"
    versions = published(spark, f"{folder}/versions", VERSIONS)
    if not versions.filter(F.col("version") == rid).isEmpty():
        return rid
    run = F.lit(rid).alias("run_id")
    valid = pings.valid_pings(jobs.pings_in(inp, ranges, folder))
    overwrite_partitions(valid.select("*", _day("timestamp"), run), f"{folder}/pings", [*DAY, "run_id"])
    stored = read_store(spark, f"{folder}/pings", PINGS)
    new = stored.filter(F.col("run_id") == rid)
    first = new.agg(F.min("timestamp")).first()[0]
    if first is None:
        return rid

    near = first - 2 * TTL_S  # earlier tracks end too soon to be altered
    tracks = read_tracks(spark, store).filter((F.col("day") >= near // DAY_S) & (F.col("track_start") >= near))
    reaches = checkpointed(history.altered_reaches(new, tracks))
    spanned = F.explode(F.sequence(_day("from_ts"), _day("until_ts"))).alias("day")
    days = [r["day"] for r in reaches.select(spanned).distinct().collect()]  # so that the scan opens only these
    changes = history.track_changes(tracks.filter(F.col("day").isin(days)), stored.filter(F.col("day").isin(days)), reaches)
    overwrite_partitions(changes.select("*", run), f"{folder}/changes", ["run_id"])

    changes = read_store(spark, f"{folder}/changes", CHANGES).filter(F.col("run_id") == rid).withColumn("day", _day("track_start"))
    touched = changes.select(*DAY).distinct()
    kept = read_tracks(spark, store).join(touched, DAY, "left_semi").join(changes, TRACK, "left_anti")
    now = kept.unionByName(changes.filter("change != 'removed'").select(*kept.columns))
    version = F.lit(rid).alias("version")
    overwrite_partitions(now.select("*", version), f"{folder}/tracks", ["version", *DAY])
    publish(versions.join(touched, DAY, "left_anti").unionByName(touched.select("*", version)), f"{folder}/versions")
    return rid
