"""Live fleet tracking on a stream: stored state per vehicle, exact under late data.

Each micro-batch's valid pings are added to a store of recent pings.  Per vehicle, the
gate is then run again only from the latest track start at or before its oldest new
ping: track starts and decisions before it depend on earlier pings only (see
``headway.operators.tracking``), so the state is exactly what a run over the whole table
would give.  This is the gate of the batch queries: no task holds all pings of a
vehicle, however many one micro-batch brings, as when a stream starts on a long log.

Pings and track starts are kept for about ``horizon_s`` before a vehicle's newest fix,
and of the tracks before that the newest named trip and route.  A ping older than what
is kept marks its vehicle, and the states of marked vehicles are taken from the log
itself whenever they change, so a ping may arrive any time late; only vehicles with
such pings pay for it.

The state row of every vehicle touched by a micro-batch is published to a
changelog table, partitioned by batch id.  The state table that a live map polls is
a snapshot of all vehicles with the few batches since on top; a pointer, replaced
once a batch is complete, names both.  A poll thus reads as much after ten
thousand micro-batches as after ten, and never half a batch.  The recent pings are
stored in the same way.

A micro-batch that is replayed after a restart is left out if the pointer names it, and
else done anew from the state before it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.operators import pings as ping_ops
from headway.operators import tracking
from headway.sources import messages
from headway.sources.store import read_store, run_dir
from headway.sources.versions import pointer, set_pointer
from headway.streaming.sources import table_stream

HORIZON_S = 12 * 3600
#: Micro-batches that may lie on top of a snapshot of all vehicles before a new one is made.
MOST_CHANGES = 16

PINGS = (
    "agency string, topic string, partition int, offset long, vehicle_id string, timestamp long, lat double, lon double, "
    "speed double, bearing double, trip_id string, route_id string"
)

TRAIL_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("timestamp", T.LongType()),
            T.StructField("lat", T.DoubleType()),
            T.StructField("lon", T.DoubleType()),
        ]
    )
)

OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("agency", T.StringType()),
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("track_start", T.LongType()),
        T.StructField("expires_at", T.LongType()),
        T.StructField("last_timestamp", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("trail", TRAIL_TYPE),
        T.StructField("speed", T.DoubleType()),
        T.StructField("bearing", T.DoubleType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("late_pings", T.LongType()),
    ]
)

STATE_COLUMNS = [f.name for f in OUTPUT_SCHEMA.fields if f.name != "late_pings"]

_TRACK_TYPE = T.StructType(
    [
        T.StructField("track_start", T.LongType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("trip_ts", T.LongType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("route_ts", T.LongType()),
    ]
)

#: With what the next micro-batch needs: the recent tracks (the entry without a start sums up
#: those before), and the time before which pings are no longer kept (null if all are).
STORED_SCHEMA = T.StructType(
    [
        *OUTPUT_SCHEMA.fields,
        T.StructField("tracks", T.ArrayType(_TRACK_TYPE)),
        T.StructField("kept_from", T.LongType()),
    ]
)


def altered(new: DataFrame, known: DataFrame, ttl_s: int = tracking.TTL_S) -> DataFrame:
    """One row per vehicle with ``new`` pings: ``_from``, the track start from which they can alter it, and what is known of it.

    ``known`` has the states (``STORED_SCHEMA``) before these pings.
    """
    vehicle = tracking.VEHICLE
    touched = new.join(known.select(*vehicle, "kept_from"), vehicle, "left").groupBy(*vehicle).agg(
        F.min("timestamp").alias("_first"), F.count_if(F.col("timestamp") < F.col("kept_from")).alias("_late")
    )
    first = F.col("_first")
    start = F.array_max(F.transform(F.filter("tracks", lambda t: t["track_start"] <= first), lambda t: t["track_start"]))
    return touched.join(known.select(*vehicle, "tracks", "kept_from", "late_pings"), vehicle, "left").select(
        *vehicle, "tracks", "kept_from", (F.coalesce("late_pings", F.lit(0)) + F.col("_late")).alias("late_pings"),
        F.when(first - start < ttl_s, start).otherwise(first).alias("_from"),
    )


def advance(pings: DataFrame, reach: DataFrame, horizon_s: int = HORIZON_S, ttl_s: int = tracking.TTL_S) -> DataFrame:
    """The new states (``STORED_SCHEMA``) of the vehicles in ``reach`` (see ``altered``), from all pings that are kept."""
    vehicle = tracking.VEHICLE
    oldest = F.lit(reach.agg(F.min("_from")).first()[0])  # so that the scan can skip what is older
    redo = pings.filter(F.col("timestamp") >= oldest).join(reach.select(*vehicle, "_from"), vehicle)
    redone = tracking.track_states(tracking.movement_gate(redo.filter(F.col("timestamp") >= F.col("_from")).drop("_from"), ttl_s))
    before = reach.select(*vehicle, "_from", F.explode("tracks").alias("t")).select(*vehicle, "_from", "t.*")
    before = before.filter(F.col("track_start").isNull() | (F.col("track_start") < F.col("_from"))).drop("_from")

    newest = F.max("last_timestamp").over(Window.partitionBy(*vehicle))
    tracks = redone.unionByName(before, allowMissingColumns=True).withColumn(
        "_old", F.coalesce(F.col("track_start") < newest - horizon_s - ttl_s, F.lit(True))
    )
    old = lambda c: F.when(F.col("_old"), F.col(c))
    states = tracking.vehicle_states(
        tracks,
        F.collect_list(F.when(~F.col("_old"), F.struct(*_TRACK_TYPE.names))).alias("_recent"),
        F.struct(
            F.lit(None).cast("long").alias("track_start"),
            F.max_by("trip_id", old("trip_ts")).alias("trip_id"), F.max(old("trip_ts")).alias("trip_ts"),
            F.max_by("route_id", old("route_ts")).alias("route_id"), F.max(old("route_ts")).alias("route_ts"),
        ).alias("_prior"),
        F.max(old("track_start")).isNotNull().alias("_cut"),
        ttl_s=ttl_s,
    )
    kept_from = F.greatest("kept_from", F.when(F.col("_cut"), F.col("last_timestamp") - horizon_s))
    return states.join(reach.select(*vehicle, "kept_from", "late_pings"), vehicle).select(
        *STATE_COLUMNS, "late_pings", F.concat("_recent", F.array("_prior")).alias("tracks"), kept_from.alias("kept_from")
    )


def track_batch(new: DataFrame, batch_id: int, log: Callable[[], DataFrame], agencies: DataFrame, store: str,
                horizon_s: int = HORIZON_S) -> None:
    """Store one micro-batch's valid pings and publish the states they change; a replayed batch changes nothing."""
    spark = agencies.sparkSession
    head = _head(spark, store)
    if batch_id <= head["last"]:
        return
    new.write.mode("overwrite").parquet(f"{store}/pings/batch_id={batch_id}")
    fresh = _read_pings(spark, store, {"snapshot": None, "changes": [batch_id]})
    pings = _read_pings(spark, store, head | {"changes": [*head["changes"], batch_id]})
    reach = altered(fresh, _read_states(spark, store, head, STORED_SCHEMA)).persist()
    publish_states(advance(pings, reach, horizon_s), batch_id, log, agencies, store)
    reach.unpersist()


def publish_states(states: DataFrame, batch_id: int, log: Callable[[], DataFrame], agencies: DataFrame, store: str) -> None:
    """Add one micro-batch's changed states to the changelog and the state table; a replayed batch changes nothing."""
    spark = states.sparkSession
    head = _head(spark, store)
    if batch_id <= head["last"]:
        return
    states = states.persist()
    late = states.filter("late_pings > 0").select("agency", "vehicle_id", "late_pings")
    if not late.isEmpty():
        pings = ping_ops.valid_pings(messages.parse_position_messages(log(), agencies, distinct=False))
        gated = tracking.movement_gate(pings.join(late, tracking.VEHICLE, "left_semi"))
        mended = tracking.fleet_state(gated).join(late, tracking.VEHICLE)
        changed = states.filter("late_pings = 0").unionByName(mended, allowMissingColumns=True)
    else:
        changed = states
    changed.write.mode("overwrite").parquet(f"{store}/changelog/batch_id={batch_id}")
    states.unpersist()
    head = {"snapshot": head["snapshot"], "changes": [*head["changes"], batch_id], "last": batch_id}
    if len(head["changes"]) > MOST_CHANGES:
        _read_states(spark, store, head, STORED_SCHEMA).write.mode("overwrite").parquet(f"{store}/states/{batch_id}")
        kept = spark.read.schema(STORED_SCHEMA).parquet(f"{store}/states/{batch_id}").filter("late_pings = 0")
        recent = F.col("kept_from").isNull() | (F.col("timestamp") >= F.col("kept_from") - tracking.TTL_S)
        pings = _read_pings(spark, store, head).join(kept.select(*tracking.VEHICLE, "kept_from"), tracking.VEHICLE).filter(recent)
        pings.drop("kept_from").sort("timestamp").write.mode("overwrite").parquet(f"{store}/recent_pings/{batch_id}")
        head = {"snapshot": batch_id, "changes": [], "last": batch_id}
    set_pointer(spark, f"{store}/states", head)


def _head(spark: SparkSession, store: str) -> dict:
    """The snapshot and the micro-batches since that make up the state table, and the last batch published."""
    return pointer(spark, f"{store}/states") or {"snapshot": None, "changes": [], "last": -1}


def _read_pings(spark: SparkSession, store: str, head: dict) -> DataFrame:
    """The pings kept with a snapshot and those of the micro-batches since."""
    paths = [f"{store}/pings/batch_id={n}" for n in head["changes"]]
    if head["snapshot"] is not None:
        paths.append(f"{store}/recent_pings/{head['snapshot']}")
    return spark.read.schema(PINGS).parquet(*paths)


def _read_states(spark: SparkSession, store: str, head: dict, schema: T.StructType = OUTPUT_SCHEMA) -> DataFrame:
    """The newest state of each vehicle in a snapshot and the changes since."""
    parts = []
    if head["changes"]:
        changes = [f"{store}/changelog/batch_id={n}" for n in head["changes"]]
        numbered = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        parts.append(spark.read.schema(numbered).option("basePath", f"{store}/changelog").parquet(*changes))
    if head["snapshot"] is not None:
        snapshot = spark.read.schema(schema).parquet(f"{store}/states/{head['snapshot']}")
        parts.append(snapshot.withColumn("batch_id", F.lit(-1).cast("long")))
    if not parts:
        return spark.createDataFrame([], schema)
    newest = F.max_by(F.struct(*schema.names[2:]), F.col("batch_id"))
    return reduce(DataFrame.unionByName, parts).groupBy(*tracking.VEHICLE).agg(newest.alias("s")).select(*tracking.VEHICLE, "s.*")


def vehicle_states(spark: SparkSession, store: str) -> DataFrame:
    """The stored state of each vehicle, as of the newest complete micro-batch (none before the first)."""
    store = store.rstrip("/")
    return _read_states(spark, store, _head(spark, store)).select(*STATE_COLUMNS)


def read_changelog(spark: SparkSession, store: str) -> DataFrame:
    """All published states (none before the first micro-batch)."""
    schema = T.StructType([*OUTPUT_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    return read_store(spark, f"{store.rstrip('/')}/changelog", schema)


def current_states(changelog: DataFrame) -> DataFrame:
    """Newest published state per vehicle."""
    w = F.max_by(F.struct(*STATE_COLUMNS[2:]), F.col("batch_id"))
    return changelog.groupBy("agency", "vehicle_id").agg(w.alias("s")).select(
        "agency", "vehicle_id", *[F.col(f"s.{c}").alias(c) for c in STATE_COLUMNS[2:]]
    )


def run_tracking(spark: SparkSession, records: DataFrame, log: Callable[[], DataFrame], agencies: DataFrame, store: str,
                 checkpoint: str | None = None, horizon_s: int = HORIZON_S, trigger: dict | None = None):
    """Track the stream, publishing changed states per micro-batch.

    ``log`` gives the records so far as a table; it is read only for vehicles with
    pings that came more than ``horizon_s`` late.

    With the default trigger every available record is processed and the call
    returns when done; pass e.g. ``{"processingTime": "10 seconds"}`` to keep
    it running, in which case the started query is returned.
    """
    pings = ping_ops.valid_pings(messages.parse_position_messages(records, agencies, distinct=False))
    q = (
        pings.writeStream
        .foreachBatch(lambda df, bid: track_batch(df, bid, log, agencies, store, horizon_s))
        .option("checkpointLocation", checkpoint or f"{store}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    if trigger is None:
        q.awaitTermination()
    return q


def live_fleet_tracking(spark: SparkSession, root: str, store: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the log into per-vehicle states; return the final state per vehicle."""
    from headway.sources.tables import Tables

    store = store.rstrip("/") if store else run_dir(spark, "live_fleet_tracking")
    tables = Tables(spark, root)
    run_tracking(spark, table_stream(spark, root, max_files_per_trigger), tables.position_messages, tables.agencies(), store)
    return vehicle_states(spark, store)


def live_state_changelog(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The changelog of vehicle states published per micro-batch of the live stream."""
    store = store.rstrip("/") if store else run_dir(spark, "live_state_changelog")
    live_fleet_tracking(spark, root, store)
    return read_changelog(spark, store).select("batch_id", *STATE_COLUMNS, "late_pings")


def live_view_from_states(spark: SparkSession, root: str, store: str | None = None, as_of: int | None = None) -> DataFrame:
    """The live fleet view as a polling map needs it: from stored states, without reading the log.

    ``store`` is where a stream publishes its states; without one, the log is
    streamed into a new store first.  ``as_of`` defaults to each agency's newest
    accepted ping.
    """
    from headway.plans.inputs import Inputs

    if store is None:
        store = run_dir(spark, "live_view_from_states")
        live_fleet_tracking(spark, root, store)
    inp = Inputs(spark, root)
    states = vehicle_states(spark, store)
    newest = states.groupBy("agency").agg(F.max("last_timestamp").alias("_newest"))  # one row per agency
    at = F.col("_newest") if as_of is None else F.lit(as_of)
    live = tracking.active(states.join(F.broadcast(newest), "agency"), at).drop("_newest")
    return tracking.live_view(live, inp.catalogue, inp.agencies)
