"""Alerts on late routes, kept right on a stream of position records.

Each micro-batch stores its delay facts and then makes the alerts of just the agency
days that it touched anew, from all their facts.  Records that come late thus extend,
join, split or remove earlier alerts.  A published list names the version of every day:
readers see a micro-batch as a whole, and one that is replayed changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import alerts, delays
from headway.plans.inputs import Inputs
from headway.sources.store import overwrite_partitions, read_store, run_dir
from headway.sources.versions import publish, published
from headway.streaming.delays import write_batch_facts
from headway.streaming.sources import table_stream

DAY = ["agency", "day"]
VERSIONS = "agency string, day date, version string"


def update_alerts(batch: DataFrame, batch_id: int, inp: Inputs, store: str, late_s: int, pause_s: int) -> None:
    """Store the facts of one micro-batch, and the alerts of the days that it touched."""
    spark, version = inp.spark, str(batch_id)
    versions = published(spark, f"{store}/alert_versions", VERSIONS)
    if not versions.filter(F.col("version") == version).isEmpty():
        return
    write_batch_facts(batch, batch_id, inp, store)
    facts = read_store(spark, f"{store}/stop_delays", delays.STORED_FACT_SCHEMA)
    touched = facts.filter(F.col("run_id") == version).select(*DAY).distinct()
    pieces = alerts.alert_pieces(delays.dedupe_facts(facts.join(touched, DAY, "left_semi")), late_s, pause_s)
    overwrite_partitions(pieces.withColumn("version", F.lit(version)), f"{store}/alert_pieces", ["version", *DAY])
    now = touched.withColumn("version", F.lit(version))
    publish(versions.join(touched, DAY, "left_anti").unionByName(now), f"{store}/alert_versions")


def read_alerts(spark: SparkSession, store: str, pause_s: int = alerts.PAUSE_S) -> DataFrame:
    """All alerts as of the newest complete micro-batch; one still going on has the end it has reached."""
    current = published(spark, f"{store}/alert_versions", VERSIONS)
    pieces = read_store(spark, f"{store}/alert_pieces", f"{alerts.PIECES}, version string")
    return alerts.joined_alerts(pieces.join(current, ["version", *DAY], "left_semi"), pause_s)


def run_alerts(
    spark: SparkSession, records: DataFrame, root: str, store: str, late_s: int = alerts.LATE_S, pause_s: int = alerts.PAUSE_S,
    trigger: dict | None = None,
):
    """Keep the alerts under ``store`` up to date with the stream.

    With the default trigger every available record is processed and the call returns
    when done; with another, such as ``{"processingTime": "1 minute"}``, the started
    query is returned.
    """
    inp = Inputs(spark, root)
    q = (
        records.writeStream.foreachBatch(lambda df, n: update_alerts(df, n, inp, store, late_s, pause_s))
        .option("checkpointLocation", f"{store}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    if trigger is None:
        q.awaitTermination()
    return q


def delay_alerts(
    spark: SparkSession, root: str, late_s: int = alerts.LATE_S, pause_s: int = alerts.PAUSE_S, store: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the log and return the alerts: when each route's arrivals ran at least ``late_s`` seconds late, and how badly."""
    store = store.rstrip("/") if store else run_dir(spark, "delay_alerts")
    run_alerts(spark, table_stream(spark, root, max_files_per_trigger), root, store, late_s, pause_s)
    return read_alerts(spark, store, pause_s)
