"""The delay job on a stream of log records.

Each micro-batch is handled like one hourly run: first arrivals within the
batch, matched to the (static) timetable, with delays.  Facts are written
partitioned by ``agency``, ``day`` and ``run_id`` = the micro-batch id, with
dynamic partition overwrite, so a micro-batch replayed after a restart from
the checkpoint replaces its own output.  Repeats across micro-batches are
settled when the store is read (``dedupe_facts``), which makes the result
independent of how the stream was cut into batches.

First arrivals are not chosen inside the stream: a dedupe within a watermark
keeps the first record to *arrive*, not the earliest fix, and late records
arrive hours after their fix time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import delays
from headway.plans.inputs import Inputs
from headway.sources import messages
from headway.sources.store import overwrite_partitions, read_store, run_dir
from headway.streaming.sources import table_stream

FACT_PARTITIONS = ["agency", "day", "run_id"]


def write_batch_facts(batch: DataFrame, batch_id: int, inp: Inputs, store: str) -> None:
    """Facts and unscheduled arrivals of one micro-batch, replacing that batch's output."""
    pings = messages.parse_position_messages(batch, inp.agencies, distinct=False)
    scheduled = delays.scheduled_arrivals(delays.first_arrivals(pings), inp.stop_times).persist()
    tag = F.lit(str(batch_id)).alias("run_id")
    overwrite_partitions(delays.delay_facts(scheduled).select("*", tag), f"{store}/stop_delays", FACT_PARTITIONS)
    overwrite_partitions(
        delays.unscheduled_arrivals(scheduled).select("*", tag), f"{store}/unscheduled_arrivals", FACT_PARTITIONS
    )
    scheduled.unpersist()


def run_stop_delays(
    spark: SparkSession, records: DataFrame, root: str, store: str, checkpoint: str | None = None,
    trigger: dict | None = None,
):
    """Process the stream into the fact store, one write per micro-batch.

    With the default trigger every available record is processed and the call
    returns when done; pass e.g. ``{"processingTime": "1 minute"}`` to keep it
    running, in which case the started query is returned.
    """
    inp = Inputs(spark, root)
    q = (
        records.writeStream.foreachBatch(lambda df, bid: write_batch_facts(df, bid, inp, store))
        .option("checkpointLocation", checkpoint or f"{store}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    if trigger is None:
        q.awaitTermination()
    return q


def streaming_stop_delays(
    spark: SparkSession, root: str, store: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the log into the fact store; return the settled facts over all of it."""
    store = store.rstrip("/") if store else run_dir(spark, "streaming_stop_delays")
    run_stop_delays(spark, table_stream(spark, root, max_files_per_trigger), root, store)
    return delays.dedupe_facts(read_store(spark, f"{store}/stop_delays", delays.STORED_FACT_SCHEMA))
