"""Streaming sources of position records.

The message log is read with the Kafka source where the connector is
installed, or as a folder of archived log files (same columns) otherwise.
Both give the columns of the ``position_messages`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.sources.tables import SCHEMAS, table_path


def log_files_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Archived log files (Parquet, ``position_messages`` layout) as a stream."""
    r = spark.readStream.schema(SCHEMAS["position_messages"])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def kafka_stream(spark: SparkSession, servers: str, topics: list[str], starting: str = "latest") -> DataFrame:
    """Position topics read with the Kafka source; expired offsets are tolerated."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting)
        .option("failOnDataLoss", "false")
        .load()
        .select("topic", "partition", "offset", "timestamp", "timestampType", "key", "value")
    )


def table_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ``position_messages`` table of a table root read as a stream.

    The table may be a folder of files (streamed as it grows) or one file.
    """
    path = table_path(root, "position_messages")
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    r = spark.readStream.schema(SCHEMAS["position_messages"])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(hp).isDirectory():
        return r.parquet(path)
    return r.option("pathGlobFilter", "position_messages.parquet").parquet(root.rstrip("/"))


def kafka_batch(spark: SparkSession, servers: str, topics: list[str], starting_offsets: str = "earliest") -> DataFrame:
    """A bounded read of position topics from saved offsets (JSON per partition) to the latest."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", "latest")
        .load()
        .select("topic", "partition", "offset", "timestamp", "timestampType", "key", "value")
    )
