"""Which offsets each file of an archived log holds.

An incremental run needs a small part of an archive that grows without end.  The
index has one row per file and topic partition, with the least and greatest offset.
It is kept under the store of the job and extended by the files that are new, so
a run finds the log's ends without reading it and opens only files with records it
wants.  Files of a log are added, never changed.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.sources.offsets import PARTITION_KEY
from headway.sources.tables import SCHEMAS
from headway.sources.versions import publish, published

INDEX = "file string, topic string, partition int, least long, greatest long"


def _read(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["position_messages"]).parquet(*paths)


def _plain(file: str) -> str:
    """A file's address as readers take it; Spark's listing and its metadata spell it differently."""
    return unquote(file).replace(":///", ":/")


def file_index(spark: SparkSession, log: str, store: str) -> DataFrame:
    """The index of the log in the folder or file ``log``, brought up to date; only offsets of new files are read."""
    folder = f"{store}/log_files"
    index = published(spark, folder, INDEX)
    known = {_plain(r["file"]) for r in index.select("file").distinct().toLocalIterator()}
    new = [f for f in map(_plain, _read(spark, log).inputFiles()) if f not in known]
    if new:
        ends = _read(spark, *new).groupBy(F.col("_metadata.file_path").alias("file"), *PARTITION_KEY).agg(
            F.min("offset").alias("least"), F.max("offset").alias("greatest")
        )
        publish(index.unionByName(ends), folder)
        index = published(spark, folder, INDEX)
    return index


def log_ends(index: DataFrame) -> DataFrame:
    """``(topic, partition, offset)`` of the first and last record of each file, enough to tell what a log holds."""
    return index.select(*PARTITION_KEY, F.explode(F.array("least", "greatest")).alias("offset"))


def records_in(spark: SparkSession, index: DataFrame, ranges: list) -> DataFrame:
    """The records of all files that hold some of the collected ranges of offsets, read from those files alone."""
    wanted = spark.createDataFrame(
        [(r["topic"], r["partition"], r["start_offset"], r["end_offset"]) for r in ranges if r["end_offset"] > r["start_offset"]],
        "topic string, partition int, start_offset long, end_offset long",
    )
    met = index.join(wanted, PARTITION_KEY).filter("greatest >= start_offset and least < end_offset")
    files = [_plain(r["file"]) for r in met.select("file").distinct().collect()]
    return _read(spark, *files) if files else spark.createDataFrame([], SCHEMAS["position_messages"])
