"""Where jobs keep their outputs, and how partitioned outputs are replaced.

Stores live under a root folder given by the caller.  When none is given, the
folder named by the session's ``spark.checkpoint.dir`` (the cluster's shared
folder) is used, so that every executor can read what another wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, else its warehouse folder.

    Both are locations a cluster names for data every executor can reach.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir")
    return d.rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the path's own file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def run_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh folder for one run of a job, under ``root`` or the shared folder."""
    base = (root or f"{shared_dir(spark)}/headway").rstrip("/")
    return f"{base}/{job}/{uuid.uuid4().hex}"


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` partitioned by the given columns, replacing only the partitions it holds.

    Small partitions are gathered in one task each and large ones split over
    several, by their measured size.  Reruns that produce the same partitions
    replace them instead of appending a second copy.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_store(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A stored table with its declared schema; empty when no run has written a row of it."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder, cutting its lineage."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def append_new_keys_jdbc(df: DataFrame, url: str, table: str, keys: list[str], properties: dict) -> None:
    """Append rows to a database table, skipping keys it already holds.

    For summary tables kept in a database: a rerun of a date adds nothing
    twice.  Only the key columns of the existing rows within the dates being
    written are read (the date filter is pushed to the database).
    """
    from pyspark.sql import functions as F

    spark = df.sparkSession
    dates = [r[0] for r in df.select("date").distinct().collect()]
    existing = spark.read.jdbc(url, table, properties=properties).select(*keys)
    if dates:
        existing = existing.filter(F.col("date").isin(dates))
    df.join(existing, keys, "left_anti").write.mode("append").jdbc(url, table, properties=properties)
