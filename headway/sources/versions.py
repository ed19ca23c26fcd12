"""Tables whose readers see one version or the next, never a mixture.

New data goes to folders of its own first.  A small pointer file then names what
counts, and is replaced in one step; a job that stops earlier leaves readers on the
version before.  One writer at a time is assumed.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from headway.sources.store import exists

POINTER = "_current"


def set_pointer(spark: SparkSession, folder: str, value: Any) -> None:
    """Make the folder's pointer hold ``value`` (anything JSON can hold), in one step."""
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    target, written = hadoop.Path(f"{folder}/{POINTER}"), hadoop.Path(f"{folder}/_{uuid.uuid4().hex}")
    stream = written.getFileSystem(conf).create(written)
    stream.write(bytearray(json.dumps(value).encode()))
    stream.close()
    options = getattr(hadoop, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(options, 1)
    how[0] = options.OVERWRITE
    files = hadoop.FileContext.getFileContext(target.getFileSystem(conf).getUri(), conf)
    files.rename(files.makeQualified(written), files.makeQualified(target), how)


def pointer(spark: SparkSession, folder: str) -> Any:
    """What the folder's pointer holds, or None before the first version."""
    path = f"{folder}/{POINTER}"
    if not exists(spark, path):
        return None
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(p)
    text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return json.loads(text)


def publish(table: DataFrame, folder: str) -> None:
    """Replace the table in ``folder`` as a whole; meant for small tables, such as lists of what other folders hold."""
    version = uuid.uuid4().hex
    table.coalesce(1).write.parquet(f"{folder}/{version}")
    set_pointer(table.sparkSession, folder, version)


def published(spark: SparkSession, folder: str, schema: T.StructType | str) -> DataFrame:
    """The newest published version of a table; empty before the first."""
    version = pointer(spark, folder)
    return spark.createDataFrame([], schema) if version is None else spark.read.schema(schema).parquet(f"{folder}/{version}")
