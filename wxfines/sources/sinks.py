"""Writers for tables and published record feeds.

Records are (key, value) pairs. The tested transport is a folder of Parquet files; a Kafka
topic can be named instead (``kafka:<topic>``) when the Kafka connector is on the classpath.
File output is idempotent (a rerun overwrites its own folder); topic output is at-least-once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Folders written by this process, which may remove them again.
_written: set[str] = set()


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> str:
    """Write ``df`` as Parquet at ``path`` and return the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _written.add(path)
    return path


def _at(spark: SparkSession, path: str):
    """The file system that ``path`` belongs to, and the path in its terms."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written at ``path`` to its end."""
    files, marker = _at(spark, os.path.join(path, "_SUCCESS"))
    return files.exists(marker)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies in a folder; none if there is no such folder."""
    files, folder = _at(spark, path)
    return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []


def remove_own(spark: SparkSession, path: str) -> bool:
    """Remove a table if this process has written it; anything else stays."""
    if path not in _written:
        return False
    files, folder = _at(spark, path)
    _written.discard(path)
    return files.delete(folder, True)


def publish(records: DataFrame, sink: str, kafka_options: dict | None = None,
            order_by: list[str] | None = None) -> str:
    """Publish records with ``key`` and ``value`` columns (other columns are kept in files).

    ``sink`` is a folder path, or ``kafka:<topic>``. With ``order_by``, records of one key are
    written in that order within their partition, so a consumer sees a key's updates in order.
    """
    if order_by:
        records = records.repartition("key").sortWithinPartitions("key", *order_by)
    if sink.startswith("kafka:"):
        topic = sink[len("kafka:"):]
        (
            records.select(F.col("key").cast("string"), F.col("value").cast("string"))
            .write.format("kafka")
            .options(**(kafka_options or {}))
            .option("topic", topic)
            .save()
        )
        return sink
    return write_table(records, sink)
