"""Readers for the raw feed tables kept as Parquet.

The three feeds are stored one row per raw line:

* ``fine_lines``      (seq, received, file, line_no, line) - fine report files
* ``weather_lines``   (seq, received, file, line_no, line) - daily weather files
* ``gazetteer_lines`` (line)                               - the street gazetteer file

``seq`` is the arrival order of a line and ``received`` its arrival time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("fine_lines", "weather_lines", "gazetteer_lines")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def fine_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fine_lines")


def weather_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weather_lines")


def gazetteer_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "gazetteer_lines")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    Large inputs already scan as many splits and are left alone; a small table stored as one
    row group would otherwise be parsed by one task. Hash partitioning on ``key`` keeps the
    result deterministic if a task is retried.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, key)
    return df
