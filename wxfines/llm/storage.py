"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from wxfines.session import checkpoint_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A path for one job's files, under the shared checkpoint folder; nothing is there yet."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a table and read it again.

    It is then computed once, however often it is read, and outlives the executors that made it.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
