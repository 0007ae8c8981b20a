"""Feed directories: delimited text files read as numbered lines.

A feed directory holds UTF-8 text files, one header line each, fields separated by ';' with no
quoting. Jobs need each line's file and position (sampling counts lines per file, and later
lines overwrite earlier weather), which a plain text scan does not keep. ``read_feed_dir``
recovers them without sending a whole file to one task: each file split is counted, the counts
are turned into per-file offsets over the (few) splits, and every line gets offset + position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), True),
    ]
)


def number_lines(raw: DataFrame) -> DataFrame:
    """Add ``file`` and ``line_no`` to lines as a text scan reads them, with the file (``_path``) and file split (``_block``) they are from."""
    # Rows of one file split are read by one task, in order, with consecutive ids.
    raw = raw.withColumn("_row_id", F.monotonically_increasing_id())
    blocks = raw.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row_id").alias("_first_id")
    )
    per_file = Window.partitionBy("_path").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocks.select(
        "_path", "_block", "_first_id",
        F.coalesce(F.sum("_n").over(per_file), F.lit(0)).alias("_offset"),
    )
    line_no = (F.col("_offset") + F.col("_row_id") - F.col("_first_id")).cast("int")
    # Paths come encoded as in a URL, but with a plain plus sign.
    name = F.url_decode(F.replace(F.element_at(F.split("_path", "/"), -1), F.lit("+"), F.lit("%2B")))
    return raw.join(offsets, ["_path", "_block"]).withColumn("line_no", line_no).withColumn("file", name)


def read_feed_dir(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Every line of every file under ``path`` as (file, line_no, line); line 0 is the header.

    ``file`` is the file name without its folder. A missing or empty folder gives no rows.
    """
    try:
        raw = (
            spark.read.option("pathGlobFilter", glob)
            .option("lineSep", "\n")
            .text(path)
            .select(
                F.col("value").alias("line"),
                F.col("_metadata.file_path").alias("_path"),
                F.col("_metadata.file_block_start").alias("_block"),
            )
        )
    except Exception as exc:  # a missing folder is an empty feed
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], LINES_SCHEMA)
        raise
    return number_lines(raw).select("file", "line_no", "line")


def scan_feed_lines(lines: DataFrame) -> DataFrame:
    """Data lines of feed files as (file, line_no, value): header line 0 left out, empty lines
    kept, text untrimmed. A line delivered twice (same file, line_no and text) appears once."""
    return (
        lines.where(F.col("line_no") >= 1)
        .select("file", "line_no", F.col("line").alias("value"))
        .distinct()
    )
