"""Text files that keep arriving in a folder, taken in as a feed table.

Each micro-batch holds whole files. Their lines are numbered, put in order of arrival and written to a batch folder of
the table, which every job reads like any other feed table. A small table beside it lists the files taken in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from wxfines.sources.feeds import number_lines
from wxfines.sources.sinks import is_complete, write_table

FILES_SCHEMA = "path string, number long, received timestamp, batch_id long"
# A line's seq is the number of its file times this, plus its line number, which is an int.
LINES_PER_FILE = 1 << 31
MAX_FILE_AGE = "36500d"


def _files_before(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    try:
        return spark.read.schema(FILES_SCHEMA).parquet(folder).where(F.col("batch_id") < batch_id)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FILES_SCHEMA)


def start_ingest(
    spark: SparkSession,
    folder: str,
    table: str,
    progress: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Take in the text files of ``folder`` as they arrive, as lines (seq, received, file, line_no, line) in ``table``.

    Lines end at LF, CR or CRLF and are otherwise unchanged; line 0 is the header. ``received`` is the time the file was last
    written, or that of the file taken in before it if that is later, so it never falls as ``seq`` rises. Files of the
    same time are ordered by path. An empty file has no lines.

    Put a file into the folder complete, by a move: a path is read once, and what is added to it later is not seen.
    ``progress`` keeps what has been read and the list of files, so that a restart loses and repeats no line. By default the
    query ends when all files are taken in; ``trigger`` is for instance ``{"processingTime": "1 minute"}``.
    """
    files_table = os.path.join(progress, "files")

    def take_in(batch: DataFrame, batch_id: int) -> None:
        written = os.path.join(table, f"batch_id={batch_id}")
        if is_complete(spark, written):
            return
        last = _files_before(spark, files_table, batch_id).agg(F.max("number"), F.max("received")).first()
        first_number = 0 if last[0] is None else last[0] + 1
        arrival = Window.orderBy("_modified", "_path")
        files = batch.groupBy("_path").agg(F.max("_modified").alias("_modified")).select(
            F.col("_path").alias("path"),
            (F.row_number().over(arrival) - 1 + F.lit(first_number)).cast("long").alias("number"),
            F.greatest("_modified", F.lit(last[1]).cast("timestamp")).alias("received"),
        )
        listed = write_table(files, os.path.join(files_table, f"batch_id={batch_id}"))
        known = spark.read.schema("path string, number long, received timestamp").parquet(listed)
        lines = number_lines(batch).join(known, F.col("_path") == F.col("path"))
        seq = F.col("number") * F.lit(LINES_PER_FILE) + F.col("line_no")
        write_table(lines.select(seq.alias("seq"), "received", "file", "line_no", "line"), written)

    # By default, files much older than the newest one read would be passed over.
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.text(folder).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_modified"),
    )
    return (
        lines.writeStream.foreachBatch(take_in)
        .option("checkpointLocation", os.path.join(progress, "stream"))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
