"""End-to-end batch jobs: each reads the feed tables, writes its outputs, and returns them.

Outputs go under one folder per run. Written tables are read back for the caller, which also
cuts the lineage: later reports read the files instead of recomputing the job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxfines.operators import fines as fine_ops
from wxfines.operators import gazetteer as gaz_ops
from wxfines.operators import weather as wx_ops
from wxfines.operators.enrich import (
    ENRICHED_COLUMNS, Enrichment, accepted_from_validated, build_enrichment, publish_records,
    validate_fines,
)
from wxfines.sources.sinks import publish, write_table


def enrichment_job(
    spark: SparkSession,
    fine_lines: DataFrame,
    weather_lines: DataFrame,
    gazetteer_lines: DataFrame,
    out_dir: str,
    messages_sink: str | None = None,
    sink_options: dict | None = None,
    emit_empty: bool = True,
    tz: str = "UTC",
    run: Enrichment | None = None,
    validated: DataFrame | None = None,
) -> dict[str, str]:
    """Validate all three feeds, enrich every accepted fine and publish its message.

    Writes under ``out_dir``: ``rejects/fines``, ``rejects/weather``, ``rejects/gazetteer``
    (bad lines with a reason, kept for review), ``enriched`` (one row per accepted fine) and
    ``messages`` (or the given sink; ``sink_options`` name a topic's brokers). Returns the paths written. ``run`` is an enrichment of
    the same feeds built earlier in the session, reused instead of rebuilt, and ``validated``
    its validated fine table.

    The fine lines are parsed once: the validated table (``validated/status=...``) feeds both
    the quarantine and the enrichment, which reads only the columns it needs.
    """
    paths = {
        "fine_rejects": os.path.join(out_dir, "rejects", "fines"),
        "weather_rejects": os.path.join(out_dir, "rejects", "weather"),
        "gazetteer_rejects": os.path.join(out_dir, "rejects", "gazetteer"),
        "enriched": os.path.join(out_dir, "enriched"),
        "messages": messages_sink or os.path.join(out_dir, "messages"),
    }
    if validated is None:
        validated = write_validated_fines(spark, fine_lines, os.path.join(out_dir, "validated"), tz)
    write_table(
        validated.where(F.col("status") == "rejected").select(
            "seq", "file", "line_no", "line", F.col("error").alias("reason")
        ),
        paths["fine_rejects"],
    )
    write_table(wx_ops.weather_rejects(weather_lines), paths["weather_rejects"])
    write_table(gaz_ops.gazetteer_rejects(gazetteer_lines), paths["gazetteer_rejects"])
    if run is None:
        run = build_enrichment(
            fine_lines, weather_lines, gazetteer_lines, tz=tz,
            accepted=accepted_from_validated(validated),
        )
    write_table(enriched_table(run), paths["enriched"])
    enriched = spark.read.parquet(paths["enriched"])
    publish(publish_records(enriched, emit_empty), paths["messages"], sink_options)
    return paths


def write_validated_fines(spark: SparkSession, fine_lines: DataFrame, path: str,
                          tz: str = "UTC") -> DataFrame:
    """Parse every fine data line once and write it, partitioned by status; return the table."""
    validated = validate_fines(fine_lines, tz)
    write_table(validated, path, partition_by=["status"])
    return spark.read.schema(validated.schema).parquet(path)


def enriched_table(run: Enrichment) -> DataFrame:
    """The stored form of enriched fines: message fields, status, and the lookup key."""
    return run.wide.select(*ENRICHED_COLUMNS, "key", "weather_seq", "event_date")


def fine_feed_job(lines: DataFrame, sink: str, n: int = 500,
                  sink_options: dict | None = None) -> str:
    """Publish every n-th data line of each fine report file, trimmed, with key ''."""
    return publish(fine_ops.fine_feed_records(lines, n), sink, sink_options)


def weather_feed_job(lines: DataFrame, sink: str, rejects_dir: str,
                     sink_options: dict | None = None) -> str:
    """Publish one keyed record per postal code of each weather line, in seq order per key;
    lines of ten or eleven fields go to ``rejects_dir``."""
    arity = wx_ops.filter_weather_arity(lines).where(F.col("error").isNotNull())
    write_table(
        arity.select("seq", "file", "line_no", "line", F.col("error").alias("reason")), rejects_dir
    )
    records = wx_ops.weather_feed_records(lines).select("seq", "received", "code_pos", "key", "value")
    return publish(records, sink, sink_options, order_by=["seq", "code_pos"])


def dedupe_job(lines: DataFrame, out_dir: str) -> str:
    """Write the fine table with each repeated delivery reduced to its first arrival."""
    return write_table(fine_ops.dedupe_fine_deliveries(lines), out_dir)
