"""Both feeds from files to messages: publish them as records, then consume the records as streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wxfines.operators import fines as fine_ops
from wxfines.operators import gazetteer as gaz_ops
from wxfines.plans.jobs import weather_feed_job
from wxfines.session import materialize
from wxfines.sources.sinks import is_complete, publish
from wxfines.streaming import consumer


def publish_feeds(spark: SparkSession, fine_lines: DataFrame, weather_lines: DataFrame, folder: str) -> tuple[str, str]:
    """Publish every fine line and every weather record under ``folder``; return the two folders.

    A feed that was published there before stays as it is, so its readers see each record once.
    """
    fines, weather = os.path.join(folder, "fines"), os.path.join(folder, "weather")
    if not is_complete(spark, weather):
        weather_feed_job(weather_lines, weather, os.path.join(folder, "weather_rejects"))
    if not is_complete(spark, fines):
        publish(fine_ops.fine_records(fine_lines), fines)
    return fines, weather


def start_replay(
    spark: SparkSession,
    base_dir: str,
    fine_lines: DataFrame,
    weather_lines: DataFrame,
    gazetteer_lines: DataFrame,
    trigger: dict | None = None,
    **options,
) -> tuple[consumer.StreamLayout, StreamingQuery]:
    """Publish both feeds and start the consumer on the records; return its folders and its handle.

    All weather is stored before the first fine is enriched, with the latest record for its key. A fine that was delivered again
    gives one message. Without ``trigger`` the query ends when all records are consumed; with one it
    goes on until the caller stops it. Either way, calling this again with the same ``base_dir`` goes on where it stopped.
    Other options are those of ``start_consumer``.
    """
    fines, weather = publish_feeds(spark, fine_lines, weather_lines, os.path.join(base_dir, "records"))
    return consumer.start_consumer(
        spark,
        os.path.join(base_dir, "consumer"),
        materialize(gaz_ops.load_gazetteer(gazetteer_lines)),
        consumer.published_fines_stream(spark, fines),
        None,
        consumer.published_weather_stream(spark, weather),
        as_of_arrival=False,
        trigger=trigger,
        **options,
    )


def replayed_messages(spark: SparkSession, layout: consumer.StreamLayout) -> DataFrame:
    """The messages published so far: seq, match_status, key, value."""
    schema = "seq long, key string, value string, match_status string, batch_id long"
    messages = consumer.read_batches(spark, layout, "messages", schema, consumer.LAST_BATCH)
    return messages.select("seq", "match_status", "key", "value")
