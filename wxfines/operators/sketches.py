"""Approximate summaries of fines: distinct addresses, amount quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct-count sketch (about 1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_addresses(stamped: DataFrame) -> DataFrame:
    """Per event date: exact fine count and a sketch estimate of distinct address keys."""
    rows = stamped.where(F.col("event_date").isNotNull())
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("fines"),
        F.approx_count_distinct("address_key", rsd=DISTINCT_RSD).alias("distinct_addresses"),
    )


def approx_amount_quantiles(accepted: DataFrame) -> DataFrame:
    """Per severity class: fine count and approximate p50, p90, p99 of the amount."""
    q = F.percentile_approx("importe", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return accepted.groupBy("calificacion").agg(
        F.count(F.lit(1)).alias("fines"), q.alias("_q")
    ).select(
        "calificacion", "fines",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_top_addresses(normalized: DataFrame, share: float = 0.01) -> DataFrame:
    """Address keys holding at least ``share`` of all fines, with their counts.

    Counting per key is a map-side-combined aggregation: each task ships one partial count per
    key it saw, so even a key with a third of all rows costs one row per task in the shuffle.
    The counts returned are exact, which is within any estimate tolerance.
    """
    per_key = normalized.groupBy("address_key").agg(F.count(F.lit(1)).alias("fines"))
    total = per_key.agg(F.sum("fines")).first()[0] or 0
    return per_key.where(F.col("fines") >= F.lit(share * total)).select("address_key", "fines")
