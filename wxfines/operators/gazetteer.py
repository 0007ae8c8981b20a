"""The street gazetteer: (street, postal code) pairs read from raw address-point lines.

Every line counts, the first (header) line included, because the gazetteer file is read
without a header skip. Street names are not cleaned: they keep spaces, accents and case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxfines.functions.text import field, split_drop_trailing
from wxfines.session import materialize

STREET_POS = 3
CP_POS = 12
MIN_GAZETTEER_FIELDS = 13
REASON_TOO_FEW_FIELDS = "too_few_fields"


def scan_gazetteer(lines: DataFrame) -> DataFrame:
    """(street, cp, error) per gazetteer line; street and cp are null on a short line."""
    f = split_drop_trailing("line")
    staged = lines.select(f.alias("_f"))
    ok = F.size("_f") >= MIN_GAZETTEER_FIELDS
    return staged.select(
        F.when(ok, field(F.col("_f"), STREET_POS)).alias("street"),
        F.when(ok, field(F.col("_f"), CP_POS)).alias("cp"),
        F.when(~ok, F.lit(REASON_TOO_FEW_FIELDS)).alias("error"),
    )


def gazetteer_rejects(lines: DataFrame) -> DataFrame:
    """Distinct gazetteer lines that cannot yield a street and postal code, with copies."""
    staged = lines.select("line", F.size(split_drop_trailing("line")).alias("n_fields"))
    return (
        staged.where(F.col("n_fields") < MIN_GAZETTEER_FIELDS)
        .groupBy("line", "n_fields")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select("line", F.col("n_fields").cast("int"), "copies")
    )


def load_gazetteer(lines: DataFrame) -> DataFrame:
    """Distinct valid (street, cp) pairs with ``street_rank`` in ascending (street, cp) order.

    Strings compare by UTF-8 bytes, which is Unicode code point order. Pairs are ranked within
    ranges of that order, each after the pairs of the ranges before it, so no task gets them all.
    """
    pairs = scan_gazetteer(lines).where(F.col("error").isNull()).select("street", "cp").distinct()
    # Ranges may be cut elsewhere when computed again, so they are materialized with their number.
    ranges = materialize(pairs.repartitionByRange("street", "cp").withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranges.groupBy("_range")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(Window.partitionBy("_range").orderBy("street", "cp"))
    return (
        ranges.withColumn("_within", within)
        .join(F.broadcast(starts), "_range")
        .select("street", "cp", (F.col("_start") + F.col("_within")).cast("int").alias("street_rank"))
    )


def ambiguous_streets(lines: DataFrame) -> DataFrame:
    """Streets carrying two or more postal codes, with the codes and their line count."""
    valid = scan_gazetteer(lines).where(F.col("error").isNull())
    return (
        valid.groupBy("street")
        .agg(
            F.array_sort(F.collect_set("cp")).alias("codes"),
            F.count(F.lit(1)).alias("n_lines"),
        )
        .where(F.size("codes") >= 2)
        .select("street", "codes", F.size("codes").cast("int").alias("n_codes"), "n_lines")
    )
