"""Mix sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxfines.llm.storage import stored

# Slices of the random order of a source; only the slice that the budget ends in is sorted.
SLICES = 4096
WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def letter_share(text: str) -> Column:
    """A plain measure of quality between 0.1 and 1: how much of a text is neither digits nor symbols."""
    other = F.coalesce(F.regexp_count(text, F.lit(r"[0-9#-/:-@\[-`{-~]")), F.lit(0))
    return F.greatest(F.lit(0.1), 1 - 4 * other / F.greatest(F.char_length(text), F.lit(1)))


def repeating_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """``source`` and ``weight``: the given weights over and over, by source name, null last."""
    order = Window.orderBy(F.asc_nulls_last("source"))
    place = (F.row_number().over(order) - 1) % len(weights)
    return sources.select("source").distinct().select("source", F.array(*map(F.lit, weights))[place].cast("double").alias("weight"))


def source_targets(sizes: DataFrame, total: float, most: float) -> DataFrame:
    """Share ``total`` among sources by weight, none above ``most`` times its size.

    What a source cannot take is shared again by weight among the others, until it all fits.
    ``sizes`` has ``source``, ``source_size`` and ``weight``; the result adds ``target``.
    """
    limit = most * F.col("source_size")
    level, full = 0.0, -1
    while True:
        within = limit <= level * F.col("weight")
        now = sizes.agg(
            F.count(F.when(within, 1)), F.coalesce(F.sum(F.when(within, limit)), F.lit(0.0)), F.sum(F.when(~within, F.col("weight")))
        ).first()
        if now[0] == full or not now[2]:
            break
        full, level = now[0], (total - now[1]) / now[2]
    if not now[2]:
        return sizes.withColumn("target", limit.cast("double"))
    return sizes.withColumn("target", F.least(limit, level * F.col("weight")).cast("double"))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Decide how often each document enters a mix of ``share`` times all words.

    ``docs`` has ``doc_id``, ``text``, ``source``; its other columns are kept unless they have the name of a new one. Adds ``size`` (words), ``source_size``,
    ``target`` (words wanted of its source) and ``copies``. A target first takes whole epochs of its source. For the rest,
    documents come in the order of -ln(u) / quality, with u from a hash of the document, so that better
    ones tend to come first and reruns agree; they are taken until the budget is met as nearly as whole documents allow.

    A null source is a source. A null text has no words; such documents are copied in whole epochs only, like the rest of
    their source. Equal rows are told apart at random.
    """
    docs = docs.drop("size", "source_size", "target", "copies", "same", "epochs", "rest", "end")
    columns = docs.columns
    u = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(11)), 11) + 0.5) / float(1 << 53)
    docs = docs.withColumn("size", word_count("text")).withColumn("_order", -F.log(u) / letter_share("text"))
    docs = docs.withColumn("_slice", F.floor((1 - F.exp(-F.col("_order"))) * SLICES).cast("int"))
    slices = stored(docs.groupBy("source", "_slice").agg(F.sum("size").alias("words")), "slices")
    sizes = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    weighted = repeating_weights(slices, weights).withColumnRenamed("source", "same")
    sizes = stored(sizes.join(weighted, F.col("source").eqNullSafe(F.col("same"))).drop("same"), "sizes")
    total = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)

    # The slice of each source that its budget ends in, and what is left of the budget there.
    targets = source_targets(sizes, total, most).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    )
    targets = targets.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")).withColumnRenamed("source", "same")
    before = F.sum("words").over(Window.partitionBy("source").orderBy("_slice")) - F.col("words")
    ends = (
        slices.withColumn("before", before)
        .join(targets, F.col("source").eqNullSafe(F.col("same")))
        .where("before <= rest")
        .groupBy("same", "source_size", "target", "epochs", "rest")
        .agg(F.max(F.struct("_slice", (F.col("rest") - F.col("before")).alias("left"))).alias("end"))
    )
    docs = docs.join(ends, F.col("source").eqNullSafe(F.col("same")))
    running = F.sum("size").over(Window.partitionBy("source", "_slice").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    within = running - F.col("size") / 2 <= F.col("end.left")
    chosen = (F.col("rest") > 0) & ((F.col("_slice") < F.col("end._slice")) | ((F.col("_slice") == F.col("end._slice")) & within))
    return docs.withColumn("copies", F.col("epochs") + chosen.cast("int")).select(*columns, "size", "source_size", "target", "copies")
