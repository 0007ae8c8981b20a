"""Turn raw documents into packed training sequences.

The stages, in order: drop toxic documents, keep one document of each group of near duplicates, cut
passages that occurred before, mix sources to target weights, and pack the rest into sequences of tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxfines.llm.mixing import mix_sources
from wxfines.llm.near_duplicates import near_duplicate_groups
from wxfines.llm.packing import pack_documents
from wxfines.llm.repeated_passages import remove_repeated_passages
from wxfines.llm.storage import stored
from wxfines.llm.toxicity import learn_lexicon, score_texts
from wxfines.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon learned from ``labels`` does not call toxic."""
    lexicon = learn_lexicon(docs, read_table(spark, sf_dir, "labels"))
    return score_texts(docs, lexicon).where("score < 0.5").select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The row with the smallest doc_id of each group. Documents without an id stay.

    Every row counts by its own text, so different texts under one doc_id all stay.
    """
    # Row numbers depend on how the rows are read, so they are stored before they are used.
    number = F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id())
    rows = stored(docs.select(*COLUMNS, number.alias("row")), "numbered")
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "text"))
    kept = (
        groups.select(F.col("doc_id").alias("row"), "component_id")
        .join(rows.select("row", "doc_id"), "row")
        .groupBy("component_id")
        .agg(F.min(F.struct("doc_id", "row")).alias("first"))
        .select("first.row")
    )
    return rows.join(kept, "row", "left_semi").unionByName(rows.where("row is null")).select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occurred before; those of which nothing is left go."""
    cut = remove_repeated_passages(docs, whole_characters=True, others=["lang", "source"])
    text = F.col("kept").cast("string")
    left = cut.where("n_removed = 0 or n_removed < n_bytes")
    return left.select("doc_id", text.alias("text"), "row.lang", "row.source", F.char_length(text).cast("long").alias("n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, with sources weighing 3, 1, 2 in turn."""
    copies = mix_sources(docs, weights=[3, 1, 2]).where("copies > 0")
    return copies.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens, with their ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written, and the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
