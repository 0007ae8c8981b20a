"""One function (spark, data_dir) -> DataFrame for each operator, over its whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxfines.llm.archives import archive_pages
from wxfines.llm.contamination import find_items
from wxfines.llm.fingerprints import as_text, fingerprint_edits
from wxfines.llm.language_model import score_documents
from wxfines.llm.lexical_search import rank_documents
from wxfines.llm.mixing import mix_sources
from wxfines.llm.near_duplicates import near_duplicate_groups
from wxfines.llm.packing import pack_documents
from wxfines.llm.repeated_passages import remove_repeated_passages
from wxfines.llm.sharding import rebalance, with_slots
from wxfines.llm.similar_vectors import similar_vectors
from wxfines.llm.storage import stored
from wxfines.llm.toxicity import learn_lexicon, score_texts
from wxfines.llm.vector_codes import encode_vectors, learn_codebooks, usable
from wxfines.sources.tables import read_table


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by shingles of four words."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), words=4)


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that occurred before."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a version whose end comes from the next document."""
    found = fingerprint_edits(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("fingerprint")).alias("fingerprint"),
        as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes, from shards by source."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    stored = rebalance(docs, F.pmod(F.xxhash64("source"), F.lit(8)), 8)
    rows = stored.select("doc_id", "size", F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"), "shard", "old_shard", "block")
    return with_slots(rows, "shard", ["old_shard", "block"], ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes, with sources weighing 3, 1, 2 in turn."""
    mix = mix_sources(read_table(spark, data_dir, "documents"), weights=[3, 1, 2])
    taken = (F.col("size") * F.col("copies")).cast("long").alias("taken")
    return mix.select("doc_id", "size", "source_size", "target", taken, "source")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _fold_number(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score of every document; a fifth of the labels is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    lexicon = learn_lexicon(docs, read_table(spark, data_dir, "labels").where(_fold_number(5) != 0))
    return score_texts(docs, lexicon).select(
        "doc_id",
        F.coalesce(_fold_number(5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its WARC record tells it, after writing and reading archives."""
    records = archive_pages(read_table(spark, data_dir, "pages"))
    body = F.expr("substring(block, position(unhex('0D0A0D0A'), block) + 4)")
    kind, refers = F.col("headers")["warc-type"], F.col("headers")["warc-refers-to"]
    told = F.regexp_extract(F.decode(F.expr("substring(block, 1, 1000)"), "ISO-8859-1"), r"Content-Length: (\d+)", 1).cast("long")
    digest = F.regexp_extract(F.col("headers")["warc-payload-digest"], "sha256:(.*)", 1)

    def page(name: Column) -> Column:
        return F.regexp_extract(name, r"<urn:page:(-?\d+)>", 1).try_cast("long")

    return records.select(
        page(F.col("headers")["warc-record-id"]).alias("page_id"),
        F.when(kind == "response", F.octet_length(body)).otherwise(told).cast("long").alias("payload_bytes"),
        F.when(kind == "response", F.sha2(body, 256)).otherwise(digest).alias("payload_digest"),
        kind.alias("record_type"),
        page(refers).alias("refers_to"),
    )


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document, each word given the two before; a seventh of them is held out from training."""
    scores = score_documents(read_table(spark, data_dir, "documents"), _fold_number(7) != 2, order=3)
    held_out = F.coalesce(_fold_number(7) == 2, F.lit(False)).alias("held_out")
    return scores.select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")


def item_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of 16 bytes for every usable embedding, with its error and that of its label."""
    vectors = usable(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label"))
    books = learn_codebooks(vectors)
    coded = stored(encode_vectors(vectors, books), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel())).encode()).hexdigest()
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "").alias("code")
    return coded.join(labels, coded["label"].eqNullSafe(labels["of"])).select(
        "vec_id", code, "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is copied from benchmark items, in runs of ten words or more."""
    found = find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
