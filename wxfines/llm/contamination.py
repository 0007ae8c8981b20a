"""Find benchmark items in documents, with built-in functions only.

An item is cut into windows of neighbouring words. A document that holds a window holds all its words, so it must hold the
rarest of them. Only that word is looked up, which leaves few places in few documents. There the window must fit into the
document, and its words must be the document's, in order.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxfines.llm.storage import stored

WINDOW = 10
# Windows are sent to all tasks, at most so many at a time (some 50 MB). Each block reads the documents once.
BLOCK_WINDOWS = 200_000

# All of ASCII but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SEPARATORS), "")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _word_key(word: Column) -> Column:
    """Equal for words that differ in case only. Quicker than changing A-Z alone, which is left to the last check."""
    return F.xxhash64(F.lower(word))


def cut_windows(items: DataFrame, size: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """The different windows (``window``, ``words``), and which items have each (``window``, ``item``).

    ``window`` is a hash. An item with fewer words than a window has, but not none, is one window.
    """
    words = F.split(_ascii_lower(F.array_join(words_of(F.col("text")), " ")), " ")
    cut = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1))), lambda i: F.slice("words", i, size))
    named = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    windows = (
        items.select(named.alias("item"), words.alias("words"))
        .where("words[0] != ''")
        .select("item", F.explode(cut).alias("words"))
        .select("item", F.xxhash64("words").alias("window"), "words")
    )
    owned = stored(windows.distinct(), "item-windows")
    return owned.select("window", "words").distinct(), owned.select("window", "item")


def _rarest_words(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """``windows`` with the key of their rarest word in all documents and its place."""
    places = windows.select("window", F.posexplode("words").alias("place", "word")).withColumn("key", _word_key(F.col("word")))
    sought = F.broadcast(places.select("key").distinct())
    counts = docs.select(F.explode(words_of(F.col("text"))).alias("word")).select(_word_key(F.col("word")).alias("key"))
    counts = counts.join(sought, "key").groupBy("key").count()
    # A word that no document has rules its window out.
    first = (
        places.join(counts, "key", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "place", "key")).alias("rarest"))
        .where("rarest.n > 0")
    )
    text = F.array_join("words", " ").alias("wanted")
    return windows.join(first, "window").select("window", text, F.size("words").alias("length"), "rarest.key", "rarest.place")


def _hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Every occurrence of a window: the document, the window, its first word (from 0) and number of words."""
    sought = F.broadcast(stored(_rarest_words(docs, windows), "rarest-words"))
    places = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words_of(F.col("text")).alias("words")).select(
        "*", F.posexplode("words").alias("at", "word")
    )
    start = F.col("at") - F.col("place")
    fits = (start >= 0) & (start + F.col("length") <= F.size("words"))
    there = _ascii_lower(F.array_join(F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length")), " "))
    return (
        places.withColumn("key", _word_key(F.col("word")))
        .join(sought, "key")
        .where(fits)
        .where(there == F.col("wanted"))
        .select("doc_id", "text_key", "window", start.alias("start"), "length")
    )


def _covered(spans: Column) -> Column:
    """How many words lie in at least one of the spans."""

    def add(seen: Column, span: Column) -> Column:
        end = span["start"] + span["length"]
        fresh = F.greatest(end - F.greatest(span["start"], seen["end"]), F.lit(0))
        return F.struct((seen["n"] + fresh).alias("n"), F.greatest(seen["end"], end).alias("end"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), add, lambda seen: seen["n"])


def find_items(docs: DataFrame, items: DataFrame, size: int = WINDOW, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside an item's window), ``spans`` and ``items``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are ignored. Words are runs of ASCII
    letters, digits and everything beyond ASCII, with A-Z in lower case. ``spans`` lists the windows found (``start``, counted in words
    from 0, and ``length``) in order; ``items`` lists the ids of their items as text, sorted.

    A null or empty text has no words: such a document is clean, such an item is never found. Rows that repeat a doc_id are judged
    each by its own text. Rows that repeat an item_id are parts of one item. Items without an id go by the name ''.
    """
    docs = docs.select("doc_id", "text")
    windows, owners = cut_windows(items, size)
    blocks = max(1, math.ceil(windows.count() / block_windows))
    hits = None
    for i in range(blocks):
        block = _hits(docs, windows.where(F.pmod("window", F.lit(blocks)) == i))
        hits = block if hits is None else hits.unionByName(block)
    document = ["doc_id", "text_key"]
    found = (
        hits.groupBy(*document)
        .agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"), F.collect_set("window").alias("windows"))
        .select(*document, "spans", F.explode("windows").alias("window"))
        .join(owners, "window")
        .groupBy(*document)
        .agg(F.first("spans").alias("spans"), F.array_sort(F.collect_set("item")).alias("items"))
        .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "spans", "items")
    )
    rows = docs.select("doc_id", F.xxhash64("text").alias("_text"), F.coalesce(F.size(words_of(F.col("text"))), F.lit(0)).alias("n_words"))
    joined = rows.join(found, rows["doc_id"].eqNullSafe(found["_id"]) & (rows["_text"] == found["_key"]), "left")
    return joined.select(
        "doc_id",
        F.greatest("n_words", F.lit(0)).cast("long").alias("n_words"),
        F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,length:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
