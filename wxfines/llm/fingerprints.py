"""Winnowing fingerprints of texts, with built-in functions only.

Every string of GRAM bytes has a hash. Of each WINDOW neighbouring hashes the smallest is picked, the
last one on ties, with its position. Two texts that share GRAM + WINDOW - 1 = 47 bytes share a pick.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 16
WINDOW = 32
# Windows are handled so many at a time, which bounds the arrays of a very long text.
CHUNK = 1 << 15
_PLACE = (1 << 16) - 1
_HASH = (1 << 32) - 1

PART_BYTES = 4 << 20
# Parts of the id range. Their first ids are broadcast, at most this many; beyond that, parts grow.
MAX_PARTS = 100_000
QUANTILES = 1000


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated once."""
    return F.transform(F.array(value), use)[0]


def _minima(hashes: Column) -> Column:
    """The smallest of each WINDOW neighbours, by windows that double in width."""

    def wider(values: Column, width: int) -> Column:
        if width == WINDOW:
            return F.slice(values, 1, F.greatest(F.size(values) - WINDOW + 1, F.lit(1)))
        halves = F.zip_with(values, F.slice(values, width + 1, F.size(values)), lambda a, b: F.least(a, b))
        return bound(halves, lambda v: wider(v, 2 * width))

    return F.when(F.size(hashes) <= WINDOW, F.array(F.array_min(hashes))).otherwise(wider(hashes, 1))


def _picks_of_chunk(data: Column, at: Column) -> Column:
    """The picks (position * 2**32 + hash) of the windows that begin in ``data``, which begins at byte ``at``."""
    last = F.greatest(F.octet_length(data) - GRAM + 1, F.lit(1))
    # The place in the low bits makes the last of equal hashes the smallest.
    hashes = F.transform(
        F.sequence(F.lit(1), last),
        lambda i: F.xxhash64(data.substr(i, F.lit(GRAM))).bitwiseAND(~_PLACE).bitwiseOR(_PLACE - i),
    )
    return F.transform(
        F.array_distinct(bound(hashes, _minima)),
        lambda v: F.shiftleft((at + _PLACE - 1 - v.bitwiseAND(_PLACE)).cast("long"), 32).bitwiseOR(F.shiftright(v, 16).bitwiseAND(_HASH)),
    )


def picks(data: Column, first: Column) -> Column:
    """The picks of all windows of binary ``data`` that begin at byte ``first`` or later."""
    windows = F.greatest(F.octet_length(data) - (GRAM + WINDOW - 2), F.lit(1))
    chunks = F.transform(
        F.sequence(first, F.greatest(windows - 1, first), F.lit(CHUNK)),
        lambda at: bound(data.substr(at + 1, F.lit(CHUNK + GRAM + WINDOW - 2)), lambda chunk: _picks_of_chunk(chunk, at)),
    )
    return F.when((F.octet_length(data) > first) & (windows > first), F.array_distinct(F.flatten(chunks))).otherwise(
        F.array().cast("array<bigint>")
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of the values of two arrays, each without repeats, that both have; 1 if both are empty."""

    def share(both: Column) -> Column:
        common, n = F.size(F.array_intersect(both["a"], both["b"])), F.size(both["a"]) + F.size(both["b"])
        return F.when(n == 0, 1.0).otherwise(bound(common, lambda c: c / (n - c)))

    return bound(F.struct(a.alias("a"), b.alias("b")), share)


def _hashes(fingerprint: str) -> Column:
    return F.array_distinct(F.transform(fingerprint, lambda p: p.bitwiseAND(_HASH)))


def _pairs(fingerprint: str) -> Column:
    return F.transform(
        fingerprint, lambda p: F.struct(F.shiftright(p, 32).cast("int").alias("position"), p.bitwiseAND(_HASH).alias("hash"))
    ).alias(fingerprint)


def as_text(fingerprint: Column) -> Column:
    """``position:hash`` of each pick, in hexadecimal."""
    return F.array_join(F.transform(fingerprint, lambda p: F.concat(F.hex(p["position"]), F.lit(":"), F.hex(p["hash"]))), " ")


def _parts(docs: DataFrame) -> tuple[Column, int]:
    """A column that splits the documents by ranges of doc_id into parts of about PART_BYTES; -1: no id."""
    share = F.array(*[F.lit(i / QUANTILES) for i in range(QUANTILES + 1)])
    found = docs.agg(F.sum(F.octet_length("text")), F.percentile_approx("doc_id", share, 10 * QUANTILES)).first()
    n = min(MAX_PARTS, math.ceil((found[0] or 0) / PART_BYTES), 1 << 30) or 1
    cuts = sorted(set(found[1] or [0]))
    cuts = cuts[:: max(1, len(cuts) // n)]
    fine = max(1, n // len(cuts))
    edges = F.array(*[F.lit(c).cast("long") for c in cuts])
    low = bound(edges, lambda e: F.greatest(F.size(F.filter(e, lambda c: c <= F.col("doc_id"))), F.lit(1)))
    if fine == 1:
        return F.coalesce(low, F.lit(-1)), n
    widths = F.array(*[F.lit(max(1, b - a)).cast("double") for a, b in zip(cuts, [*cuts[1:], cuts[-1] + 1])])
    inner = F.least(F.lit(fine - 1), F.floor(fine * (F.col("doc_id") - edges[low - 1]) / widths[low - 1]))
    return F.coalesce(low * fine + F.greatest(inner, F.lit(0)), F.lit(-1)).cast("int"), n


def with_next_text(docs: DataFrame) -> DataFrame:
    """Rows of each part in descending doc_id, followed by the first row of the next part (``guest``).

    After the last document comes the first. Rows without an id come last, rows with equal ids by text.
    """
    part, _ = _parts(docs)
    docs = docs.withColumn("part", part)
    heads = docs.groupBy("part").agg(F.max("doc_id").alias("head"))
    every = Window.orderBy(F.desc("part"))
    around = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.withColumn("before", F.coalesce(F.lag("part").over(every), F.last("part").over(around)))
    return (
        docs.join(F.broadcast(heads), "part")
        .withColumn("copy", F.explode(F.when(F.col("doc_id").eqNullSafe(F.col("head")), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
        .select(F.when(F.col("copy"), F.col("before")).otherwise(F.col("part")).alias("part"), F.col("copy").alias("guest"), "doc_id", "text")
    )


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a version whose last third comes from the next document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The next document is the one with
    the next smaller doc_id, after the last the first. Of a text with n characters, the last
    floor(n / 3) are replaced by as many from the start of the next text, or all it has. Returns one row per document: ``doc_id``,
    ``n_chars``, ``edited`` (text), ``fingerprint`` and ``edited_fingerprint`` (arrays of position and hash),
    ``near_edited`` and ``near_next`` (likeness to the edited and to the next text, 0 to 1).

    A null text counts as empty; an empty text has an empty fingerprint, which is like another empty
    one only. A text shorter than GRAM bytes has one pick, its whole.
    """
    docs = with_next_text(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")))
    following = Window.partitionBy("part").orderBy("guest", F.desc_nulls_last("doc_id"), "text")
    third = F.floor(F.char_length("text") / 3).cast("int")
    same = F.expr("substring(text, 1, char_length(text) - cast(floor(char_length(text) / 3) as int))")
    docs = docs.withColumn("edited", F.concat(same, F.lead("text", 1, "").over(following).substr(F.lit(1), third)))
    # Windows within the part that both versions share are the same, so they are picked from once.
    docs = docs.withColumn("shared", F.greatest(F.octet_length(same) - (GRAM + WINDOW - 2), F.lit(0)))
    head = F.expr(f"substring(cast(text as binary), 1, shared + {GRAM + WINDOW - 2})")
    none = F.array().cast("array<bigint>")
    docs = docs.withColumn("common", F.when(F.col("shared") > 0, bound(head, lambda b: picks(b, F.lit(0)))).otherwise(none))

    def whole(text: str) -> Column:
        return F.array_union("common", bound(F.col(text).cast("binary"), lambda b: picks(b, F.col("shared"))))

    docs = docs.withColumn("fingerprint", whole("text")).withColumn("edited_fingerprint", whole("edited"))
    docs = docs.withColumn("hashes", _hashes("fingerprint"))
    docs = docs.withColumn("next_hashes", F.lead("hashes").over(following))
    return docs.where("not guest").select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        "edited",
        _pairs("fingerprint"),
        _pairs("edited_fingerprint"),
        likeness(F.col("hashes"), _hashes("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("hashes"), F.col("next_hashes")).alias("near_next"),
    )
