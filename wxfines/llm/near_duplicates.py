"""Near-duplicate documents by MinHash over word shingles.

Documents with the same set of shingles form a class, and only classes are compared. A class
has 100 minima under universal hash functions; groups of four minima are its band keys, and
classes that share a band key are candidates. At a similarity of 0.8, two documents share none of
the 25 keys with probability 2e-6.

A band key can be shared by very many near copies, so pairs within a key are not written out.
First every class is compared with one leader of each of its keys. That settles most groups in
linear work. Keys that still hold classes of different components are then compared in
blocks of bounded size, which return only links that connect something new. This takes two passes
over different bands, so that the second only sees keys that the first has left open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxfines.llm.components import connected_components
from wxfines.llm.storage import stored
from wxfines.llm.textbytes import mix, ragged_ranges, slices, text_bytes, word_hashes

MINIMA = 100
BAND = 4
# Two sets as similar as 0.8 agree in fewer than 62 of 100 minima with probability 2e-5.
AGREEING = 62
# The bands of each pass over open keys; together they are all bands. The first ten find all but
# 0.5 % of the links at a similarity of 0.8.
PASSES = [(0, 10), (10, MINIMA // BAND)]
BLOCK = 1024

_random = np.random.default_rng(20231)
_FACTORS = _random.integers(0, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, MINIMA, dtype=np.uint64)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, sorted, one text after another, and their numbers."""
    hashes, n_words = word_hashes(data, offsets)
    n = np.maximum(n_words - words + 1, np.minimum(n_words, 1))
    first = np.repeat(np.cumsum(n_words) - n_words, n) + ragged_ranges(n)
    end = np.repeat(np.cumsum(n_words), n)
    shingles = hashes[first]
    for step in range(1, words):
        inside = np.flatnonzero(first + step < end)
        shingles[inside] = mix(shingles[inside] * np.uint64(31) + hashes[first[inside] + step])
    owner = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((shingles, owner))
    shingles = shingles[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.bincount(owner[new], minlength=len(n))


def minima(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over each set (all ones for an empty set)."""
    full = sizes > 0
    first = (np.cumsum(sizes) - sizes)[full]
    out = np.full((len(sizes), MINIMA), -1, np.int32)
    if len(first):
        for i in range(MINIMA):
            values = ((shingles * _FACTORS[i] + _SHIFTS[i]) >> np.uint64(32)).astype(np.uint32)
            out[full, i] = np.minimum.reduceat(values, first).view(np.int32)
    return out


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def _signed(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for lo, hi in slices(offsets):
            shingles, sizes = shingle_sets(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], words)
            keys = np.zeros((2, len(sizes)), np.uint64)
            full = sizes > 0
            if full.any():
                first = (np.cumsum(sizes) - sizes)[full]
                keys[0, full] = np.add.reduceat(mix(shingles), first)
                keys[1, full] = np.add.reduceat(mix(shingles + np.uint64(7)), first)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(lo, hi - lo),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(keys[0].view(np.int64)),
                    pa.array(keys[1].view(np.int64)),
                    _lists(minima(shingles, sizes).ravel(), np.full(len(sizes), MINIMA)),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "minima"],
            )


def _with_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        for lo, hi in slices(offsets):
            shingles, sizes = shingle_sets(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], words)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(lo, hi - lo), _lists(shingles.view(np.int64), sizes)], ["node", "shingles"]
            )


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def connecting_links(group: pa.Table, percent: int) -> pa.Table:
    """Links between members of one block that are not connected yet.

    Pairs whose minima agree too rarely are passed over, as are pairs that already share one of
    the earlier bands (those are compared there). The rest are confirmed on their full sets.
    """
    nodes = group["node"].to_numpy()
    root = {c: c for c in group["component"].to_pylist()}

    def find(c: int) -> int:
        while root[c] != c:
            root[c] = root[root[c]]
            c = root[c]
        return c

    member = group["component"].to_pylist()
    sets = [np.asarray(x) for x in group["shingles"].combine_chunks().to_numpy(zero_copy_only=False)]
    sizes = np.array([len(x) for x in sets])
    signs = minima(np.concatenate(sets).view(np.uint64), sizes)
    band = group["band"][0].as_py()
    left, right = group["block"].to_numpy(), group["other"].to_numpy()
    side = group["side"].to_numpy()
    found: list[tuple[int, int]] = []
    for i in range(len(nodes)):
        if left[i] != right[i] and side[i]:
            continue
        others = np.arange(i + 1, len(nodes)) if left[i] == right[i] else np.flatnonzero(side)
        same = signs[others] == signs[i]
        near = same.sum(1) >= AGREEING
        if band:
            near &= ~same[:, : band * BAND].reshape(len(others), band, BAND).all(2).any(1)
        for j in others[near]:
            a, b = find(member[i]), find(member[j])
            if a != b and _similar(sets[i], sets[j], percent):
                root[max(a, b)] = min(a, b)
                found.append((int(nodes[i]), int(nodes[j])))
    return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})


def _open_key_links(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect components, from the keys in ``placed`` that hold several."""
    open_keys = (
        placed.groupBy("band", "key")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high")
        .select("band", "key")
    )
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    return (
        placed.join(open_keys, ["band", "key"])
        .withColumn("own", F.pmod(F.xxhash64("node", F.lit(3)), blocks).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("side", F.col("own") > F.col("with"))
        .withColumn("block", F.least("own", "with"))
        .withColumn("other", F.greatest("own", "with"))
        .select("band", "key", "node", "component", "block", "other", "side")
        .join(sets, "node")
        .groupBy("band", "key", "block", "other")
        .applyInArrow(lambda group: connecting_links(group, percent), "a long, b long")
    )


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word shingles are similar.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored. Two documents are
    linked if 100 * |common shingles| >= ``percent`` * |all their shingles|; groups are what links
    connect. Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest doc_id of its group), ``kept`` (whether it is that document).

    A text with fewer words than a shingle is one shingle. A text without words, or a null text,
    has no shingles and is a group of its own. Rows that repeat a doc_id are one document that has
    all their texts. A row without a doc_id has no component and is kept. ``percent`` is expected
    to be 80 or more: below that, the number of bands finds fewer of the links.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(
        docs.mapInArrow(
            lambda batches: _signed(batches, words),
            "doc_id long, n_shingles long, set_a long, set_b long, minima array<int>",
        ),
        "minima",
    )
    same = ["n_shingles", "set_a", "set_b"]
    classes = stored(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("node"), F.first("minima").alias("minima")),
        "classes",
    )
    bands = [F.xxhash64(F.slice("minima", i * BAND + 1, BAND)) for i in range(MINIMA // BAND)]
    keys = classes.select("node", F.posexplode(F.array(*bands)).alias("band", "key"))
    leaders = (
        keys.groupBy("band", "key")
        .agg(F.min(F.struct(F.xxhash64("node"), "node")).alias("leader"), F.count("*").alias("members"))
        .where("members > 1")
    )
    shared = stored(
        keys.join(leaders, ["band", "key"]).select("band", "key", "node", "members", F.col("leader.node").alias("leader")),
        "shared-keys",
    )
    sets = stored(
        docs.join(shared.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi").mapInArrow(
            lambda batches: _with_sets(batches, words), "node long, shingles array<long>"
        ),
        "shingles",
    )

    # Every class against the leaders of its keys.
    signs = classes.select("node", "minima")
    agreeing = F.size(F.filter(F.zip_with("minima", "leader_minima", lambda x, y: x == y), lambda x: x))
    pairs = (
        shared.where("node != leader")
        .select("node", "leader")
        .distinct()
        .join(signs, "node")
        .join(signs.select(F.col("node").alias("leader"), F.col("minima").alias("leader_minima")), "leader")
        .where(agreeing >= AGREEING)
        .select("node", "leader")
    )
    common = F.size(F.array_intersect("shingles", "leader_shingles"))
    every = F.size("shingles") + F.size("leader_shingles") - common
    led = stored(
        pairs.join(sets, "node")
        .join(sets.select(F.col("node").alias("leader"), F.col("shingles").alias("leader_shingles")), "leader")
        .where(100 * common >= percent * every)
        .select("node", "leader"),
        "leader-links",
    )

    # Keys that still hold several components, in blocks.
    groups = stored(connected_components(led), "groups")
    for first, end in PASSES:
        placed = shared.where(F.col("band").between(first, end - 1)).join(groups, "node", "left")
        rest = _open_key_links(placed.withColumn("component", F.coalesce("component", "node")), sets, percent)
        groups = stored(connected_components(groups.toDF("a", "b").unionByName(rest)), "groups")
    members = classes.join(groups, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    return signed.join(members, same, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"),
    )
