"""Geocoding fine addresses: address keys, edit distances and the nearest gazetteer street.

The nearest street is exact (Levenshtein distance, ties to the smallest street then the
smallest code) and is computed once per distinct cleaned address, never per fine.

Exact search without scoring every pair: a street cannot be nearer than the characters that it and the
address do not share, and only streets that could still be nearest are compared in full (see
``edit_distance``). Letters that no street has are all alike to the search, so addresses that differ only
in those are looked up once. Addresses and streets meet in groups, so neither is ever whole in one place.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxfines.functions.text import address_key
from wxfines.operators import joins
from wxfines.operators.edit_distance import StreetNames
from wxfines.operators.joins import default_parallelism, join_dimension
from wxfines.session import materialize

# Up to so many pairs of address and street are compared without looking for the likely ones first.
FEW_PAIRS = 2_000_000
# At most about so many streets and so many addresses meet in one group. An address is looked up anew in every block of streets,
# where its nearest one is mostly farther and so leaves more to compare. This many streets take about 300 MB in a task.
STREETS_PER_GROUP = 500_000
ADDRESSES_PER_GROUP = 100_000
_RANK_BITS = 32


def normalize_addresses(accepted: DataFrame) -> DataFrame:
    """Add the cleaned ``address_key`` to accepted fine records (seq, lugar, ...)."""
    return accepted.withColumn("address_key", address_key("lugar"))


def candidate_streets(gazetteer: DataFrame) -> DataFrame:
    """One candidate per street: its smallest code (no other code of a street can win a tie),
    the pair's rank and the street's length in characters."""
    return (
        gazetteer.groupBy("street")
        .agg(F.min(F.struct("cp", "street_rank")).alias("_b"))
        .select(
            "street", "_b.cp", "_b.street_rank",
            F.length("street").alias("street_len"),
        )
    )


def band_join(banded: DataFrame, streets: DataFrame, n_streets: int) -> DataFrame:
    """Pair address rows with the streets of their candidate length (``street_len``).

    The street list is broadcast when its row count allows. Beyond that, a plain shuffle join
    on length would have only a few dozen keys, so streets are split into buckets by rank and
    every address row is copied once per bucket: the join key (length, bucket) then spreads the
    pairs over many tasks, and no length lands whole on one task.
    """
    if n_streets <= joins.MAX_BROADCAST_ROWS:
        return join_dimension(banded, streets, "street_len", "inner", dim_rows=n_streets)
    buckets = max(1, min(4096, n_streets // 10_000))
    salted_streets = streets.withColumn("_b", F.pmod(F.col("street_rank"), F.lit(buckets)))
    salted_rows = banded.withColumn("_b", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_rows.join(salted_streets, ["street_len", "_b"]).drop("_b")


def _pack(distance, rank):
    """Distance and rank in one long, so that a plain min keeps the best candidate."""
    return F.shiftleft(distance.cast("long"), _RANK_BITS) + rank.cast("long")


def score_street_candidates(
    keys: DataFrame, gazetteer: DataFrame, max_distance: int | None = None
) -> DataFrame:
    """Distance from every distinct address key to every distinct street.

    With ``max_distance`` only pairs within it are returned, and only streets whose length is
    within ``max_distance`` of the address are scored (an equi-join on candidate lengths).
    """
    addrs = keys.select("address_key").distinct()
    streets = candidate_streets(gazetteer).select("street", "street_rank", "street_len")
    n_streets = streets.count()
    if max_distance is None:
        side = F.broadcast(streets) if n_streets <= joins.MAX_BROADCAST_ROWS else streets
        pairs = addrs.crossJoin(side)
        return pairs.select(
            "address_key", "street", F.levenshtein("address_key", "street").alias("distance")
        )
    k = int(max_distance)
    banded = addrs.select(
        "address_key",
        F.explode(F.sequence(F.length("address_key") - k, F.length("address_key") + k))
        .alias("street_len"),
    )
    pairs = band_join(banded, streets, n_streets)
    d = F.levenshtein("address_key", "street", k)
    return pairs.select("address_key", "street", d.alias("distance")).where(F.col("distance") >= 0)


@dataclass(frozen=True)
class Streets:
    """The candidate streets of a gazetteer, stored once for any number of searches."""

    table: DataFrame
    rows: int
    longest: int


def prepare_streets(gazetteer: DataFrame) -> Streets:
    table = materialize(candidate_streets(gazetteer))
    rows, longest = table.agg(F.count(F.lit(1)), F.max("street_len")).first()
    return Streets(table, rows, longest or 0)


def _best_in_band(pending: DataFrame, streets: Streets, k: int) -> DataFrame:
    """The best street within distance ``k`` of each pending address that has one."""
    banded = pending.select(
        "address_key", "_len",
        F.explode(F.sequence(F.col("_len") - k, F.col("_len") + k)).alias("street_len"),
    )
    pairs = band_join(banded, streets.table, streets.rows)
    return (
        pairs.select("address_key", F.levenshtein("address_key", "street", k).alias("_d"), "street_rank")
        .where(F.col("_d") >= 0)
        .groupBy("address_key")
        .agg(F.min(_pack(F.col("_d"), F.col("street_rank"))).alias("_best"))
    )


def _form(streets: DataFrame) -> Column:
    """The address key with all letters that no street has replaced by one of them; no distance changes."""
    letters = streets.select(F.explode(F.split("street", "")).alias("c")).where(F.col("c").rlike("^[A-Za-z]$")).distinct()
    missing = "".join(sorted(set(string.ascii_letters) - {r.c for r in letters.collect()}))
    return F.translate("address_key", missing, missing[:1] * len(missing)) if missing else F.col("address_key")


def _search(
    forms: DataFrame, n_forms: int, streets: DataFrame, n_streets: int,
    look_up: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str,
) -> DataFrame:
    """``look_up`` for every group of ``forms`` with every block of ``streets``."""
    blocks = -(-n_streets // STREETS_PER_GROUP)
    groups = max(default_parallelism(forms) * 4, -(-n_forms // ADDRESSES_PER_GROUP))
    # A fixed number of partitions: the texts are few bytes but much work, and would be put into a task or two.
    key = ["_group", "_block"]
    left = (
        forms.where("form is not null").withColumn("_group", F.pmod(F.xxhash64("form"), F.lit(groups)).cast("int"))
        .withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .repartition(groups * blocks, *key)
    )
    right = (
        streets.where("street is not null").withColumn("_block", F.pmod(F.xxhash64("street"), F.lit(blocks)).cast("int"))
        .withColumn("_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        .repartition(groups * blocks, *key)
    )
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(look_up, schema)


def _nearest(forms: pd.DataFrame, streets: pd.DataFrame) -> pd.DataFrame:
    """The best street of the block for each form."""
    best = []
    if len(forms) and len(streets):
        names = StreetNames(list(streets["street"]), set().union(*forms["form"]))
        ranks = streets["street_rank"].to_numpy(dtype=np.int64)
        for form, found, distances in names.near(list(forms["form"])):
            best.append((form, int(((distances << _RANK_BITS) + ranks[found]).min())))
    return pd.DataFrame(best, columns=["form", "_best"])


def _codes_at(forms: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
    """The different codes of the block's streets at exactly the given distance from each form."""
    codes = []
    if len(forms) and len(pairs):
        names = StreetNames(list(pairs["street"]), set().union(*forms["form"]))
        numbers, texts = pd.factorize(pairs["cp"])
        limits = list(forms["distance"])
        for distance, (form, found, distances) in zip(limits, names.near(list(forms["form"]), limits)):
            codes.append((form, list(texts[np.unique(numbers[found[distances == distance]])])))
    return pd.DataFrame(codes, columns=["form", "codes"])


def resolve_addresses(keys: DataFrame, gazetteer: DataFrame | Streets) -> DataFrame:
    """Nearest street for each distinct ``address_key``: address_key, street, cp, distance.

    No threshold is applied. ``gazetteer`` is the output of ``load_gazetteer``, or its streets from ``prepare_streets``. A few
    addresses, as in a small micro-batch, are compared with all streets directly, which takes less time.
    """
    streets = gazetteer if isinstance(gazetteer, Streets) else prepare_streets(gazetteer)
    parts = max(default_parallelism(keys) * 4, 8)
    # Spread over a fixed number of partitions, so that adaptive coalescing cannot fold the addresses into one task.
    pending = materialize(
        keys.select("address_key").distinct()
        .repartition(parts, "address_key")
        .withColumn("_len", F.length("address_key"))
    )
    n_pending, longest = pending.agg(F.count(F.lit(1)), F.max("_len")).first()
    if streets.rows == 0 or not n_pending:
        return pending.select(
            "address_key", F.lit(None).cast("string").alias("street"),
            F.lit(None).cast("string").alias("cp"), F.lit(None).cast("int").alias("distance"),
        )
    if n_pending * streets.rows <= FEW_PAIRS:
        best_all = _best_in_band(pending, streets, max(longest, streets.longest))
    else:
        formed = pending.select("address_key", _form(streets.table).alias("form"))
        table = streets.table.select("street", "street_rank")
        found = _search(formed.select("form").distinct(), n_pending, table, streets.rows, _nearest, "form string, _best long")
        best = found.groupBy("form").agg(F.min("_best").alias("_best"))
        best_all = formed.join(best, "form").select("address_key", "_best")
    decoded = best_all.select(
        "address_key",
        F.shiftright("_best", _RANK_BITS).cast("int").alias("distance"),
        (F.col("_best") % F.lit(1 << _RANK_BITS)).cast("int").alias("street_rank"),
    )
    memo = join_dimension(
        decoded, streets.table.select("street_rank", "street", "cp"), "street_rank", "inner",
        dim_rows=streets.rows,
    )
    return memo.select("address_key", "street", "cp", "distance")


def match_streets(
    normalized: DataFrame,
    memo: DataFrame,
    max_distance: int | None = None,
    memo_rows: int | None = None,
) -> DataFrame:
    """Geocode each fine: street and cp of the nearest street when its distance is below twice
    the length of the trimmed raw address (and within ``max_distance`` when given).

    ``normalized`` holds fines with ``lugar`` and ``address_key``; ``memo`` is the output of
    ``resolve_addresses``. Adds street, cp (null when unmatched) and the nearest distance.
    One row per input row.
    """
    joined = join_dimension(
        normalized,
        memo.select("address_key", F.col("street").alias("_street"), F.col("cp").alias("_cp"),
                    "distance"),
        "address_key", "left", dim_rows=memo_rows,
    )
    ok = F.col("distance") < 2 * F.length("lugar")
    if max_distance is not None:
        ok = ok & (F.col("distance") <= int(max_distance))
    return (
        joined.withColumn("street", F.when(ok, F.col("_street")))
        .withColumn("cp", F.when(ok, F.col("_cp")))
        .drop("_street", "_cp")
    )


def ambiguous_matches(keys_with_counts: DataFrame, gazetteer: DataFrame, memo: DataFrame) -> DataFrame:
    """Address keys whose nearest streets, at equal distance, carry two or more codes.

    ``keys_with_counts`` has one row per address_key with its fine count ``fines``. ``memo`` gives each
    address's nearest distance, so only streets that can be at that distance are compared.
    """
    pairs = gazetteer.select("street", "cp")
    target = materialize(
        memo.where(F.col("distance").isNotNull()).join(keys_with_counts, "address_key")
        .select("address_key", _form(pairs).alias("form"), "distance", F.col("cp").alias("chosen_cp"), "fines")
    )
    n_pairs = pairs.count()
    if n_pairs == 0:
        return target.select("address_key", "distance", F.array("chosen_cp").alias("codes"), "chosen_cp", "fines").limit(0)
    forms = target.select("form", "distance").distinct()
    found = _search(forms, target.count(), pairs, n_pairs, _codes_at, "form string, codes array<string>")
    codes = (
        found.groupBy("form")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("codes")))).alias("codes"))
        .where(F.size("codes") >= 2)
    )
    return target.join(codes, "form").select("address_key", "distance", "codes", "chosen_cp", "fines")
