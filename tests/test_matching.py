"""The exact nearest-street search against brute force, and row numbering."""

import random

import pytest
from conftest import feed, gazetteer
from pyspark.sql import functions as F

from wxfines.operators import fines as fo
from wxfines.operators import gazetteer as go
from wxfines.operators import matching
from wxfines.operators.spelling import address_spelling_groups


# Street names, codes and address keys in this module are made up for the test.


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _random_words(rng, n, alphabet="ABCDEÑÓ ", lo=0, hi=14):
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(lo, hi))) for _ in range(n)]


def test_gazetteer_is_ranked_in_several_tasks(spark):
    pairs = sorted({(s, f"29{i % 3}") for i, s in enumerate(_random_words(random.Random(4), 500, lo=1))})
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        g = go.load_gazetteer(gazetteer(spark, [f";;;{s};;;;;;;;;{cp}" for s, cp in pairs]))
        rows = g.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(setting, before)
    assert sorted((r.street_rank, r.street, r.cp) for r in rows) == [(i, *p) for i, p in enumerate(pairs, 1)]
    assert len({r.task for r in rows}) > 1


@pytest.mark.parametrize("few_pairs", [0, matching.FEW_PAIRS])
def test_resolve_equals_brute_force(spark, monkeypatch, few_pairs):
    monkeypatch.setattr(matching, "FEW_PAIRS", few_pairs)
    rng = random.Random(7)
    streets = _random_words(rng, 40, lo=2, hi=12)
    codes = [f"2900{rng.randint(0, 9)}" for _ in streets]
    gaz_lines = [f";;;{s};;;;;;;;;{c}" for s, c in zip(streets, codes)]
    keys = _random_words(rng, 150, alphabet="ABCDEabc", lo=0, hi=20) + ["A" * 120]
    g = go.load_gazetteer(gazetteer(spark, gaz_lines))
    keys_df = spark.createDataFrame([(k,) for k in keys], "address_key string")
    got = {r.address_key: (r.street, r.cp, r.distance) for r in matching.resolve_addresses(keys_df, g).collect()}
    pairs = sorted({(s, c) for s, c in zip(streets, codes)})
    for k in set(keys):
        best = min(pairs, key=lambda p: (_levenshtein(k, p[0]), p[0], p[1]))
        assert got[k] == (best[0], best[1], _levenshtein(k, best[0])), k


def test_score_candidates_band_equals_filtered_all_pairs(spark):
    rng = random.Random(3)
    streets = _random_words(rng, 20, lo=1, hi=8)
    g = go.load_gazetteer(gazetteer(spark, [f";;;{s};;;;;;;;;29001" for s in streets]))
    keys_df = spark.createDataFrame([(k,) for k in _random_words(rng, 40, lo=0, hi=9)], "address_key string")
    every = matching.score_street_candidates(keys_df, g)
    near = matching.score_street_candidates(keys_df, g, max_distance=2)
    assert sorted(every.where("distance <= 2").collect()) == sorted(near.collect())
    for r in every.collect():
        assert r.distance == _levenshtein(r.address_key, r.street)


def test_match_threshold_uses_raw_length(spark):
    lines = ["LEVE;7;15;3;2017;1;1;NO;0;S;P;0;0", "LEVE;12;15;3;2017;1;1;NO;0;S;P;0;0",
             "LEVE;;15;3;2017;1;1;NO;0;S;P;0;0"]
    g = go.load_gazetteer(gazetteer(spark, [";;;SOL;;;;;;;;;28012"]))
    acc = matching.normalize_addresses(fo.accepted_fines(feed(spark, lines)))
    memo = matching.resolve_addresses(acc, g)
    got = {r.lugar: (r.cp, r.distance) for r in matching.match_streets(acc, memo).collect()}
    assert got == {"7": (None, 3), "12": ("28012", 3), "": (None, 3)}


def test_number_rows_matches_sorted_order(spark):
    rows = [(f"f{i % 7}", i) for i in range(2000)]
    df = spark.createDataFrame(rows, "file string, line_no int").repartition(13)
    got = [(r.file, r.line_no, r.offset) for r in fo.number_rows(df, "file", "line_no", bucket=64).collect()]
    expected = [(f, n, i) for i, (f, n) in enumerate(sorted(rows))]
    assert sorted(got, key=lambda x: x[2]) == expected


def test_spelling_groups_equal_brute_force(spark):
    keys = ["ALCALA", "ALCALO", "ALCAL", "ALCALAS", "BLCALO", "SERRANO", "SERANO", "SERRANOS",
            "ZZZZZ", "MAYOR", "MAYORES", "ABCDE", "ABCDF", "ABCDG", "XBCDG"]
    rows = [(i, k) for i, k in enumerate(keys * 2)]
    df = spark.createDataFrame(rows, "seq long, address_key string")
    got = {r.address_key: (r.group_id, r.group_size, r.fines) for r in address_spelling_groups(df).collect()}
    nodes = sorted(set(k for k in keys if len(k) >= 5))
    parent = {k: k for k in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in nodes:
        for b in nodes:
            if a < b and _levenshtein(a, b) == 1:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for k in nodes:
        comps.setdefault(find(k), []).append(k)
    expected = {k: (min(c), len(c), 2) for c in comps.values() for k in c}
    assert got == expected


def test_resolve_beyond_the_broadcast_bound_is_unchanged(spark, monkeypatch):
    from wxfines.operators import joins

    rng = random.Random(11)
    streets = _random_words(rng, 30, lo=2, hi=10)
    g = go.load_gazetteer(gazetteer(spark, [f";;;{s};;;;;;;;;2900{i % 7}" for i, s in enumerate(streets)]))
    keys_df = spark.createDataFrame([(k,) for k in _random_words(rng, 80, alphabet="ABCDE", lo=0, hi=16)], "address_key string")
    expected = sorted(matching.resolve_addresses(keys_df, g).collect())
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert sorted(matching.resolve_addresses(keys_df, g).collect()) == expected


def test_ambiguous_matches_equal_brute_force_and_join_no_pairs(spark):
    rng = random.Random(13)
    pairs = sorted({(s, f"2900{rng.randint(0, 4)}") for s in _random_words(rng, 40, lo=1, hi=6) * 2})
    g = go.load_gazetteer(gazetteer(spark, [f";;;{s};;;;;;;;;{c}" for s, c in pairs]))
    keys = sorted(set(_random_words(rng, 80, alphabet="ABCDEab", lo=0, hi=9)))
    counts = spark.createDataFrame([(k, len(k)) for k in keys], "address_key string, fines long")
    found = matching.ambiguous_matches(counts, g, matching.resolve_addresses(counts, g))
    assert "levenshtein" not in found._jdf.queryExecution().toString()
    expected = []
    for k in keys:
        distances = [(_levenshtein(k, s), s, c) for s, c in pairs]
        least = min(distances)
        codes = sorted({c for d, _, c in distances if d == least[0]})
        if len(codes) > 1:
            expected.append((k, least[0], codes, least[2], len(k)))
    assert sorted(tuple(r) for r in found.collect()) == expected


def test_addresses_meet_the_streets_of_a_large_gazetteer_at_once(spark):
    forms = spark.createDataFrame([("ABC",), ("ABD",)], "form string")
    streets = spark.createDataFrame([(word,) for word in "ABCDEFGHIJKLMNOP"], "street string")

    def count(some, block):
        return some.assign(streets=len(block))[["form", "streets"]]

    found = matching._search(forms, 2, streets, 450_000, count, "form string, streets long")
    assert sorted(tuple(r) for r in found.collect()) == [("ABC", 16), ("ABD", 16)]
