"""Approximate reports within their stated bounds, and the weather model against numpy."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from wxfines.operators import fines as fo
from wxfines.operators import matching, reports, sketches
from wxfines.operators.enrich import build_enrichment
from wxfines.sources import tables


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def normalized(spark, data_dir):
    return fo.stamp_event_day(matching.normalize_addresses(fo.accepted_fines(tables.fine_lines(spark, data_dir))))


def test_distinct_addresses_within_five_percent(normalized):
    est = {r.event_date: (r.fines, r.distinct_addresses) for r in sketches.approx_distinct_addresses(normalized).collect()}
    exact = normalized.where(F.col("event_date").isNotNull()).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("address_key").alias("d"))
    for r in exact.collect():
        n, d = est[r.event_date]
        assert n == r.n
        assert abs(d - r.d) <= 0.05 * r.d


def test_amount_quantiles_are_values_of_the_right_rank(normalized):
    values = {}
    for r in normalized.select("calificacion", "importe").collect():
        values.setdefault(r.calificacion, []).append(r.importe)
    for r in sketches.approx_amount_quantiles(normalized).collect():
        xs = sorted(values[r.calificacion])
        n = len(xs)
        assert r.fines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in xs
            lo, hi = xs.index(v), n - 1 - xs[::-1].index(v)
            assert min(abs(lo - q * n), abs(hi - q * n), 0 if lo <= q * n <= hi + 1 else n) <= 0.01 * n + 1


def test_heavy_hitters_bounds(normalized):
    counts = {r.address_key: r["count"] for r in normalized.groupBy("address_key").count().collect()}
    n = sum(counts.values())
    got = {r.address_key: r.fines for r in sketches.approx_top_addresses(normalized, 0.01).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
    for k, est in got.items():
        assert counts[k] >= 0.005 * n
        assert abs(est - counts[k]) <= 0.001 * n


def test_weather_model_matches_least_squares(spark, data_dir):
    run = build_enrichment(
        tables.fine_lines(spark, data_dir), tables.weather_lines(spark, data_dir),
        tables.gazetteer_lines(spark, data_dir),
    )
    got = {r.term: (r.coefficient, r.n_obs) for r in reports.fine_volume_weather_model(run.wide, run.latest).collect()}
    per_key = {r.key: r.n for r in run.wide.where("match_status = 'matched'").groupBy("key").agg(F.count(F.lit(1)).alias("n")).collect()}
    obs = run.latest.select("key", "maxTemp", "lluvia", "viento").collect()
    x = np.array([[1.0, o.maxTemp, o.lluvia, o.viento] for o in obs])
    y = np.array([float(per_key.get(o.key, 0)) for o in obs])
    coef = np.linalg.lstsq(x, y, rcond=None)[0]
    for term, c in zip(["intercept", "maxTemp", "lluvia", "viento"], coef):
        assert got[term][1] == len(obs)
        assert got[term][0] == pytest.approx(c, rel=1e-6, abs=1e-9)
