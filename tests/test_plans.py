"""Physical plans of the enrichment: built-in expressions only, broadcast lookups, no cartesian."""

import contextlib
import io
import os

from wxfines.operators.enrich import build_enrichment
from wxfines.sources import tables


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_enrichment_plan(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    run = build_enrichment(tables.fine_lines(spark, d), tables.weather_lines(spark, d), tables.gazetteer_lines(spark, d))
    plan = _plan(run.wide)
    for forbidden in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan
    assert plan.count("BroadcastHashJoin") >= 2
    assert "PushedFilters: [IsNotNull(line_no), GreaterThanOrEqual(line_no,1)]" in plan


def test_hot_address_beyond_the_broadcast_bound(spark, monkeypatch):
    """One address holds a third of all fines; with broadcasting disabled the lookups become
    shuffle joins and the result is the same."""
    from conftest import feed, gazetteer
    from wxfines.operators import joins
    from wxfines.operators.enrich import build_enrichment

    # Feed lines made up for the test.
    hot = ["LEVE;CL ALCALA 1;15;3;2017;1;60;NO;0;S;P;0;0"] * 300
    rest = [f"LEVE;SOL {i};15;3;2017;1;60;NO;0;S;P;0;0" for i in range(300)]
    rest += [f"LEVE;SERRANO {i};16;3;2017;1;60;NO;0;S;P;0;0" for i in range(300)]
    fines = feed(spark, hot + rest)
    weather = feed(spark, ["A;28009-28012;2017;3;15;x;18 C;6 C;x;3 km/h;1 km/h;0.4"])
    gaz = gazetteer(spark, [";;;ALCALA;;;;;;;;;28009", ";;;SOL;;;;;;;;;28012", ";;;SERRANO;;;;;;;;;28006"])
    expected = sorted(build_enrichment(fines, weather, gaz).enriched.collect())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    try:
        run = build_enrichment(fines, weather, gaz)
        plan = _plan(run.wide)
        got = sorted(run.enriched.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
    assert got == expected
    counts = {r.match_status: r["count"] for r in run.enriched.groupBy("match_status").count().collect()}
    assert counts == {"matched": 600, "no_weather": 300}


def test_dates_are_computed_once_for_a_row(spark):
    """The search for invalid dates uses a fine's date several times, but computes it in one place."""
    from conftest import feed
    from wxfines.operators import fines as fine_ops

    invalid = fine_ops.invalid_fine_dates(fine_ops.accepted_fines(feed(spark, [])))
    # The date expression itself names this function three times.
    assert _plan(invalid).count("make_date") <= 3
