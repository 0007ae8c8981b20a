"""Reports on a few rows whose results were worked out by hand."""

import datetime as dt

import pytest
from conftest import feed, gazetteer

from wxfines.operators import fines as fo
from wxfines.operators import reports
from wxfines.operators import weather as wo
from wxfines.operators.enrich import build_enrichment

# All feed lines in this module are made up for the test.
DAY = dt.date


def at(month, day, year=2024):
    return dt.datetime(year, month, day, 23, 30, tzinfo=dt.timezone.utc)


def fine(street, day, month=1, amount=10, severity="LEVE", points="1"):
    return f"{severity};{street};{day};{month};2024;9.30;{amount};SI;{points};P;H;0;0"


def weather(cp, day, tmax, rain, month=1):
    return f"S;{cp};2024;{month};{day};x;{tmax} C;1 C;x;1 km/h;4 km/h;{rain}"


@pytest.fixture(scope="module")
def feeds(spark):
    fines = feed(
        spark,
        [fine("SOL", 1), fine("SOL", 1, amount=20), fine("SOL", 2), fine("MAYOR", 2, severity="GRAVE"), fine("SOL", 1, month=2), fine("SOL", 9), fine("X", 1)],
        received=[at(1, 1), at(1, 3), at(1, 5), at(1, 5), at(2, 9), at(2, 9), at(3, 1), at(3, 1)],
    )
    january = feed(
        spark, [weather("28012-28013", 1, 10, "0.0"), weather("28012", 2, 20, "3.0"), weather("28013", 2, 6, "0.5"), weather("28012", 4, 30, "0.0")],
        file="january", start_seq=100, received=[at(1, 4)] * 5,
    )
    revised = feed(spark, [weather("28012", 1, 12, "0.0"), "S;28012;2024"], file="revised", start_seq=200, received=[at(1, 25)] * 3)
    late = feed(spark, [weather("28012", 1, 15, "12.0", month=2)], file="late", start_seq=300, received=[at(3, 1)] * 2)
    empty = feed(spark, [], file="empty", start_seq=400, received=[at(3, 2)])
    return fines, january.unionByName(revised).unionByName(late).unionByName(empty), gazetteer(spark, [";;;SOL;;;;;;;;;28012", ";;;MAYOR;;;;;;;;;28013"])


@pytest.fixture(scope="module")
def run(feeds):
    return build_enrichment(*feeds, max_distance=0)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_rollup(run):
    assert rows(reports.rollup_messages(run.wide)) == [
        (DAY(2024, 1, 1), "28012", 2, 30.0, 2, 12.0, 1.0, 4.0, 0.0),
        (DAY(2024, 1, 2), "28012", 1, 10.0, 1, 20.0, 1.0, 4.0, 3.0),
        (DAY(2024, 1, 2), "28013", 1, 10.0, 1, 6.0, 1.0, 4.0, 0.5),
        (DAY(2024, 2, 1), "28012", 1, 10.0, 1, 15.0, 1.0, 4.0, 12.0),
    ]


def test_trend_and_grouping_sets(run):
    assert rows(reports.monthly_postcode_trend(run.wide)) == [
        ("28012", DAY(2024, 1, 1), 3, 0, 3, 1.0), ("28012", DAY(2024, 2, 1), 1, 3, -2, 12.0), ("28013", DAY(2024, 1, 1), 1, 0, 1, 0.5),
    ]
    cube = {tuple(r)[:4]: tuple(r)[4:] for r in reports.fines_grouping_sets(run.wide).collect()}
    assert cube["all", None, None, None] == (7, 80.0, 5)
    assert cube["severity_month", "GRAVE", None, DAY(2024, 1, 1)] == (1, 10.0, 1)
    assert cube["cp_month", None, None, DAY(2024, 1, 1)] == (1, 10.0, 0)


def test_gaps_and_rolling_means(run, feeds):
    gaps = reports.weather_coverage_gaps(run.gazetteer, wo.accepted_weather(feeds[1]), run.wide)
    found = {(r.cp, r.day): r.fines for r in gaps.collect()}
    assert len(found) == 2 * 32 - 6
    assert {k: n for k, n in found.items() if n} == {("28012", DAY(2024, 1, 9)): 1}
    means = {(r.cp, r.day.month, r.day.day): tuple(r)[2:] for r in wo.weather_rolling_means(run.latest).collect()}
    assert means["28012", 1, 4] == (3, pytest.approx(62 / 3), 3.0)
    assert means["28012", 2, 1] == (1, 15.0, 12.0)


def test_streets_by_rain(run):
    assert rows(reports.fines_by_street_and_weather(run.wide, run.latest)) == [
        ("MAYOR", "28013", "dry", 0, 1, 0.0), ("MAYOR", "28013", "light", 1, 1, 1.0),
        ("SOL", "28012", "dry", 2, 2, 1.0), ("SOL", "28012", "heavy", 1, 1, 1.0), ("SOL", "28012", "moderate", 1, 1, 1.0),
    ]


def test_report_delay(feeds):
    once = fo.dedupe_fine_deliveries(feeds[0].unionByName(feeds[0].where("seq = 2").selectExpr("seq + 900 as seq", "received", "file", "line_no", "line")))
    got = reports.fine_report_delay(fo.stamp_event_day(fo.accepted_fines(once)))
    assert rows(got) == [
        (DAY(2024, 1, 1), 0, 3, 3, 0.5), (DAY(2024, 1, 1), 1, 1, 4, pytest.approx(4 / 6)), (DAY(2024, 1, 1), 2, 2, 6, 1.0), (DAY(2024, 2, 1), 0, 1, 1, 1.0),
    ]


def test_feed_lag(run, feeds):
    got = {r.file: tuple(r)[2:] for r in reports.weather_feed_lag(feeds[1], wo.accepted_weather(feeds[1]), run.keyed).collect()}
    assert got == {
        "january": (DAY(2024, 1, 4), 0, 1), "revised": (DAY(2024, 1, 1), 24, 2), "late": (DAY(2024, 2, 1), 29, 1), "empty": (None, None, 0),
    }
