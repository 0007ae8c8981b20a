"""Replaying both feeds as published records, in one go, in parts and live."""

import time

import pytest
from conftest import feed, gazetteer

from wxfines.operators import gazetteer as go
from wxfines.plans import queries
from wxfines.streaming import replay

# All feed lines in this module are made up for the test.
FINES = [f"LEVE;{s};15;3;2017;10.00;60;NO;0;SER;P;0;0" for s in ("SOL", "MAYOR", "SOL ")] + ["LEVE;SOL"]
WEATHER = [f"S;28012;2017;3;15;x;{t} C;1 C;x;1 km/h;2 km/h;0.0" for t in (10, 20)]


@pytest.fixture()
def tables(spark):
    """Fines that arrive before the weather of their day; the second delivery repeats the first two."""
    fines = feed(spark, FINES).unionByName(feed(spark, FINES[:2], start_seq=50).where("line_no > 0"))
    return fines, feed(spark, WEATHER, start_seq=100), gazetteer(spark, [";;;SOL;;;;;;;;;28012", ";;;MAYOR;;;;;;;;;28013"])


EXPECTED = [(2, "matched"), (3, "no_weather"), (4, "matched")]


def statuses(spark, layout):
    return sorted((r.seq, r.match_status) for r in replay.replayed_messages(spark, layout).collect())


def test_each_fine_gives_one_message_with_the_latest_weather(spark, tables, tmp_path):
    for _ in range(2):
        layout, query = replay.start_replay(spark, str(tmp_path), *tables)
        query.awaitTermination()
        assert statuses(spark, layout) == EXPECTED
    values = {r.seq: r.value for r in replay.replayed_messages(spark, layout).collect()}
    assert '"maxTemp":20' in values[2] and values[3] == ""


def test_a_live_replay_goes_on_where_it_stopped(spark, tables, tmp_path):
    layout, query = replay.start_replay(spark, str(tmp_path / "a"), *tables, trigger={"processingTime": "1 second"})
    query.processAllAvailable()
    assert query.isActive and statuses(spark, layout) == EXPECTED
    query.stop()
    layout, query = replay.start_replay(spark, str(tmp_path / "a"), *tables, messages_sink=str(tmp_path / "sink"))
    query.awaitTermination()
    assert statuses(spark, layout) == EXPECTED
