"""Geocoding queries need fines and a gazetteer only."""

import pytest
from conftest import feed, gazetteer

from wxfines.plans import queries


@pytest.fixture()
def folder(spark, tmp_path):
    """A feed folder without weather. Its lines are made up for the test."""
    fines = [f"LEVE;{a};5;1;2024;9.30;80;SI;0;POLICIA;HECHO;0;0" for a in ("CL SOL", "CALLE SOLL", "CL LUNAA")]
    feed(spark, fines).write.parquet(str(tmp_path / "fine_lines.parquet"))
    lines = [f"1;1;CALLE;{s};NUM;1;;1;D;1;0;0;{cp}" for s, cp in (("SOL", "29001"), ("LUNA", "29002"))]
    gazetteer(spark, lines).write.parquet(str(tmp_path / "gazetteer_lines.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize(
    "name",
    ["resolve_distinct_addresses", "match_streets", "ambiguous_matches", "unmatched_addresses", "match_distance_histogram",
     "top_streets_by_fines", "key_fines", "join_key_skew"],
)
def test_no_weather_is_needed(spark, folder, name):
    getattr(queries, name)(spark, folder).collect()


def test_matches_can_be_held_to_a_distance(spark, folder):
    def codes(**options):
        return [r.cp for r in queries.match_streets(spark, folder, **options).orderBy("seq").collect()]

    assert codes() == ["29001", "29001", "29002"]
    assert codes(max_distance=0) == ["29001", None, None]
