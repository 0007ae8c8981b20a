"""A small hand-traced case: three feeds in, statuses and exact JSON messages out."""

from conftest import feed, gazetteer
from pyspark.sql import functions as F

from wxfines.operators.enrich import build_enrichment, encode_message

# All feed lines in this module are made up for the test.
GAZETTEER = [
    ";;;ALCALA;;;;;;;;;28014",
    ";;;ALCALA;;;;;;;;;28009",
    ";;;ALCALA;;;;;;;;;28009",
    ";;;GRAN VIA;;;;;;;;;28013",
    ";;;SERRANO;;;;;;;;;28006",
    ";;;SOL;;;;;;;;;28012",
]

# Row 3 corrects row 1 for one of its codes; row 4 is too short and is dropped.
WEATHER = [
    "A;28009-28014;2017;3;15;x;18.5 C;6.1 C;x;30 km/h;12 km/h;0.4",
    "B;28013;2017;3;15;x;19.0 C;7.0 C;x;25 km/h;;0.0",
    "A;28009;2017;3;15;x;18.9 C;6.1 C;x;30 km/h;12 km/h;1.2",
    "C;28006;2017;3;15;;;;;;;",
    "B;28013;2017;2;30;x;11 C;2 C;x;9 km/h;5 km/h;3.5",
]

FINES = [
    "LEVE;CL ALCALA 120;15;3;2017;10.30;90.0;SI;0;SER;PARKING; ;0",
    "GRAVE;GRAN VIA 32 - ESQUINA;15;3;2017;11.00;200;SI;3;POLICIA;SPEED;50;72",
    "LEVE;AV SERANO S/N;15;3;2017;12.00;60;NO;0;SER;PARKING;0;0",
    "LEVE;ALCALA 1;15;03;2017;13.00;60;NO;0;SER;PARKING;0;0",
    "LEVE;GRAN VIA;30;2;2017;14.00;;NO;0;SER;PARKING;0;0",
    "LEVE;7;15;3;2017;15.00;60;NO;0;SER;PARKING;0;0",
    "LEVE;SOL;15;3;2017;16.00;60;NO;0;SER;PARKING;;",
]

EXPECTED_JSON = {
    2: '{"fecha":"1489536000000","mes":"3","cp":"28009","importe":90.0,"puntos":"0",'
       '"maxTemp":18.9,"minTemp":6.1,"viento":12.0,"lluvia":1.2}',
    3: '{"fecha":"1489536000000","mes":"3","cp":"28013","importe":200.0,"puntos":"3",'
       '"maxTemp":19.0,"minTemp":7.0,"viento":0.0,"lluvia":0.0}',
    6: '{"fecha":"1488412800000","mes":"2","cp":"28013","importe":0.0,"puntos":"0",'
       '"maxTemp":11.0,"minTemp":2.0,"viento":5.0,"lluvia":3.5}',
}


def _run(spark):
    return build_enrichment(
        feed(spark, FINES), feed(spark, WEATHER, file="clima_201703.csv"), gazetteer(spark, GAZETTEER)
    )


def test_statuses_codes_and_distances(spark):
    run = _run(spark)
    rows = {
        r.seq: r
        for r in run.wide.select("seq", "address_key", "distance", "cp", "match_status").collect()
    }
    expected = {
        2: ("ALCALA", 0, "28009", "matched"),
        3: ("GRANVIA", 1, "28013", "matched"),
        4: ("SERANO", 1, "28006", "no_weather"),
        5: ("ALCALA", 0, "28009", "no_weather"),
        6: ("GRANVIA", 1, "28013", "matched"),
        7: ("", 3, None, "no_street"),
        8: ("SOL", 0, "28012", "no_weather"),
    }
    assert {s: (r.address_key, r.distance, r.cp, r.match_status) for s, r in rows.items()} == expected


def test_messages_are_exact_json(spark):
    run = _run(spark)
    values = {r.seq: r.value for r in encode_message(run.enriched).select("seq", "value").collect()}
    for seq, value in values.items():
        assert value == EXPECTED_JSON.get(seq, "")


def test_more_addresses_against_the_same_gazetteer(spark):
    addresses = ["12", "CALLE PEÑA 3", "calle Sol", "M-30 KM 12", "P. SAN SAN", "AV. SOL"]
    lines = [f"LEVE;{a};15;3;2017;10.00;60;NO;0;SER;PARKING;0;0" for a in addresses]
    run = build_enrichment(feed(spark, lines), feed(spark, WEATHER), gazetteer(spark, GAZETTEER))
    got = {
        r.lugar: (r.address_key, r.distance, r.cp)
        for r in run.matched.select("lugar", "address_key", "distance", "cp").collect()
    }
    assert got == {
        "12": ("", 3, "28012"),
        "CALLE PEÑA 3": ("PEA", 3, "28012"),
        "calle Sol": ("calleSol", 7, "28012"),
        "M-30 KM 12": ("M", 3, "28012"),
        "P. SAN SAN": ("SANSAN", 4, "28006"),
        "AV. SOL": ("AVSOL", 2, "28012"),
    }


def test_latest_weather_last_write_wins_whole(spark):
    run = _run(spark)
    latest = {r.key: r for r in run.latest.collect()}
    assert latest["28009-15-3-2017"].maxTemp == 18.9
    assert latest["28014-15-3-2017"].maxTemp == 18.5
    assert "28006-15-3-2017" not in latest
    assert latest["28013-15-3-2017"].viento == 0.0


def test_row_count_is_kept(spark):
    run = _run(spark)
    assert run.enriched.count() == len(FINES)
    assert run.enriched.where(F.col("error").isNotNull()).count() == 0
