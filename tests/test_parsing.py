"""Edge cases of fine, weather and gazetteer parsing."""

import datetime as dt

import pytest
from conftest import feed, gazetteer

from wxfines.functions.dates import epoch_millis_text, lenient_date
from wxfines.functions.text import address_key, trim_ctl
from wxfines.operators import fines as fo
from wxfines.operators import gazetteer as go
from wxfines.operators import weather as wo

# All feed lines in this module are made up for the test.
BASE = "LEVE;CL SOL 1;15;3;2017;10.00;{imp};NO;0;SER;PARKING;{lim};{vel}"


def _parse(spark, lines):
    return {r.seq: r for r in fo.parse_fines(feed(spark, lines)).collect()}


def test_numbers_blank_zero_and_bad_text_flagged(spark):
    lines = [
        BASE.format(imp="", lim=" ", vel=""),
        BASE.format(imp=" 90,5", lim="50", vel="70"),
        BASE.format(imp="1e999", lim="50", vel="70"),
        BASE.format(imp="NaN", lim="50", vel="70"),
        BASE.format(imp="2.5e1", lim="99999999999", vel="70"),
        BASE.format(imp="\t60\r", lim="+5", vel="-3"),
    ]
    rows = _parse(spark, lines)
    assert (rows[2].importe, rows[2].limite, rows[2].velocidad, rows[2].error) == (0.0, 0, 0, None)
    assert rows[3].error == "bad_number"
    assert rows[4].error == "bad_number"
    assert rows[5].error == "bad_number"
    assert rows[6].error == "bad_number"
    assert (rows[7].importe, rows[7].limite, rows[7].velocidad, rows[7].error) == (60.0, 5, -3, None)
    bad = {r.seq: r.bad_fields for r in fo.coerce_numbers(feed(spark, lines)).collect()}
    assert bad[3] == ["importe"] and bad[6] == ["limite"] and bad[2] == []


def test_short_lines_and_empty_lines_are_rejected(spark):
    lines = ["LEVE;SOL;1;1;2024", "", "  \t", BASE.format(imp="1", lim="", vel="") + ";EXTRA;1"]
    rejects = {r.seq: r.reason for r in fo.fine_rejects(feed(spark, lines)).collect()}
    assert rejects == {2: "too_few_fields", 3: "too_few_fields", 4: "too_few_fields"}


def test_trim_removes_control_characters_not_nbsp(spark):
    df = spark.createDataFrame([("\t\r x \x01",), (" x ",)], "s string")
    got = [r[0] for r in df.select(trim_ctl("s")).collect()]
    assert got == ["x", " x "]


@pytest.mark.parametrize(
    "lugar,key",
    [
        ("CL GRAN VIA 32 - ESQUINA", "GRANVIA"),
        ("AV. SOL", "AVSOL"),
        ("M-30 KM 12", "M"),
        ("calle Sol", "calleSol"),
        ("P. SAN SAN", "SANSAN"),
        ("CALLE  DOBLE", "DOBLE"),
        ("PEÑA ALTA", "PEAALTA"),
        ("SIN DATOS - X - Y", "SINDATOS"),
        ("", ""),
    ],
)
def test_address_key(spark, lugar, key):
    df = spark.createDataFrame([(lugar,)], "lugar string")
    assert df.select(address_key("lugar")).first()[0] == key


@pytest.mark.parametrize(
    "y,m,d,expected",
    [
        ("2017", "2", "30", dt.date(2017, 3, 2)),
        ("2017", "13", "1", dt.date(2018, 1, 1)),
        ("2017", "03", "015", dt.date(2017, 3, 15)),
        ("2017", "0", "0", dt.date(2016, 11, 30)),
        ("2017", "", "1", None),
        ("2017", "x", "1", None),
        ("9999", "12", "32", None),
        ("0", "12", "1", None),
        ("0", "13", "1", dt.date(1, 1, 1)),
        ("99999999999999999999", "1", "1", None),
    ],
)
def test_lenient_date(spark, y, m, d, expected):
    df = spark.createDataFrame([(y, m, d)], "a string, m string, d string")
    assert df.select(lenient_date("a", "m", "d")).first()[0] == expected


def test_epoch_millis_in_utc_and_madrid(spark):
    df = spark.createDataFrame([(dt.date(2017, 3, 15),)], "d date")
    assert df.select(epoch_millis_text("d")).first()[0] == "1489536000000"
    assert df.select(epoch_millis_text("d", "Europe/Madrid")).first()[0] == "1489532400000"


def test_weather_arity_and_units(spark):
    lines = [
        "E1;29001;2024;1;5",                                              # dropped
        "E1;29001;2024;1;5;N;1 C;2 C;3 %;4 km/h",                          # 10 fields: error
        "E1;29001;2024;1;5;N;1 C;2 C;3 %;4 km/h;5 km/h;;;",                # 11 fields: error
        "E1;29001;2024;1;5;N;18.5 C; 2 C;3 %;4 km/h;   ;0.4 mm",           # 12 fields
    ]
    wl = feed(spark, lines)
    arity = {r.seq: (r.n_fields, r.error) for r in wo.filter_weather_arity(wl).collect()}
    assert arity == {3: (10, "bad_arity"), 4: (11, "bad_arity"), 5: (12, None)}
    units = wo.strip_units(wl).collect()
    assert [(u.max_temp, u.min_temp, u.gust, u.wind, u.rain) for u in units] == [
        ("18.5", "", "4", "", "0.4 mm")
    ]
    rejects = {(r.seq, r.code_pos, r.reason) for r in wo.weather_rejects(wl).collect()}
    assert rejects == {(3, None, "bad_arity"), (4, None, "bad_arity"), (5, 0, "bad_number")}


def test_explode_codes_keeps_positions_and_repeats(spark):
    lines = ["E1;29001-29001--29002-;2024;1;5;N;1 C;2 C;3;4 km/h;5 km/h;0", "E2;--;x", "E3;  29003"]
    got = sorted((r.seq, r.code_pos, r.cp) for r in wo.explode_postal_codes(feed(spark, lines)).collect())
    assert got == [(2, 0, "29001"), (2, 1, "29001"), (2, 3, "29002"), (4, 0, "  29003")]


def test_weather_records_key_and_value(spark):
    lines = ["E1;29001-29002;2024;01;5;N;18.5 C;2 C;3 %;40 km/h;12 km/h;0.4;EXTRA"]
    recs = sorted(wo.weather_feed_publish(feed(spark, lines)).collect())
    assert [(r.code_pos, r.key, r.value) for r in recs] == [
        (0, "29001-5-01-2024", "29001;2024;01;5;N;18.5;2;3 %;40;12;0.4;EXTRA"),
        (1, "29002-5-01-2024", "29002;2024;01;5;N;18.5;2;3 %;40;12;0.4;EXTRA"),
    ]
    parsed = wo.parse_weather(feed(spark, lines)).collect()
    assert {(p.maxTemp, p.minTemp, p.viento, p.lluvia, p.error) for p in parsed} == {
        (18.5, 2.0, 12.0, 0.4, None)
    }


def test_latest_weather_is_idempotent(spark):
    lines = [
        "E1;29001;2024;1;5;N;1 C;2 C;3;4 km/h;5 km/h;0",
        "E2;29001-29001;2024;1;5;N;7 C;2 C;3;4 km/h;5 km/h;0",
        "E3;29001;2024;1;5;N;9,5 C;2 C;3;4 km/h;5 km/h;0",
    ]
    latest = wo.latest_weather(feed(spark, lines))
    rows = latest.collect()
    assert [(r.key, r.maxTemp, r.seq, r.code_pos) for r in rows] == [("29001-5-1-2024", 7.0, 3, 1)]
    again = wo.latest_per_key(latest.unionByName(latest))
    assert sorted(again.collect()) == sorted(rows)


def test_gazetteer_header_counts_and_short_lines(spark):
    lines = [
        "ID;VIA;TIPO;VIA;N;NUM;S;D;DN;B;X;Y;CP",
        "1;2;CALLE;SOL ;NUM;1;;1;C;1;1,0;2,0;29001;",
        "1;2;CALLE;SOL;NUM;1;;1;C;1;1,0;2,0;",
        "1;2;CALLE;SOL;NUM;1;;1;C;1;1,0;2,0;29002",
        "1;2;CALLE;SOL;NUM;1;;1;C;1;1,0;2,0;29002",
    ]
    g = go.load_gazetteer(gazetteer(spark, lines)).orderBy("street_rank").collect()
    assert [(r.street, r.cp, r.street_rank) for r in g] == [
        ("SOL", "29002", 1), ("SOL ", "29001", 2), ("VIA", "CP", 3)
    ]
    rej = go.gazetteer_rejects(gazetteer(spark, lines)).collect()
    assert [(r.n_fields, r.copies) for r in rej] == [(12, 1)]


def test_sampling_counts_per_file(spark):
    big = feed(spark, [f"l{i}" for i in range(1, 1601)], file="a.csv")
    exact = feed(spark, [f"l{i}" for i in range(1, 501)], file="b.csv", start_seq=5000)
    one = feed(spark, [f"l{i}" for i in range(1, 502)], file="c.csv", start_seq=9000)
    lines = big.unionByName(exact).unionByName(one)
    got = sorted((r.file, r.line_no) for r in fo.sample_every_nth(lines).collect())
    assert got == [("a.csv", 501), ("a.csv", 1001), ("a.csv", 1501), ("c.csv", 501)]


def test_dedupe_keeps_first_arrival(spark):
    a = feed(spark, ["x;1", "y;2"], file="a.csv")
    again = feed(spark, ["x;1", "y;changed"], file="a.csv", start_seq=100)
    got = sorted(
        (r.seq, r.line_no, r.line, r.copies)
        for r in fo.dedupe_fine_deliveries(a.unionByName(again)).collect()
    )
    assert got == [(2, 1, "x;1", 2), (3, 2, "y;2", 1), (102, 2, "y;changed", 1)]


def test_invalid_dates(spark):
    lines = [
        "LEVE;SOL;30;2;2017;10.00;1;NO;0;S;P;0;0",
        "LEVE;SOL;;2;2017;10.00;1;NO;0;S;P;0;0",
        "LEVE;SOL;05;02;2017;10.00;1;NO;0;S;P;0;0",
    ]
    got = {r.seq: r.problem for r in fo.invalid_fine_dates(fo.accepted_fines(feed(spark, lines))).collect()}
    assert got == {2: "rolled_over", 3: "not_numeric"}


def test_station_disagreements_and_version_history(spark):
    lines = [
        "E1;29001-29002;2024;1;5;N;10 C;2 C;3;4 km/h;5 km/h;0",
        "E2;29001;2024;1;5;N;12 C;2 C;3;4 km/h;5 km/h;0",
        "E3;29002;2024;1;5;N;10 C;2 C;3;4 km/h;5 km/h;0",
    ]
    wl = feed(spark, lines, file="clima_202401.csv")
    got = [(r.key, r.stations, r.versions, r.max_temp_spread)
           for r in wo.weather_station_disagreements(wl).collect()]
    assert got == [("29001-5-1-2024", ["E1", "E2"], 2, 2.0)]
    hist = sorted((r.key, r.version, r.is_latest, r.changed) for r in wo.weather_version_history(wl).collect())
    assert hist == [
        ("29001-5-1-2024", 1, False, False), ("29001-5-1-2024", 2, True, True),
        ("29002-5-1-2024", 1, False, False), ("29002-5-1-2024", 2, True, False),
    ]
