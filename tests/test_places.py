"""Nearest points, geocoding checks and borrowed weather against brute force."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

from conftest import feed, gazetteer
from pyspark.sql import functions as F

from wxfines.operators import gazetteer as go
from wxfines.operators import places
from wxfines.operators import weather as wo
from wxfines.operators.enrich import accepted_from_lines
from wxfines.operators.nearest import nearest_points

# All coordinates, streets and lines in this module are made up for the test.


def test_nearest_points_equal_brute_force(spark):
    rng = random.Random(3)
    points = [(rng.choice("ab"), rng.randint(-900, 900), rng.randint(-900, 900), f"p{rng.randint(0, 50)}") for _ in range(400)]
    points += [("a", 5, 5, "z"), ("a", 5, 5, "y"), ("c", 7, 7, "only")]
    where = [(rng.choice("abcd"), rng.randint(-1500, 1500), rng.randint(-1500, 1500)) for _ in range(200)] + [("a", 10**9, -(10**9)), ("a", 5, 5)]

    def square(x, y, px, py):
        return (x - px) * (x - px) + (y - py) * (y - py)

    got = nearest_points(
        spark.createDataFrame(where + where[:9], "g string, x long, y long"),
        spark.createDataFrame(points, "g string, x long, y long, name string"), square, by=["g"],
    )
    expected = {
        (g, x, y): min(((x - px) ** 2 + (y - py) ** 2, name) for pg, px, py, name in points if pg == g) for g, x, y in where if g != "d"
    }
    assert {(r.g, r.x, r.y): (r.distance, r.name) for r in got.collect()} == expected


def _point(cp, x, y, street="SOL"):
    return f"1;1;CALLE;{street};NUM;1;;1;D;1;{x};{y};{cp}"


def test_geocoding_check_takes_the_nearest_address_point(spark):
    lines = [_point("29001", "100,00", "200.5"), _point("29000", "100,00", "200,50"), _point("29002", "-3,005", "0"), _point("29003", "x", "1")]
    fines = [f"LEVE;SOL;5;1;2024;9.30;80;SI;0;P;H;0;0;{xy}" for xy in ("100;200,5", " 103,00 ;204.5", "-3,01;0", "1e2;5", "100", "0;0;9")]
    located = places.located_fines(accepted_from_lines(feed(spark, fines))).withColumn("cp", F.lit("29001"))
    got = {r.seq: tuple(r)[2:] for r in places.check_geocoding(located, gazetteer(spark, lines * 2)).collect()}
    assert got == {2: ("29000", 0.0, False), 3: ("29000", 5.0, False), 4: ("29002", 0.0, False), 7: ("29002", 3.01, False)}
    none = places.check_geocoding(located, gazetteer(spark, ["1;2"])).collect()
    assert {(r.text_cp, r.point_cp, r.distance, r.agrees) for r in none} == {("29001", None, None, False)} and len(none) == 4


def test_complete_weather_equals_brute_force(spark):
    rng = random.Random(9)
    codes = [f"29{i:03d}" for i in range(25)]
    places_of = {cp: [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(rng.randint(1, 3))] for cp in codes[:-2]}
    places_of[codes[3]] = places_of[codes[4]]
    lines = [_point(cp, f"{x},50", y) for cp, xy in places_of.items() for x, y in xy] + [_point(cp, "", "") for cp in codes[-2:]]
    lines += lines[:5] + [_point("2900", 1, 1)]
    own = {(cp, d): rng.randint(0, 30) for cp in codes for d in range(1, 7) if d != 4 and rng.random() < 0.25}
    own[codes[0], 1] = own[codes[0], 6] = 9
    weather = feed(spark, [f"S;{cp};2024;{'01' if d % 2 else 1};{d};x;{t} C;1 C;x;1 km/h;2 km/h;0.0" for (cp, d), t in own.items()])
    gaz = gazetteer(spark, lines)
    got = places.complete_weather(go.load_gazetteer(gaz), gaz, wo.latest_weather(weather)).collect()

    mean = {}
    for cp, xy in places_of.items():
        distinct = set(xy)
        mean[cp] = (sum(x + 0.5 for x, _ in distinct) / len(distinct), sum(y for _, y in distinct) / len(distinct))
    expected = {}
    for cp in codes:
        for d in range(1, 7):
            near = [
                (float(Decimal(math.dist(mean[cp], mean[o])).quantize(Decimal(1), ROUND_HALF_UP)), o)
                for o, day in own if day == d and o in mean and cp in mean
            ]
            distance, source = (0.0, cp) if (cp, d) in own else min(near, default=(None, None))
            expected[cp, d] = (source, distance, own.get((source, d)))
    assert {(r.cp, r.day.day): (r.source_cp, r.distance, r.maxTemp) for r in got} == expected
    assert len(got) == len(expected)


def test_fines_are_placed_by_house_number(spark):
    def point(street, kind, number, cp, x, y):
        return f"1;1;CALLE;{street};{kind};{number};;1;D;1;{x};{y};{cp}"

    points = places.numbered_points(gazetteer(spark, [
        point("SOL", "NUM", 10, "29001", "100,00", "7"), point("SOL", " NUM", 14, "29002", "-3,005", "8"), point("SOL", "NUM", 14, "29002", "-4", "8"),
        point("SOL", "KM", 12, "29003", "1", "1"), point("SOL", "NUM", "12B", "29004", "1", "1"), point("MAR", "NUM", 12, "29005", "x", "1"),
    ] * 2))
    addresses = ["SOL 12", "SOL 13 BIS", "SOL KM 3", "SOL 2 99 - ESQUINA MAR 1", "SOL S/N", "SOL 1234567890", "9", "SOL AKM 10"]
    matched = spark.createDataFrame([(i, a, "SOL", "29009") for i, a in enumerate(addresses)] + [(20, "MAR 12", "MAR", "29008"), (21, "X 3", None, None)], "seq long, lugar string, street string, cp string")
    got = {r.seq: tuple(r)[2:] for r in places.locate_fines(matched, points).collect()}
    ten, fourteen = (10, "29001", 100.0, 7.0), (14, "29002", -4.0, 8.0)
    assert got == {
        0: (12, *ten), 1: (13, *fourteen), 2: (3, 12, "29003", 1.0, 1.0), 3: (99, *fourteen), 4: (None, None, "29009", None, None),
        5: (None, None, "29009", None, None), 6: (9, *ten), 7: (10, *ten), 20: (12, None, "29008", None, None), 21: (None,) * 5,
    }


def test_hotspots_equal_the_statistic_worked_out_by_hand(spark):
    rng = random.Random(5)
    cells = {(x, y): rng.choice([0, 0, 1, 7]) for x in range(-2, 4) for y in range(3) if rng.random() < 0.8} | {(50, 50): 2}
    points = spark.createDataFrame([(x * 50000 + 1, y * 50000 + 49999) for x, y in cells], "x long, y long")
    fines = [(x * 500 + 0.01, y * 500 + 499.99) for (x, y), n in cells.items() for _ in range(n)] + [(None, None)]
    got = {(r.cell_x, r.cell_y): (r.fines, r.nearby, r.score) for r in places.fine_hotspots(spark.createDataFrame(fines, "x double, y double"), points).collect()}
    n = len(cells)
    mean = sum(cells.values()) / n
    deviation = math.sqrt(sum((v - mean) ** 2 for v in cells.values()) / n)
    assert set(got) == set(cells)
    for (x, y), (own, nearby, score) in got.items():
        near = [v for (a, b), v in cells.items() if abs(a - x) <= 1 and abs(b - y) <= 1]
        w = len(near)
        assert (own, nearby) == (cells[x, y], sum(near))
        assert abs(score - (sum(near) - mean * w) / (deviation * math.sqrt((n * w - w * w) / (n - 1)))) < 1e-5
    none = spark.createDataFrame([], "x double, y double")
    assert {r.score for r in places.fine_hotspots(none, points).collect()} == {None}
    assert places.fine_hotspots(none, points.limit(0)).count() == 0
