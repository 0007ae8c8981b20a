"""Fines, address points and postal codes on the map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxfines.functions.dates import lenient_date
from wxfines.functions.numbers import coordinate_or_null
from wxfines.functions.text import CORNER_SEPARATOR, field, split_all, split_drop_trailing, trim_ctl
from wxfines.operators.gazetteer import CP_POS, MIN_GAZETTEER_FIELDS, STREET_POS
from wxfines.operators.nearest import nearest_points
from wxfines.operators.weather import MEASURES, daily_weather_series
from wxfines.session import materialize

# Positions of the coordinates in a fine line and in a gazetteer line.
FINE_X, FINE_Y = 13, 14
POINT_X, POINT_Y = 10, 11
# Positions of the kind of number (NUM or KM) and the number in a gazetteer line.
POINT_KIND, POINT_NUMBER = 4, 5
# An address up to its last token of one to nine digits, which is the house number.
HOUSE_NUMBER_PATTERN = r"(?s)^(?:(.*) )?([0-9]{1,9})(?: .*)?\z"


def _hundredths(number: Column) -> Column:
    """A decimal rounded to two places, halves away from zero, in hundredths."""
    return (F.round(number, 2) * 100).cast("long")


def _exact_square(x: Column, y: Column, px: Column, py: Column) -> Column:
    dx, dy = (x - px).cast("decimal(19,0)"), (y - py).cast("decimal(19,0)")
    return dx * dx + dy * dy


def address_points(gazetteer_lines: DataFrame) -> DataFrame:
    """Gazetteer lines with a postal code and both coordinates: line, cp, x, y (exact decimals)."""
    f = F.col("_f")
    rows = gazetteer_lines.select("line", split_drop_trailing("line").alias("_f")).where(F.size("_f") >= MIN_GAZETTEER_FIELDS)
    return rows.select(
        "line", field(f, CP_POS).alias("cp"),
        coordinate_or_null(field(f, POINT_X)).alias("x"), coordinate_or_null(field(f, POINT_Y)).alias("y"),
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull())


def located_fines(accepted: DataFrame) -> DataFrame:
    """Accepted fines whose line carries both coordinates, with these as ``x`` and ``y`` in hundredths."""
    f = split_all("line")
    located = accepted.withColumn("x", _hundredths(coordinate_or_null(field(f, FINE_X)))).withColumn(
        "y", _hundredths(coordinate_or_null(field(f, FINE_Y)))
    )
    return located.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def check_geocoding(matched: DataFrame, gazetteer_lines: DataFrame) -> DataFrame:
    """Compare the code that each located fine got from its address with that of the nearest address point.

    ``matched`` holds located fines with the ``cp`` of their street. Returns seq, text_cp, point_cp, distance and agrees;
    point_cp and distance are null when there is no address point. Of points equally near, the smallest code counts.
    """
    points = address_points(gazetteer_lines).select(
        _hundredths(F.col("x")).alias("x"), _hundredths(F.col("y")).alias("y"), F.col("cp").alias("name")
    )
    nearest = nearest_points(matched.select("x", "y"), points, _exact_square)
    found = matched.select("seq", F.col("cp").alias("text_cp"), "x", "y").join(nearest, ["x", "y"], "left")
    return found.select(
        "seq", "text_cp", F.col("name").alias("point_cp"),
        (F.sqrt(F.col("distance").cast("double")) / 100).alias("distance"),
        F.coalesce(F.col("text_cp") == F.col("name"), F.lit(False)).alias("agrees"),
    )


def code_positions(gazetteer_lines: DataFrame) -> DataFrame:
    """Each postal code's mean position over its distinct address points: cp, x, y."""
    points = address_points(gazetteer_lines).distinct()
    mean = {c: F.sum(F.col(c).cast("decimal(38,10)")).cast("double") / F.count(F.lit(1)) for c in ("x", "y")}
    return points.groupBy("cp").agg(*[m.alias(c) for c, m in mean.items()])


def code_days(gazetteer: DataFrame, accepted_weather: DataFrame) -> DataFrame:
    """Every five-digit postal code on every day from the first to the last with weather: cp, day."""
    day = lenient_date("anio", "mes", "dia")
    first, last = accepted_weather.agg(F.min(day), F.max(day)).first()
    codes = gazetteer.select("cp").distinct().where(F.col("cp").rlike(r"^[0-9]{5}\z"))
    days = F.sequence(F.lit(first), F.lit(last)) if first else F.array().cast("array<date>")
    return codes.select("cp", F.explode(days).alias("day"))


def complete_weather(gazetteer: DataFrame, gazetteer_lines: DataFrame, latest: DataFrame) -> DataFrame:
    """Weather for every postal code and day, borrowed from the nearest code that has some where it is missing.

    ``latest`` is the latest weather for each key. Returns cp, day, source_cp, distance and the four measures; all but the first
    two are null when no code with a position has weather that day, or the code itself has no position. Distances are
    rounded to whole units before they are compared, and of codes equally near, the smallest lends.
    """
    series = daily_weather_series(latest)
    wanted = code_days(gazetteer, latest).join(series.select("cp", "day", F.lit(True).alias("own")), ["cp", "day"], "left")
    positions = code_positions(gazetteer_lines).where(F.col("cp").rlike(r"^[0-9]{5}\z"))
    lenders = series.join(positions, "cp").select("day", "x", "y", F.col("cp").alias("name"))
    missing = wanted.where("own is null").select("cp", "day").join(positions, "cp", "left")

    def whole_distance(x: Column, y: Column, px: Column, py: Column) -> Column:
        return F.round(F.hypot(x - px, y - py))

    borrowed = missing.join(nearest_points(missing.where("x is not null"), lenders, whole_distance, by=["day"], slack=1.0), ["day", "x", "y"], "left")
    sources = wanted.where("own").select("cp", "day", F.col("cp").alias("source_cp"), F.lit(0.0).alias("distance")).unionByName(
        borrowed.select("cp", "day", F.col("name").alias("source_cp"), "distance")
    )
    weather = series.select(F.col("cp").alias("source_cp"), "day", *MEASURES)
    return sources.join(weather, ["source_cp", "day"], "left").select("cp", "day", "source_cp", "distance", *MEASURES)


def numbered_points(gazetteer_lines: DataFrame) -> DataFrame:
    """Distinct address points with a house number: street, kind, number, cp, x, y (in hundredths)."""
    f = split_drop_trailing("line")
    number = trim_ctl(field(f, POINT_NUMBER))
    return (
        address_points(gazetteer_lines)
        .where(number.rlike(r"^[0-9]{1,9}\z"))
        .select(
            field(f, STREET_POS).alias("street"), trim_ctl(field(f, POINT_KIND)).alias("kind"), number.cast("int").alias("number"),
            "cp", _hundredths(F.col("x")).alias("x"), _hundredths(F.col("y")).alias("y"),
        )
        .distinct()
    )


def locate_fines(matched: DataFrame, points: DataFrame) -> DataFrame:
    """Place each geocoded fine at the address point of its street with the nearest house number.

    ``points`` is the output of ``numbered_points``. Kilometres are compared with kilometres only. Of points equally near, the smallest number,
    code, x and y count. Returns seq, street, house_number, point_number, cp, x and y. Without a house number or such a point, cp is
    that of the street and the point's columns are null.

    The search runs once for each distinct house number: it and the points of its street are sorted by number,
    and the last point before it and the first after it are compared.
    """
    cut = F.substring_index("lugar", CORNER_SEPARATOR, 1)
    before, digits = F.regexp_extract(cut, HOUSE_NUMBER_PATTERN, 1), F.regexp_extract(cut, HOUSE_NUMBER_PATTERN, 2)
    fines = matched.select(
        "seq", "street", F.col("cp").alias("street_cp"),
        F.when(F.col("street").isNotNull() & (digits != ""), digits.cast("int")).alias("house_number"),
        F.when((before == "KM") | before.endswith(" KM"), "KM").otherwise("NUM").alias("kind"),
    )
    place = ["street", "kind", "number"]
    best = points.groupBy(*place).agg(F.min(F.struct("cp", "x", "y")).alias("p"))
    best = best.select(*place, F.struct("number", "p.cp", "p.x", "p.y").alias("point"))
    wanted = fines.where("house_number is not null").select("street", "kind", F.col("house_number").alias("number")).distinct()
    both = best.withColumn("wanted", F.lit(False)).unionByName(wanted.withColumn("wanted", F.lit(True)), allowMissingColumns=True)
    street = Window.partitionBy("street", "kind")

    def up_to_here(order: Column) -> Column:
        return F.last("point", ignorenulls=True).over(street.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow))

    around = both.select(*place, "wanted", up_to_here(F.asc("number")).alias("below"), up_to_here(F.desc("number")).alias("above")).where("wanted")
    below_is_near = F.col("number") - F.col("below.number") <= F.col("above.number") - F.col("number")
    nearest = F.when(F.col("above").isNull() | below_is_near, F.col("below")).otherwise(F.col("above"))
    found = around.select("street", "kind", F.col("number").alias("house_number"), nearest.alias("point"))
    return fines.join(found, ["street", "kind", "house_number"], "left").select(
        "seq", "street", "house_number", F.col("point.number").alias("point_number"),
        F.when(F.col("point").isNotNull(), F.col("point.cp")).otherwise(F.col("street_cp")).alias("cp"),
        (F.col("point.x") / 100).alias("x"), (F.col("point.y") / 100).alias("y"),
    )


def fine_hotspots(located: DataFrame, points: DataFrame, size: int = 500) -> DataFrame:
    """Square cells of the map, with a score for how far fines cluster in and around each.

    ``located`` holds fines with x and y, each that of one of ``points`` (from ``numbered_points``). The map is the cells with a point. Returns cell_x, cell_y, fines,
    nearby (fines in the cell and those that touch it) and score: the Getis-Ord Gi* statistic, null when all cells are alike or touch this one.
    """

    def cell(x: Column, y: Column) -> list[Column]:
        return [F.floor(x / size).alias("cell_x"), F.floor(y / size).alias("cell_y")]

    counts = located.where("x is not null").groupBy(*cell(F.col("x"), F.col("y"))).agg(F.count(F.lit(1)).alias("fines"))
    cells = points.select(*cell(F.col("x") / 100, F.col("y") / 100)).distinct().join(counts, ["cell_x", "cell_y"], "left")
    cells = materialize(cells.fillna(0, ["fines"]))
    n, mean, deviation, alike = cells.agg(
        F.count(F.lit(1)), F.avg("fines"), F.stddev_pop("fines"), F.min("fines") == F.max("fines")
    ).first()
    if not n:
        return cells.select("*", F.col("fines").alias("nearby"), F.lit(None).cast("double").alias("score"))
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    touched = cells.select("*", F.explode(steps).alias("s")).groupBy(
        (F.col("cell_x") + F.col("s.i")).alias("cell_x"), (F.col("cell_y") + F.col("s.j")).alias("cell_y")
    ).agg(F.sum("fines").alias("nearby"), F.count(F.lit(1)).alias("w"))
    w = F.col("w")
    spread = F.lit(deviation) * F.sqrt((n * w - w * w) / F.lit(max(n - 1, 1)))
    score = F.when((w < n) & F.lit(not alike), F.round((F.col("nearby") - F.lit(mean) * w) / spread, 6))
    return cells.join(touched, ["cell_x", "cell_y"]).select("cell_x", "cell_y", "fines", "nearby", score.alias("score"))
