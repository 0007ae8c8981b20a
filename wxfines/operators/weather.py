"""Weather lines: arity filter, unit stripping, fan-out per postal code, parsing and the
latest-record-per-key state with its audits.

A weather line is ``station;codes;year;month;day;name;tmax;tmin;humidity;gust;wind;rain``.
The feed publishes one keyed record per postal code (key ``code-day-month-year``) and the
consumer keeps, per key, the last record written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxfines.functions.dates import lenient_date
from wxfines.functions.numbers import coerce_double
from wxfines.functions.text import before_first_space, field, pinned, split_drop_trailing, trim_ctl

# Raw line positions whose unit suffix (' C', ' km/h') is cut off. Rain (11) is left as written.
UNIT_FIELDS = (6, 7, 9, 10)
CODES_POS = 1
YEAR_POS, MONTH_POS, DAY_POS = 2, 3, 4
STATION_POS = 0
# Lines of this many fields or fewer are dropped silently; fewer than FULL_ARITY are rejected.
MAX_DROPPED_ARITY = 9
FULL_ARITY = 12

# Positions inside a published record value: code;year;month;day;name;tmax;tmin;hum;gust;wind;rain
RECORD_MEASURES = {"maxTemp": 5, "minTemp": 6, "viento": 9, "lluvia": 10}
MIN_RECORD_FIELDS = 11
MEASURES = ["maxTemp", "minTemp", "viento", "lluvia"]
WEATHER_STATE_COLUMNS = [
    "key", "cp", "anio", "mes", "dia", "maxTemp", "minTemp", "viento", "lluvia", "seq", "code_pos",
]

REASON_BAD_ARITY = "bad_arity"
REASON_BAD_NUMBER = "bad_number"
REASON_TOO_FEW_FIELDS = "too_few_fields"


def weather_fields(lines: DataFrame) -> DataFrame:
    """Data lines with their fields (untrimmed, trailing empty fields dropped) and count."""
    return (
        lines.where(F.col("line_no") >= 1)
        .select("seq", "received", "file", "line_no", "line",
                pinned(split_drop_trailing("line")).alias("fields"))
        .withColumn("n_fields", F.size("fields"))
    )


def filter_weather_arity(lines: DataFrame) -> DataFrame:
    """Drop lines of nine or fewer fields; flag lines of ten or eleven as errors."""
    return (
        weather_fields(lines)
        .where(F.col("n_fields") > MAX_DROPPED_ARITY)
        .withColumn(
            "error", F.when(F.col("n_fields") < FULL_ARITY, F.lit(REASON_BAD_ARITY))
        )
    )


def strip_units(lines: DataFrame) -> DataFrame:
    """The four measures with units cut off, and rain as written, for full-arity lines."""
    full = weather_fields(lines).where(F.col("n_fields") >= FULL_ARITY)
    f = F.col("fields")
    return full.select(
        "seq",
        before_first_space(field(f, 6)).alias("max_temp"),
        before_first_space(field(f, 7)).alias("min_temp"),
        before_first_space(field(f, 9)).alias("gust"),
        before_first_space(field(f, 10)).alias("wind"),
        field(f, 11).alias("rain"),
    )


def _record_tail(fields):
    """Raw fields 2 onward joined by ';', with units cut off the measure fields."""
    parts = [
        before_first_space(field(fields, i)) if i in UNIT_FIELDS else field(fields, i)
        for i in range(2, FULL_ARITY)
    ]
    return F.concat_ws(";", *parts, F.slice(fields, FULL_ARITY + 1, F.size(fields)))


def explode_postal_codes(lines: DataFrame) -> DataFrame:
    """One row per non-empty postal code of a line's dash-separated code field."""
    with_codes = (
        lines.where(F.col("line_no") >= 1)
        .select("seq", F.split("line", ";", -1).alias("_all"))
        .where(F.size("_all") >= 2)
        .select("seq", split_drop_trailing(field(F.col("_all"), CODES_POS), "-").alias("_codes"))
    )
    return (
        with_codes.select("seq", F.posexplode("_codes").alias("code_pos", "cp"))
        .where(F.col("cp") != "")
        .select("seq", F.col("code_pos").cast("int"), "cp")
    )


def weather_feed_records(lines: DataFrame) -> DataFrame:
    """Keyed weather records: one per postal code of each full-arity line.

    Output: seq, received, file, line_no, line, code_pos, key, value. The key is
    ``code-day-month-year`` from the raw text; the value is the code followed by raw fields
    2 onward with units stripped.
    """
    ok = filter_weather_arity(lines).where(F.col("error").isNull())
    f = F.col("fields")
    staged = ok.select(
        "seq", "received", "file", "line_no", "line",
        _record_tail(f).alias("_tail"),
        split_drop_trailing(field(f, CODES_POS), "-").alias("_codes"),
        field(f, YEAR_POS).alias("_y"), field(f, MONTH_POS).alias("_m"),
        field(f, DAY_POS).alias("_d"),
    )
    exploded = staged.select(
        "*", F.posexplode("_codes").alias("code_pos", "_code")
    ).where(F.col("_code") != "")
    return exploded.select(
        "seq", "received", "file", "line_no", "line",
        F.col("code_pos").cast("int").alias("code_pos"),
        F.concat_ws("-", "_code", "_d", "_m", "_y").alias("key"),
        F.concat(F.col("_code"), F.lit(";"), F.col("_tail")).alias("value"),
    )


def weather_feed_publish(lines: DataFrame) -> DataFrame:
    """The weather feed as published: seq, code_pos, key, value."""
    return weather_feed_records(lines).select("seq", "code_pos", "key", "value")


def parse_weather_records(records: DataFrame) -> DataFrame:
    """Parse keyed records into cp, date texts and four typed measures, flagging bad ones.

    Extra columns of ``records`` pass through. The value is trimmed and split with trailing
    empty fields dropped; fewer than 11 fields, or a measure that is neither blank nor a finite
    decimal, gives a non-null ``error``.
    """
    staged = records.withColumn("_v", pinned(split_drop_trailing(trim_ctl("value"))))
    v = F.col("_v")
    measures = {name: coerce_double(trim_ctl(field(v, pos))) for name, pos in RECORD_MEASURES.items()}
    out = staged.select(
        "*",
        field(v, 0).alias("cp"), field(v, 1).alias("anio"),
        field(v, 2).alias("mes"), field(v, 3).alias("dia"),
        *[c.alias(n) for n, c in measures.items()],
    )
    bad_measure = F.lit(False)
    for name in MEASURES:
        bad_measure = bad_measure | F.col(name).isNull()
    error = (
        F.when(F.size(v) < MIN_RECORD_FIELDS, F.lit(REASON_TOO_FEW_FIELDS))
        .when(bad_measure, F.lit(REASON_BAD_NUMBER))
    )
    return out.withColumn("error", error).drop("_v")


def parse_weather(lines: DataFrame) -> DataFrame:
    """Parsed weather records of the weather feed, with seq, code_pos, key and error."""
    parsed = parse_weather_records(weather_feed_publish(lines))
    ok = F.col("error").isNull()
    fields = ["cp", "anio", "mes", "dia", *MEASURES]
    return parsed.select(
        "seq", "code_pos", "key", *[F.when(ok, F.col(c)).alias(c) for c in fields], "error"
    )


def accepted_weather(lines: DataFrame) -> DataFrame:
    """Parsed records without error, keeping received, file, line_no and the raw line."""
    return parse_weather_records(weather_feed_records(lines)).where(F.col("error").isNull())


def latest_per_key(records: DataFrame, columns: Sequence[str] = WEATHER_STATE_COLUMNS) -> DataFrame:
    """The record with the greatest (seq, code_pos) per key, all its fields from that record.

    Idempotent: applying it to its own output, or to its output plus the input, gives the same
    rows. Partial aggregation keeps a key's many versions from meeting in one task.
    """
    winner = F.max_by(
        F.struct(*[c for c in columns if c != "key"]),
        F.struct("seq", "code_pos"),
    )
    return records.groupBy("key").agg(winner.alias("_w")).select("key", "_w.*")


def latest_weather(lines: DataFrame) -> DataFrame:
    """Latest accepted weather per postal-code-and-day key."""
    return latest_per_key(accepted_weather(lines).select(*WEATHER_STATE_COLUMNS))


def weather_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine of bad weather: lines of ten or eleven fields, and records that fail parsing."""
    arity = (
        filter_weather_arity(lines)
        .where(F.col("error").isNotNull())
        .select("seq", F.lit(None).cast("int").alias("code_pos"), "file", "line_no", "line",
                F.col("error").alias("reason"))
    )
    bad_records = (
        parse_weather_records(weather_feed_records(lines))
        .where(F.col("error").isNotNull())
        .select("seq", "code_pos", "file", "line_no", "line",
                F.lit(REASON_BAD_NUMBER).alias("reason"))
    )
    return arity.unionByName(bad_records)


def weather_version_history(lines: DataFrame) -> DataFrame:
    """Every accepted version of each key written more than once, in write order."""
    acc = accepted_weather(lines)
    by_key = Window.partitionBy("key")
    ordered = by_key.orderBy("seq", "code_pos")
    changed = F.lit(False)
    for m in MEASURES:
        prev = F.lag(m).over(ordered)
        changed = changed | ~F.col(m).eqNullSafe(prev)
    versions = (
        acc.withColumn("_n", F.count(F.lit(1)).over(by_key))
        .where(F.col("_n") >= 2)
        .withColumn("version", F.row_number().over(ordered))
        .withColumn("changed", F.when(F.col("version") == 1, F.lit(False)).otherwise(changed))
        .withColumn("is_latest", F.col("version") == F.col("_n"))
    )
    return versions.select(
        "key", F.col("version").cast("int"), "seq", "code_pos", "received", *MEASURES,
        "is_latest", "changed",
    )


def weather_station_disagreements(lines: DataFrame) -> DataFrame:
    """(file, key) pairs reported by two or more stations whose measures differ."""
    acc = accepted_weather(lines).withColumn(
        "station", field(F.split("line", ";", -1), STATION_POS)
    )
    grouped = acc.groupBy("file", "key").agg(
        F.array_sort(F.collect_set("station")).alias("stations"),
        F.count(F.lit(1)).alias("versions"),
        (F.max("maxTemp") - F.min("maxTemp")).alias("max_temp_spread"),
        F.count_distinct(F.struct(*MEASURES)).alias("_variants"),
    )
    return grouped.where((F.size("stations") >= 2) & (F.col("_variants") >= 2)).select(
        "file", "key", "stations", "versions", "max_temp_spread"
    )


def daily_weather_series(latest: DataFrame) -> DataFrame:
    """One weather row per (trimmed cp, calendar day) from the latest-per-key table.

    Keys spelled differently ('5' and '05') can name the same day; the record with the
    greatest (seq, code_pos) stands.
    """
    dated = latest.select(
        trim_ctl("cp").alias("cp"),
        lenient_date("anio", "mes", "dia").alias("day"),
        *MEASURES, "seq", "code_pos",
    ).where(F.col("day").isNotNull())
    winner = F.max_by(F.struct(*MEASURES), F.struct("seq", "code_pos"))
    return dated.groupBy("cp", "day").agg(winner.alias("_w")).select("cp", "day", "_w.*")


def weather_rolling_means(latest: DataFrame) -> DataFrame:
    """Per cp and day: trailing seven-day mean max temperature and total rain (days present)."""
    series = daily_weather_series(latest).withColumn("_d", F.unix_date("day"))
    week = Window.partitionBy("cp").orderBy("_d").rangeBetween(-6, 0)
    return series.select(
        "cp", "day",
        F.count(F.lit(1)).over(week).cast("int").alias("days_present"),
        F.avg("maxTemp").over(week).alias("avg_max_temp"),
        F.sum("lluvia").over(week).alias("rain_7d"),
    )


def weather_monthly_extremes(latest: DataFrame) -> DataFrame:
    """Per cp and month: highest max, lowest min, total rain, rainy days and days present."""
    series = daily_weather_series(latest)
    return series.groupBy("cp", F.trunc("day", "month").alias("month")).agg(
        F.max("maxTemp").alias("max_temp"),
        F.min("minTemp").alias("min_temp"),
        F.sum("lluvia").alias("rain"),
        F.count(F.when(F.col("lluvia") > 0, 1)).cast("int").alias("rainy_days"),
        F.count(F.lit(1)).cast("int").alias("days"),
    )
