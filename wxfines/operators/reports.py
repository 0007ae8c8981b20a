"""Reports over enriched fines, geocoding results and the weather state.

Every report is a grouped aggregation (partial aggregation before the shuffle, so a hot postal
code or street never lands whole on one task) or a window over already-aggregated groups.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxfines.functions.dates import lenient_date, utc_date
from wxfines.functions.numbers import integer_or_null
from wxfines.functions.text import trim_ctl
from wxfines.operators.enrich import STATUS_MATCHED
from wxfines.operators.joins import join_dimension
from wxfines.operators.places import code_days


def _matched():
    return F.col("match_status") == STATUS_MATCHED


def _points():
    """Licence points of a row when its trimmed text is an optionally signed integer."""
    return integer_or_null("puntos")


def rollup_messages(wide: DataFrame) -> DataFrame:
    """Per day and postal code over matched messages: count, amount, points, mean weather."""
    rows = wide.where(_matched() & F.col("fecha").isNotNull())
    return rows.groupBy(F.col("event_date").alias("day"), "cp").agg(
        F.count(F.lit(1)).alias("fines"),
        F.sum("importe").alias("amount"),
        F.coalesce(F.sum(_points()), F.lit(0)).cast("long").alias("points"),
        F.avg("maxTemp").alias("avg_max_temp"),
        F.avg("minTemp").alias("avg_min_temp"),
        F.avg("viento").alias("avg_wind"),
        F.avg("lluvia").alias("avg_rain"),
    )


_LEVELS = {0: "severity_cp_month", 2: "severity_month", 4: "cp_month", 6: "month", 7: "all"}


def fines_grouping_sets(wide: DataFrame) -> DataFrame:
    """Cube-like dashboard: fines, amount and matched by severity, cp and month, with subtotals."""
    rows = wide.where(F.col("fecha").isNotNull()).withColumn(
        "month", F.trunc("event_date", "month")
    )
    sets = [
        ["calificacion", "cp", "month"], ["calificacion", "month"], ["cp", "month"], ["month"], [],
    ]
    agg = rows.groupingSets(sets, "calificacion", "cp", "month").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("fines"),
        F.sum("importe").alias("amount"),
        F.count(F.when(_matched(), 1)).alias("matched"),
    )
    level = F.lit(None).cast("string")
    for gid, name in _LEVELS.items():
        level = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(level)
    return agg.select(
        level.alias("level"), "calificacion", "cp", "month", "fines", "amount", "matched"
    )


def daily_top_postcodes(wide: DataFrame, top: int = 3) -> DataFrame:
    """For each day, the ``top`` postal codes with the most matched fines."""
    per_day = (
        wide.where(_matched() & F.col("fecha").isNotNull())
        .groupBy(F.col("event_date").alias("day"), "cp")
        .agg(F.count(F.lit(1)).alias("fines"), F.max("lluvia").alias("lluvia"))
    )
    w = Window.partitionBy("day").orderBy(F.desc("fines"), F.asc("cp"))
    return (
        per_day.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("day", "rank", "cp", "fines", "lluvia")
    )


def monthly_postcode_trend(wide: DataFrame) -> DataFrame:
    """Matched fines per postal code and month, with the change from the previous month."""
    monthly = (
        wide.where(_matched() & F.col("fecha").isNotNull())
        .groupBy("cp", F.trunc("event_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("fines"), F.avg("lluvia").alias("avg_rain"))
    )
    previous = monthly.select(
        "cp", F.add_months("month", 1).alias("month"), F.col("fines").alias("prev_fines")
    )
    joined = monthly.join(previous, ["cp", "month"], "left").withColumn(
        "prev_fines", F.coalesce("prev_fines", F.lit(0)).cast("long")
    )
    return joined.select(
        "cp", "month", "fines", "prev_fines",
        (F.col("fines") - F.col("prev_fines")).alias("change"), "avg_rain",
    )


def _top_k(df: DataFrame, order, k: int, keep) -> DataFrame:
    """The first k rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans a per-partition top-k merged at the end, so only k rows per
    partition move; the ranking window then runs over those k rows alone.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(*keep, "rank")


def top_streets_by_fines(matched: DataFrame, k: int = 20) -> DataFrame:
    """The k streets with the most geocoded fines (ties by street)."""
    per_street = (
        matched.where(F.col("street").isNotNull())
        .groupBy("street")
        .agg(
            F.count(F.lit(1)).alias("fines"),
            F.sum("importe").alias("amount"),
            F.count_distinct("cp").cast("int").alias("codes"),
        )
    )
    return _top_k(per_street, [F.desc("fines"), F.asc("street")], k,
                  ["street", "fines", "amount", "codes"])


def top_offences(accepted: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent offence texts with their amount and points (ties by text)."""
    per_offence = accepted.groupBy("hecho").agg(
        F.count(F.lit(1)).alias("fines"),
        F.sum("importe").alias("amount"),
        F.coalesce(F.sum(_points()), F.lit(0)).cast("long").alias("points"),
    )
    return _top_k(per_offence, [F.desc("fines"), F.asc("hecho")], k,
                  ["hecho", "fines", "amount", "points"])


def join_key_skew(keyed: DataFrame, k: int = 20) -> DataFrame:
    """The k weather lookup keys carrying the most fines, with their share of keyed fines."""
    rows = keyed.where(F.col("key").isNotNull())
    per_key = rows.groupBy("key").agg(F.count(F.lit(1)).alias("fines"))
    total = per_key.agg(F.sum("fines")).first()[0] or 0
    top = _top_k(per_key, [F.desc("fines"), F.asc("key")], k, ["key", "fines"])
    return top.select(
        "key", "fines", (F.col("fines") / F.lit(float(total))).alias("share"), "rank"
    )


def severity_summary(wide: DataFrame) -> DataFrame:
    """Per severity class: fines, amount, points, discount share and share that found weather."""
    return wide.groupBy("calificacion").agg(
        F.count(F.lit(1)).alias("fines"),
        F.sum("importe").alias("amount"),
        F.coalesce(F.sum(_points()), F.lit(0)).cast("long").alias("points"),
        F.avg(F.when(F.col("descuento") == "SI", 1.0).otherwise(0.0)).alias("discount_share"),
        F.avg(F.when(_matched(), 1.0).otherwise(0.0)).alias("matched_share"),
    )


def speeding_excess(accepted: DataFrame) -> DataFrame:
    """Speeding fines by speed limit and ten-wide band of the excess over it."""
    rows = accepted.where((F.col("limite") > 0) & (F.col("velocidad") > F.col("limite")))
    excess = F.col("velocidad") - F.col("limite")
    band = F.least(F.floor((excess - 1) / 10) * 10 + 1, F.lit(51)).cast("int")
    return rows.groupBy("limite", band.alias("excess_band")).agg(
        F.count(F.lit(1)).alias("fines"),
        F.sum("importe").alias("amount"),
        F.max("velocidad").alias("max_speed"),
    )


def issuer_monthly(stamped: DataFrame) -> DataFrame:
    """Fines, amount and points per issuer and calendar month."""
    rows = stamped.where(F.col("event_date").isNotNull())
    return rows.groupBy("denunciante", F.trunc("event_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("fines"),
        F.sum("importe").alias("amount"),
        F.coalesce(F.sum(_points()), F.lit(0)).cast("long").alias("points"),
    )


def fines_by_hour(wide: DataFrame) -> DataFrame:
    """Fines by hour of day (null when the time text is not an hour 0-23)."""
    head = F.substring_index("hora", ".", 1)
    hour = F.when(head.rlike(r"^[0-9]{1,2}\z") & (head.try_cast("int") <= 23), head.try_cast("int"))
    return wide.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("fines"),
        F.sum("importe").alias("amount"),
        F.count(F.when(_matched(), 1)).alias("matched"),
        F.count(F.when(_matched() & (F.col("lluvia") > 0), 1)).alias("rainy"),
    )


def _rain_band():
    rain = F.col("lluvia")
    band = F.when(rain >= 10, "heavy").when(rain >= 2.5, "moderate").when(rain > 0, "light").otherwise("dry")
    return band.alias("rain_band")


def fines_by_weather_band(wide: DataFrame) -> DataFrame:
    """Matched fines by rain band and five-degree maximum-temperature band."""
    temp_band = (F.floor(F.col("maxTemp") / 5) * 5).cast("int")
    return (
        wide.where(_matched())
        .groupBy(_rain_band(), temp_band.alias("temp_band"))
        .agg(F.count(F.lit(1)).alias("fines"), F.sum("importe").alias("amount"))
        .withColumn("avg_amount", F.col("amount") / F.col("fines"))
    )


def matched_fines_per_key(wide: DataFrame) -> DataFrame:
    return (
        wide.where(_matched()).groupBy("key").agg(F.count(F.lit(1)).alias("_fines"))
    )


def rain_effect_by_postcode(wide: DataFrame, latest: DataFrame) -> DataFrame:
    """Per postal code: mean matched fines per rainy day against per dry day."""
    days = latest.select("key", "cp", (F.col("lluvia") > 0).alias("_rainy")).join(
        matched_fines_per_key(wide), "key", "left"
    )
    n = F.coalesce(F.col("_fines"), F.lit(0))
    out = days.groupBy("cp").agg(
        F.count(F.when(F.col("_rainy"), 1)).alias("rainy_days"),
        F.count(F.when(~F.col("_rainy"), 1)).alias("dry_days"),
        F.sum(F.when(F.col("_rainy"), n).otherwise(0)).cast("long").alias("rainy_fines"),
        F.sum(F.when(~F.col("_rainy"), n).otherwise(0)).cast("long").alias("dry_fines"),
    )
    return out.select(
        "cp", "rainy_days", "dry_days", "rainy_fines", "dry_fines",
        F.when(F.col("rainy_days") > 0, F.col("rainy_fines") / F.col("rainy_days")).alias("avg_rainy"),
        F.when(F.col("dry_days") > 0, F.col("dry_fines") / F.col("dry_days")).alias("avg_dry"),
    )


MODEL_TERMS = ["intercept", "maxTemp", "lluvia", "viento"]


def fine_volume_weather_model(wide: DataFrame, latest: DataFrame) -> DataFrame:
    """Ordinary least squares of daily matched fines per key on maxTemp, rain and wind.

    The cross-product sums of the design matrix are aggregated on the cluster; only the fixed
    4x4 system reaches the driver, where it is solved.
    """
    spark = wide.sparkSession
    obs = latest.select("key", "maxTemp", "lluvia", "viento").join(
        matched_fines_per_key(wide), "key", "left"
    ).select(
        F.lit(1.0).alias("intercept"), "maxTemp", "lluvia", "viento",
        F.coalesce(F.col("_fines"), F.lit(0)).cast("double").alias("y"),
    )
    xs = MODEL_TERMS
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}") for i, a in enumerate(xs)
            for j, b in enumerate(xs) if j >= i]
    sums += [F.sum(F.col(a) * F.col("y")).alias(f"xy_{i}") for i, a in enumerate(xs)]
    stats = obs.agg(F.count(F.lit(1)).alias("n"), *sums).first()
    n_obs = int(stats["n"])
    k = len(xs)
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    if n_obs:
        for i in range(k):
            xty[i] = stats[f"xy_{i}"]
            for j in range(i, k):
                xtx[i, j] = xtx[j, i] = stats[f"xx_{i}_{j}"]
        coef = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    else:
        coef = np.full(k, np.nan)
    rows = [(term, float(c), n_obs) for term, c in zip(xs, coef)]
    return spark.createDataFrame(rows, "term string, coefficient double, n_obs bigint")


def match_distance_histogram(matched: DataFrame) -> DataFrame:
    """Fines per nearest-street distance, with how many of them matched."""
    return matched.groupBy("distance").agg(
        F.count(F.lit(1)).alias("fines"),
        F.count(F.when(F.col("cp").isNotNull(), 1)).alias("matched"),
    ).select(F.col("distance").cast("int"), "fines", "matched")


def unmatched_addresses(matched: DataFrame) -> DataFrame:
    """Raw addresses that found no street, with their key, distance and fine count."""
    return (
        matched.where(F.col("cp").isNull())
        .groupBy("lugar")
        .agg(
            F.first("address_key").alias("address_key"),
            F.first("distance").alias("distance"),
            F.count(F.lit(1)).alias("fines"),
        )
        .select("lugar", "address_key", F.col("distance").cast("int"), "fines")
    )


def weather_coverage_gaps(gazetteer: DataFrame, accepted_weather: DataFrame, wide: DataFrame) -> DataFrame:
    """Postal code and day pairs with no accepted weather, with the fines that fall on them.

    The calendar of each code is generated from the weather's date range (a generator, not a
    join), and covered pairs are removed with an anti-join.
    """
    dated = accepted_weather.select(
        trim_ctl("cp").alias("cp"), lenient_date("anio", "mes", "dia").alias("day")
    ).where(F.col("day").isNotNull())
    gaps = code_days(gazetteer, accepted_weather).join(dated.distinct(), ["cp", "day"], "left_anti")
    fines = wide.where(F.col("cp").isNotNull()).groupBy(
        "cp", F.col("event_date").alias("day")
    ).agg(F.count(F.lit(1)).alias("fines"))
    return gaps.join(fines, ["cp", "day"], "left").select(
        "cp", "day", F.coalesce("fines", F.lit(0)).cast("long").alias("fines")
    )


def fines_by_street_and_weather(wide: DataFrame, latest: DataFrame) -> DataFrame:
    """Matched fines per street and rain band, beside the number of days with such rain in the street's postal code.

    A band that occurred in the code but without fines in the street shows 0 fines.
    """
    fines = wide.where(_matched()).groupBy("street", "cp", _rain_band()).agg(F.count(F.lit(1)).alias("fines"))
    days = latest.groupBy("cp", _rain_band()).agg(F.count(F.lit(1)).alias("days"))
    offered = fines.select("street", "cp").distinct().join(days, "cp")
    both = fines.join(offered, ["street", "cp", "rain_band"], "full")
    return both.select(
        "street", "cp", "rain_band",
        F.coalesce("fines", F.lit(0)).cast("long").alias("fines"), F.coalesce("days", F.lit(0)).cast("long").alias("days"),
    ).withColumn("fines_per_day", F.when(F.col("days") > 0, F.col("fines") / F.col("days")))


def fine_report_delay(stamped: DataFrame) -> DataFrame:
    """How many of a month's fines were reported how many months later, and the share reported by then.

    ``stamped`` holds each delivered fine once, with ``event_date`` and ``received``. The delay is negative for fines dated
    in a later month than they arrived.
    """
    arrived = utc_date("received")
    delay = (F.year(arrived) - F.year("event_date")) * 12 + F.month(arrived) - F.month("event_date")
    fines = (
        stamped.where(F.col("event_date").isNotNull())
        .groupBy(F.trunc("event_date", "month").alias("month"), delay.cast("int").alias("delay"))
        .agg(F.count(F.lit(1)).alias("fines"))
    )
    month = Window.partitionBy("month")
    reported = F.sum("fines").over(month.orderBy("delay").rowsBetween(Window.unboundedPreceding, 0))
    return fines.withColumn("reported", reported).withColumn("share", F.col("reported") / F.sum("fines").over(month))


def weather_feed_lag(weather_lines: DataFrame, accepted_weather: DataFrame, keyed: DataFrame) -> DataFrame:
    """Per weather file: first arrival, last day covered, the days between, and the fines that came before their weather.

    ``keyed`` holds fines with their weather key and arrival. For each key, fines are counted between the arrivals of
    the files that have it; running totals then give each file its earlier fines. So no fine is paired with a file.
    """
    files = weather_lines.groupBy("file").agg(F.min("received").alias("first_received"))
    covered = accepted_weather.groupBy("file").agg(F.max(lenient_date("anio", "mes", "dia")).alias("last_day"))
    arrivals = (
        accepted_weather.select("file", "key").distinct().join(files, "file")
        .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("first_received", "file"))).alias("arrivals"))
    )
    before = F.size(F.filter("arrivals", lambda a: a["first_received"] <= F.col("received")))
    counts = (
        join_dimension(keyed.where(F.col("key").isNotNull()).select("key", "received"), arrivals, "key", "inner")
        .groupBy("key", before.alias("after_files")).agg(F.count(F.lit(1)).alias("n"))
    )
    early = (
        counts.join(arrivals, "key")
        .select("n", "after_files", F.posexplode("arrivals").alias("place", "arrival"))
        .where(F.col("after_files") <= F.col("place"))
        .groupBy("arrival.file").agg(F.sum("n").alias("early_fines"))
    )
    return files.join(covered, "file", "left").join(early, "file", "left").select(
        "file", "first_received", "last_day", F.datediff(utc_date("first_received"), "last_day").alias("lag_days"),
        F.coalesce("early_fines", F.lit(0)).cast("long").alias("early_fines"),
    )
