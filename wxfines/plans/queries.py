"""One callable per named query: ``fn(spark, data_dir) -> DataFrame``.

``data_dir`` holds the feed tables as ``fine_lines.parquet``, ``weather_lines.parquet`` and
``gazetteer_lines.parquet``. Queries whose job writes tables (enrichment, feeds, quarantines,
de-duplication) write under a fresh folder in the session's checkpoint root and return what
they wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxfines.operators import enrich as enrich_ops
from wxfines.operators import fines as fine_ops
from wxfines.operators import gazetteer as gaz_ops
from wxfines.operators import matching, places, reports, sketches, spelling
from wxfines.operators import weather as wx_ops
from wxfines.operators.enrich import ENRICHED_COLUMNS, build_enrichment
from wxfines.plans import jobs
from wxfines.session import materialize, scratch_dir
from wxfines.sources import tables
from wxfines.sources.feeds import scan_feed_lines
from wxfines.sources.sinks import write_table


_spread = tables.spread


def _fines(spark: SparkSession, d: str) -> DataFrame:
    return _spread(tables.fine_lines(spark, d), "seq")


def _weather(spark: SparkSession, d: str) -> DataFrame:
    return _spread(tables.weather_lines(spark, d), "seq")


def _gazetteer(spark: SparkSession, d: str) -> DataFrame:
    return tables.gazetteer_lines(spark, d)


def _validated(spark: SparkSession, d: str) -> DataFrame:
    return jobs.write_validated_fines(spark, _fines(spark, d), scratch_dir(spark, "fines-validated"))


def _validated_run(spark: SparkSession, d: str) -> tuple[enrich_ops.Enrichment, DataFrame]:
    """The enrichment of ``d`` and the validated fine lines it is built from."""
    validated = _validated(spark, d)
    run = build_enrichment(
        _fines(spark, d), _weather(spark, d), _gazetteer(spark, d),
        accepted=enrich_ops.accepted_from_validated(validated),
    )
    return run, validated


def _geocoding(spark: SparkSession, d: str, max_distance: int | None = None) -> enrich_ops.Geocoding:
    """The geocoded fines of ``d``; works without a weather table."""
    accepted = enrich_ops.accepted_from_validated(_validated(spark, d))
    return enrich_ops.geocode_fines(accepted, _gazetteer(spark, d), max_distance)


def _enrichment(spark: SparkSession, d: str) -> enrich_ops.Enrichment:
    return _validated_run(spark, d)[0]


def _wide(spark: SparkSession, d: str) -> DataFrame:
    """The enriched rows of ``d`` with every fine field; a report reads only those it selects."""
    return _enrichment(spark, d).wide


def _accepted(spark: SparkSession, d: str) -> DataFrame:
    return fine_ops.accepted_fines(_fines(spark, d))


def _normalized(spark: SparkSession, d: str) -> DataFrame:
    return matching.normalize_addresses(_accepted(spark, d))


# --- scans, feeds and parsing -------------------------------------------------------------

def scan_feed_dir(spark: SparkSession, d: str) -> DataFrame:
    """Data lines of the fine report files, one per distinct (file, line_no, line)."""
    return scan_feed_lines(_fines(spark, d))


def scan_gazetteer(spark: SparkSession, d: str) -> DataFrame:
    """(street, cp, error) per gazetteer line, header included."""
    return gaz_ops.scan_gazetteer(_gazetteer(spark, d))


def sample_every_nth(spark: SparkSession, d: str, n: int = 500) -> DataFrame:
    """Data lines n+1, 2n+1, ... of each fine report file."""
    return fine_ops.sample_every_nth(_fines(spark, d), n)


def fine_feed_publish(spark: SparkSession, d: str, n: int = 500) -> DataFrame:
    """The fine feed job: publish the sampled, trimmed lines to a folder and return them."""
    sink = scratch_dir(spark, "fine-feed")
    jobs.fine_feed_job(_fines(spark, d), sink, n)
    return spark.read.parquet(sink).select("file", "line_no", "offset", "key", "value")


def weather_feed_publish(spark: SparkSession, d: str) -> DataFrame:
    """The weather feed job: publish keyed records per postal code and return them."""
    base = scratch_dir(spark, "weather-feed")
    sink = os.path.join(base, "records")
    jobs.weather_feed_job(_weather(spark, d), sink, os.path.join(base, "rejects"))
    return spark.read.parquet(sink).select("seq", "code_pos", "key", "value")


def filter_weather_arity(spark: SparkSession, d: str) -> DataFrame:
    return wx_ops.filter_weather_arity(_weather(spark, d)).select(
        "seq", F.col("n_fields").cast("int"), "fields", "error"
    )


def explode_postal_codes(spark: SparkSession, d: str) -> DataFrame:
    return wx_ops.explode_postal_codes(_weather(spark, d))


def strip_units(spark: SparkSession, d: str) -> DataFrame:
    return wx_ops.strip_units(_weather(spark, d))


def parse_fines(spark: SparkSession, d: str) -> DataFrame:
    return fine_ops.parse_fines(_fines(spark, d))


def parse_weather(spark: SparkSession, d: str) -> DataFrame:
    return wx_ops.parse_weather(_weather(spark, d))


def coerce_numbers(spark: SparkSession, d: str) -> DataFrame:
    return fine_ops.coerce_numbers(_fines(spark, d))


def stamp_event_day(spark: SparkSession, d: str, tz: str = "UTC") -> DataFrame:
    return fine_ops.stamp_event_day(_accepted(spark, d), tz).select("seq", "event_date", "fecha")


def invalid_fine_dates(spark: SparkSession, d: str) -> DataFrame:
    return fine_ops.invalid_fine_dates(_accepted(spark, d))


# --- quarantine, audit, de-duplication ----------------------------------------------------

def fine_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Write the fine quarantine table and return it."""
    path = write_table(fine_ops.fine_rejects(_fines(spark, d)), scratch_dir(spark, "fine-rejects"))
    return spark.read.parquet(path)


def weather_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Write the weather quarantine table and return it."""
    path = write_table(wx_ops.weather_rejects(_weather(spark, d)), scratch_dir(spark, "weather-rejects"))
    return spark.read.parquet(path)


def gazetteer_rejects(spark: SparkSession, d: str) -> DataFrame:
    return gaz_ops.gazetteer_rejects(_gazetteer(spark, d))


def feed_file_audit(spark: SparkSession, d: str) -> DataFrame:
    return fine_ops.feed_file_audit(_fines(spark, d))


def dedupe_fine_deliveries(spark: SparkSession, d: str) -> DataFrame:
    """Write the de-duplicated fine table and return it."""
    path = jobs.dedupe_job(_fines(spark, d), scratch_dir(spark, "fines-deduped"))
    return spark.read.parquet(path)


# --- gazetteer and geocoding --------------------------------------------------------------

def load_gazetteer(spark: SparkSession, d: str) -> DataFrame:
    return gaz_ops.load_gazetteer(_gazetteer(spark, d))


def ambiguous_streets(spark: SparkSession, d: str) -> DataFrame:
    return gaz_ops.ambiguous_streets(_gazetteer(spark, d))


def normalize_addresses(spark: SparkSession, d: str) -> DataFrame:
    return _normalized(spark, d).select("seq", "lugar", "address_key")


def resolve_distinct_addresses(spark: SparkSession, d: str) -> DataFrame:
    return _geocoding(spark, d).memo


def match_streets(spark: SparkSession, d: str, max_distance: int | None = None) -> DataFrame:
    """Each fine's nearest street and its code, if near enough (and within ``max_distance``)."""
    run = _geocoding(spark, d, max_distance)
    return run.matched.select("seq", "address_key", "street", "cp", "distance")


def ambiguous_matches(spark: SparkSession, d: str) -> DataFrame:
    run = _geocoding(spark, d)
    counts = run.accepted.groupBy("address_key").agg(F.count(F.lit(1)).alias("fines"))
    return matching.ambiguous_matches(counts, run.gazetteer, run.memo)


def unmatched_addresses(spark: SparkSession, d: str) -> DataFrame:
    return reports.unmatched_addresses(_geocoding(spark, d).matched)


def match_distance_histogram(spark: SparkSession, d: str) -> DataFrame:
    return reports.match_distance_histogram(_geocoding(spark, d).matched)


def top_streets_by_fines(spark: SparkSession, d: str, k: int = 20) -> DataFrame:
    return reports.top_streets_by_fines(_geocoding(spark, d).matched, k)


def check_geocoding(spark: SparkSession, d: str) -> DataFrame:
    """For fines with coordinates: the code found by address against that of the nearest address point."""
    located = materialize(places.located_fines(enrich_ops.accepted_from_validated(_validated(spark, d))))
    matched = enrich_ops.geocode_fines(located, _gazetteer(spark, d)).matched
    return places.check_geocoding(matched, _gazetteer(spark, d))


def locate_fines(spark: SparkSession, d: str) -> DataFrame:
    """Each fine's place by street and house number."""
    return places.locate_fines(_geocoding(spark, d).matched, places.numbered_points(_gazetteer(spark, d)))


def fine_hotspots(spark: SparkSession, d: str, size: int = 500) -> DataFrame:
    """Cells of the map, ``size`` units wide, scored by how far fines cluster there."""
    once = materialize(enrich_ops.accepted_from_lines(fine_ops.dedupe_fine_deliveries(_fines(spark, d))))
    points = materialize(places.numbered_points(_gazetteer(spark, d)))
    located = places.locate_fines(enrich_ops.geocode_fines(once, _gazetteer(spark, d)).matched, points)
    return places.fine_hotspots(located, points, size)


def address_spelling_groups(spark: SparkSession, d: str, min_length: int = 5) -> DataFrame:
    return spelling.address_spelling_groups(_normalized(spark, d).select("seq", "address_key"), min_length)


# --- weather state ------------------------------------------------------------------------

def latest_weather(spark: SparkSession, d: str) -> DataFrame:
    return wx_ops.latest_weather(_weather(spark, d))


def weather_version_history(spark: SparkSession, d: str) -> DataFrame:
    return wx_ops.weather_version_history(_weather(spark, d))


def weather_station_disagreements(spark: SparkSession, d: str) -> DataFrame:
    return wx_ops.weather_station_disagreements(_weather(spark, d))


def weather_rolling_means(spark: SparkSession, d: str) -> DataFrame:
    return wx_ops.weather_rolling_means(wx_ops.latest_weather(_weather(spark, d)))


def weather_monthly_extremes(spark: SparkSession, d: str) -> DataFrame:
    return wx_ops.weather_monthly_extremes(wx_ops.latest_weather(_weather(spark, d)))


def weather_coverage_gaps(spark: SparkSession, d: str) -> DataFrame:
    run = _enrichment(spark, d)
    return reports.weather_coverage_gaps(
        run.gazetteer, wx_ops.accepted_weather(_weather(spark, d)), run.wide
    )


def complete_weather(spark: SparkSession, d: str) -> DataFrame:
    """Write weather for every postal code and day, missing days borrowed from the nearest code, and return it."""
    latest = materialize(wx_ops.latest_weather(_weather(spark, d)))
    gazetteer = materialize(gaz_ops.load_gazetteer(_gazetteer(spark, d)))
    path = write_table(places.complete_weather(gazetteer, _gazetteer(spark, d), latest), scratch_dir(spark, "complete-weather"))
    return spark.read.parquet(path)


def weather_feed_lag(spark: SparkSession, d: str) -> DataFrame:
    accepted = materialize(wx_ops.accepted_weather(_weather(spark, d)).select("file", "key", "anio", "mes", "dia"))
    return reports.weather_feed_lag(_weather(spark, d), accepted, _geocoding(spark, d).keyed)


# --- enrichment -----------------------------------------------------------------------------

def key_fines(spark: SparkSession, d: str) -> DataFrame:
    return _geocoding(spark, d).keyed.select(
        "seq", "key", "cp", "anio", "mes", "dia", "importe", "puntos"
    )


def join_weather(spark: SparkSession, d: str) -> DataFrame:
    run = _enrichment(spark, d)
    joined = enrich_ops.join_weather(run.keyed, run.latest, run.latest_rows)
    return joined.select("seq", "key", "maxTemp", "minTemp", "viento", "lluvia", "weather_seq")


def enrich_fines(spark: SparkSession, d: str) -> DataFrame:
    """The flagship job: validate, enrich, write rejects, enriched table and messages."""
    out = scratch_dir(spark, "enrich")
    run, validated = _validated_run(spark, d)
    paths = jobs.enrichment_job(
        spark, _fines(spark, d), _weather(spark, d), _gazetteer(spark, d), out,
        run=run, validated=validated,
    )
    return spark.read.parquet(paths["enriched"]).select(*ENRICHED_COLUMNS)


def encode_json(spark: SparkSession, d: str) -> DataFrame:
    return enrich_ops.encode_message(_wide(spark, d).select(*ENRICHED_COLUMNS)).select("seq", "value")


def publish_messages(spark: SparkSession, d: str, emit_empty: bool = True) -> DataFrame:
    """Publish one record per enriched fine to a folder and return the records."""
    sink = scratch_dir(spark, "messages")
    write_table(enrich_ops.publish_records(_wide(spark, d).select(*ENRICHED_COLUMNS), emit_empty), sink)
    return spark.read.parquet(sink).select("seq", "key", "value")


# --- reports --------------------------------------------------------------------------------

def rollup_messages(spark: SparkSession, d: str) -> DataFrame:
    return reports.rollup_messages(_wide(spark, d))


def fines_grouping_sets(spark: SparkSession, d: str) -> DataFrame:
    return reports.fines_grouping_sets(_wide(spark, d))


def daily_top_postcodes(spark: SparkSession, d: str) -> DataFrame:
    return reports.daily_top_postcodes(_wide(spark, d))


def monthly_postcode_trend(spark: SparkSession, d: str) -> DataFrame:
    return reports.monthly_postcode_trend(_wide(spark, d))


def severity_summary(spark: SparkSession, d: str) -> DataFrame:
    return reports.severity_summary(_wide(spark, d))


def fines_by_hour(spark: SparkSession, d: str) -> DataFrame:
    return reports.fines_by_hour(_wide(spark, d))


def fines_by_weather_band(spark: SparkSession, d: str) -> DataFrame:
    return reports.fines_by_weather_band(_wide(spark, d))


def fines_by_street_and_weather(spark: SparkSession, d: str) -> DataFrame:
    run = _enrichment(spark, d)
    return reports.fines_by_street_and_weather(run.wide, run.latest)


def fine_report_delay(spark: SparkSession, d: str) -> DataFrame:
    once = fine_ops.dedupe_fine_deliveries(_fines(spark, d))
    return reports.fine_report_delay(fine_ops.stamp_event_day(fine_ops.accepted_fines(once)))


def rain_effect_by_postcode(spark: SparkSession, d: str) -> DataFrame:
    run = _enrichment(spark, d)
    return reports.rain_effect_by_postcode(run.wide, run.latest)


def fine_volume_weather_model(spark: SparkSession, d: str) -> DataFrame:
    run = _enrichment(spark, d)
    return reports.fine_volume_weather_model(run.wide, run.latest)


def join_key_skew(spark: SparkSession, d: str, k: int = 20) -> DataFrame:
    return reports.join_key_skew(_geocoding(spark, d).keyed, k)


def top_offences(spark: SparkSession, d: str, k: int = 20) -> DataFrame:
    return reports.top_offences(_accepted(spark, d), k)


def speeding_excess(spark: SparkSession, d: str) -> DataFrame:
    return reports.speeding_excess(_accepted(spark, d))


def issuer_monthly(spark: SparkSession, d: str) -> DataFrame:
    return reports.issuer_monthly(fine_ops.stamp_event_day(_accepted(spark, d)))


def approx_distinct_addresses(spark: SparkSession, d: str) -> DataFrame:
    return sketches.approx_distinct_addresses(fine_ops.stamp_event_day(_normalized(spark, d)))


def approx_amount_quantiles(spark: SparkSession, d: str) -> DataFrame:
    return sketches.approx_amount_quantiles(_accepted(spark, d))


def approx_top_addresses(spark: SparkSession, d: str, share: float = 0.01) -> DataFrame:
    return sketches.approx_top_addresses(_normalized(spark, d), share)
