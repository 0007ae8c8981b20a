"""Enrichment: each fine with the latest weather of its matched postal code and its own day.

``geocode_fines`` wires the half that needs no weather, ``build_enrichment`` the whole batch flow.
Both expose every intermediate result, so that reports reuse the same materialised gazetteer,
address memo and weather state instead of recomputing them:

    weather lines -> arity filter -> strip units -> one record per code -> parse -> latest per key
    fine lines -> parse -> address key -> nearest street (memo) -> code -> key -> left join -> message
    gazetteer lines -> (street, code) pairs -> ranked -----------^
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxfines.functions.json import json_object
from wxfines.operators import fines as fine_ops
from wxfines.operators import gazetteer as gaz_ops
from wxfines.operators import matching
from wxfines.operators import weather as wx_ops
from wxfines.operators.joins import join_dimension
from wxfines.session import materialize

ENRICHED_COLUMNS = [
    "seq", "cp", "fecha", "mes", "importe", "puntos", "maxTemp", "minTemp", "viento", "lluvia",
    "match_status", "error",
]

STATUS_MATCHED = "matched"
STATUS_NO_STREET = "no_street"
STATUS_NO_WEATHER = "no_weather"
ERROR_BAD_DATE = "bad_date"

# The message as published: member order and JSON types.
MESSAGE_LAYOUT = [
    ("fecha", "string"), ("mes", "string"), ("cp", "string"), ("importe", "number"),
    ("puntos", "string"), ("maxTemp", "number"), ("minTemp", "number"),
    ("viento", "number"), ("lluvia", "number"),
]


def weather_key(cp, dia, mes, anio):
    """``cp-dia-mes-anio`` compared as plain text; null when cp is null."""
    return F.concat(cp, F.lit("-"), dia, F.lit("-"), mes, F.lit("-"), anio)


def key_fines(matched: DataFrame) -> DataFrame:
    """Add the weather lookup ``key`` to geocoded fines."""
    return matched.withColumn("key", weather_key(F.col("cp"), F.col("dia"), F.col("mes"), F.col("anio")))


def join_weather(keyed: DataFrame, latest: DataFrame, latest_rows: int | None = None) -> DataFrame:
    """Left-join keyed fines to the latest weather of the same key; one row out per fine.

    Adds maxTemp, minTemp, viento, lluvia and weather_seq. The weather state is one row per
    postal code and day, so it is broadcast after a row-count check.
    """
    dim = latest.select(
        "key", "maxTemp", "minTemp", "viento", "lluvia", F.col("seq").alias("weather_seq")
    )
    return join_dimension(keyed, dim, "key", "left", dim_rows=latest_rows)


def flag_and_finish(joined: DataFrame) -> DataFrame:
    """Match status, null weather unless matched, and the date error on matched rows."""
    status = (
        F.when(F.col("cp").isNull(), F.lit(STATUS_NO_STREET))
        .when(F.col("weather_seq").isNull(), F.lit(STATUS_NO_WEATHER))
        .otherwise(F.lit(STATUS_MATCHED))
    )
    out = joined.withColumn("match_status", status)
    matched = F.col("match_status") == STATUS_MATCHED
    for m in ("maxTemp", "minTemp", "viento", "lluvia", "weather_seq"):
        out = out.withColumn(m, F.when(matched, F.col(m)))
    return out.withColumn(
        "error", F.when(matched & F.col("fecha").isNull(), F.lit(ERROR_BAD_DATE))
    )


def encode_message(enriched: DataFrame) -> DataFrame:
    """Add ``value``: the compact JSON message when matched without error, else ''."""
    body = json_object([(name, F.col(name), kind) for name, kind in MESSAGE_LAYOUT])
    ok = (F.col("match_status") == STATUS_MATCHED) & F.col("error").isNull()
    return enriched.withColumn("value", F.when(ok, body).otherwise(F.lit("")))


def publish_records(enriched: DataFrame, emit_empty: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """Output records of the message feed: seq, key '', value (JSON or ''), and the columns named in ``keep``."""
    out = encode_message(enriched).select("seq", F.lit("").alias("key"), "value", *keep)
    return out if emit_empty else out.where(F.col("value") != "")


@dataclass
class Geocoding:
    """Every stage of one batch geocoding run."""

    accepted: DataFrame         # accepted fines with address_key, event_date and fecha
    gazetteer: DataFrame        # ranked (street, cp) pairs, materialised
    memo: DataFrame             # nearest street per distinct address key, materialised
    memo_rows: int
    matched: DataFrame          # accepted fines with street, cp and distance
    keyed: DataFrame            # matched fines with their weather key


@dataclass
class Enrichment(Geocoding):
    """Every stage of one batch enrichment run."""

    latest: DataFrame           # latest weather per key, materialised
    latest_rows: int
    wide: DataFrame             # enriched fines with every fine field kept

    @property
    def enriched(self) -> DataFrame:
        return self.wide.select(*ENRICHED_COLUMNS)


def validate_fines(fine_lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Every fine data line parsed once: typed fields, address key, event date, fecha, error,
    and ``status`` ('accepted' or 'rejected'), ready to be written partitioned by status."""
    parsed = fine_ops.parse_fine_lines(fine_lines)
    stamped = fine_ops.stamp_event_day(matching.normalize_addresses(parsed), tz)
    return stamped.withColumn(
        "status", F.when(F.col("error").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    )


def accepted_from_validated(validated: DataFrame) -> DataFrame:
    """The accepted rows of a validated fine table, without the validation columns."""
    return validated.where(F.col("status") == "accepted").drop(
        "status", "bad_fields", "error", "has_all_fields"
    )


def accepted_from_lines(fine_lines: DataFrame, tz: str = "UTC") -> DataFrame:
    """The fines that can be parsed, with address key, event date and fecha."""
    parsed = fine_ops.parse_fine_lines(fine_lines).where(F.col("error").isNull())
    return fine_ops.stamp_event_day(
        matching.normalize_addresses(parsed.drop("bad_fields", "error", "has_all_fields")), tz
    )


def geocode_fines(accepted: DataFrame, gazetteer_lines: DataFrame, max_distance: int | None = None) -> Geocoding:
    """Find street, postal code and weather key of accepted fines; no weather is read."""
    gazetteer = materialize(gaz_ops.load_gazetteer(gazetteer_lines))
    memo = materialize(matching.resolve_addresses(accepted, gazetteer))
    memo_rows = memo.count()
    matched = matching.match_streets(accepted, memo, max_distance, memo_rows=memo_rows)
    return Geocoding(accepted, gazetteer, memo, memo_rows, matched, key_fines(matched))


def build_enrichment(
    fine_lines: DataFrame,
    weather_lines: DataFrame,
    gazetteer_lines: DataFrame,
    tz: str = "UTC",
    max_distance: int | None = None,
    accepted: DataFrame | None = None,
) -> Enrichment:
    """Wire the batch enrichment of ``fine_lines`` with ``weather_lines`` and the gazetteer.

    ``accepted`` may be given as the accepted rows of a validated fine table (see
    ``validate_fines``), so that the raw lines are not parsed again.
    """
    if accepted is None:
        accepted = accepted_from_lines(fine_lines, tz)
    run = geocode_fines(accepted, gazetteer_lines, max_distance)
    latest = materialize(wx_ops.latest_weather(weather_lines))
    latest_rows = latest.count()
    wide = flag_and_finish(join_weather(run.keyed, latest, latest_rows))
    return Enrichment(**vars(run), latest=latest, latest_rows=latest_rows, wide=wide)
