"""Fine report lines: parsing, typing, quarantine, de-duplication, sampling and file audit.

All transforms take the raw line table (seq, received, file, line_no, line) and stay inside
built-in column expressions, so they run in whole-stage generated code next to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxfines.functions.dates import epoch_millis_text, lenient_date
from wxfines.functions.numbers import coerce_double, coerce_int
from wxfines.functions.text import field, pinned, split_all, trim_ctl
from wxfines.operators.joins import join_dimension

# Field positions of a fine line (positions count from 0).
FINE_TEXT_FIELDS = {
    "calificacion": 0,  # severity
    "lugar": 1,         # free-text address
    "dia": 2,
    "mes": 3,
    "anio": 4,
    "hora": 5,          # time H.MM
    "descuento": 7,     # discount SI/NO
    "puntos": 8,        # licence points, kept as text
    "denunciante": 9,   # issuer
    "hecho": 10,        # offence text
}
IMPORTE_POS, LIMITE_POS, VELOCIDAD_POS = 6, 11, 12
MIN_FINE_FIELDS = 13

FINE_COLUMNS = [
    "calificacion", "lugar", "dia", "mes", "anio", "hora", "importe", "descuento", "puntos",
    "denunciante", "hecho", "limite", "velocidad",
]

REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_NUMBER = "bad_number"


def data_lines(lines: DataFrame) -> DataFrame:
    """Rows of a feed table that are data lines (line 0 of each file is the header)."""
    return lines.where(F.col("line_no") >= 1)


def parse_fine_lines(lines: DataFrame) -> DataFrame:
    """Typed fine records for every data line, with the raw line kept alongside.

    Output: seq, received, file, line_no, line, the 13 fine fields, bad_fields, error.
    The line is split on every ';' (empty fields kept) and each field is trimmed. Trimming the
    whole line first would change nothing: it only removes characters that the field trim
    removes anyway, and never a ';'. Fewer than 13 fields is
    ``too_few_fields``. Amount (6), speed limit (11) and measured speed (12) are typed with
    blank as zero; any other text that is not a finite number is ``bad_number``.
    """
    fields = split_all("line")
    staged = data_lines(lines).select(
        "seq", "received", "file", "line_no", "line", pinned(fields).alias("_f")
    )
    f = F.col("_f")
    importe = coerce_double(field(f, IMPORTE_POS))
    limite = coerce_int(field(f, LIMITE_POS))
    velocidad = coerce_int(field(f, VELOCIDAD_POS))
    typed = staged.select(
        "seq", "received", "file", "line_no", "line",
        F.size(f).alias("_n"),
        *[trim_ctl(field(f, pos)).alias(name) for name, pos in FINE_TEXT_FIELDS.items()],
        importe.alias("importe"),
        limite.alias("limite"),
        velocidad.alias("velocidad"),
    )
    bad_fields = F.array_compact(
        F.array(
            F.when(F.col("importe").isNull(), F.lit("importe")),
            F.when(F.col("limite").isNull(), F.lit("limite")),
            F.when(F.col("velocidad").isNull(), F.lit("velocidad")),
        )
    )
    error = (
        F.when(F.col("_n") < MIN_FINE_FIELDS, F.lit(REASON_TOO_FEW_FIELDS))
        .when(
            F.col("importe").isNull() | F.col("limite").isNull() | F.col("velocidad").isNull(),
            F.lit(REASON_BAD_NUMBER),
        )
    )
    return (
        typed.withColumn("bad_fields", bad_fields)
        .withColumn("error", error)
        .select(
            "seq", "received", "file", "line_no", "line", *FINE_COLUMNS, "bad_fields", "error",
            (F.col("_n") >= MIN_FINE_FIELDS).alias("has_all_fields"),
        )
    )


def parse_fines(lines: DataFrame) -> DataFrame:
    """One typed record per fine data line, re-deliveries included; ``error`` non-null when
    the line cannot be parsed (its fields are then null: the raw line is in the quarantine)."""
    ok = F.col("error").isNull()
    return parse_fine_lines(lines).select(
        "seq", *[F.when(ok, F.col(c)).alias(c) for c in FINE_COLUMNS], "error"
    )


def accepted_fines(lines: DataFrame) -> DataFrame:
    """Parsed fine records that carry no error, with received, file and line_no kept."""
    return parse_fine_lines(lines).where(F.col("error").isNull()).drop(
        "bad_fields", "error", "has_all_fields"
    )


def coerce_numbers(lines: DataFrame) -> DataFrame:
    """Typed amount, speed limit and measured speed for every data line of 13 or more fields,
    with the names of the fields whose text is not a number."""
    return (
        parse_fine_lines(lines)
        .where(F.col("has_all_fields"))
        .select("seq", "importe", "limite", "velocidad", "bad_fields")
    )


def fine_rejects(lines: DataFrame) -> DataFrame:
    """Quarantine: every data line that cannot be parsed, unchanged, with the reason."""
    return (
        parse_fine_lines(lines)
        .where(F.col("error").isNotNull())
        .select("seq", "file", "line_no", "line", F.col("error").alias("reason"))
    )


def stamp_event_day(fines: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``event_date`` (lenient calendar date of anio/mes/dia) and ``fecha`` (epoch
    milliseconds of its midnight in ``tz``, as text)."""
    event_date = lenient_date("anio", "mes", "dia")
    return fines.withColumn("event_date", event_date).withColumn(
        "fecha", epoch_millis_text("event_date", tz)
    )


def invalid_fine_dates(accepted: DataFrame) -> DataFrame:
    """Accepted fines whose date parts are not a real calendar date."""
    # Pinned, or the filter below would compute the long date expression anew for each use of it.
    dated = stamp_event_day(accepted).select("seq", "anio", "mes", "dia", F.col("event_date").alias("_date"))
    stamped = dated.select("seq", "anio", "mes", "dia", pinned(F.col("_date")).alias("event_date"))
    as_int = lambda c: F.when(F.col(c).rlike(r"^[0-9]+$"), F.col(c).try_cast("long"))
    rolled = (
        (F.year("event_date") != as_int("anio"))
        | (F.month("event_date") != as_int("mes"))
        | (F.dayofmonth("event_date") != as_int("dia"))
    )
    problem = (
        F.when(F.col("event_date").isNull(), F.lit("not_numeric"))
        .when(rolled, F.lit("rolled_over"))
    )
    return (
        stamped.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("seq", "anio", "mes", "dia", "event_date", "problem")
    )


def dedupe_fine_deliveries(lines: DataFrame) -> DataFrame:
    """One row per distinct (file, line_no, line) data line: its first arrival and the number
    of copies. A hot group of copies is reduced map-side, so no group lands whole on one task.
    """
    return (
        data_lines(lines)
        .groupBy("file", "line_no", "line")
        .agg(
            F.min("seq").alias("seq"),
            F.min_by("received", "seq").alias("received"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select("seq", "received", "file", "line_no", "line", "copies")
    )


def sample_every_nth(lines: DataFrame, n: int = 500) -> DataFrame:
    """Systematic sample of each file's data lines: lines n+1, 2n+1, 3n+1, ...

    Re-deliveries count once. Line numbers restart in every file, so the sample is a filter on
    the stored line number and needs no ordering or shuffle beyond de-duplication.
    """
    return (
        lines.where((F.col("line_no") > 1) & (((F.col("line_no") - 1) % n) == 0))
        .select("file", "line_no", F.col("line").alias("value"))
        .distinct()
    )


def number_rows(df: DataFrame, group_col: str = "file", order_col: str = "line_no",
                name: str = "offset", bucket: int = 1 << 20) -> DataFrame:
    """Add a 0-based row number in ascending (group_col, order_col) order, deterministically.

    Rows are cut into buckets of ``bucket`` consecutive ``order_col`` values within a group.
    Each bucket is counted (an aggregation), the running totals over the small bucket table give
    each bucket's first number, and rows are numbered within their bucket. So no task ever
    sorts more than one bucket, even when one file holds a large share of all rows, and a
    retried task numbers its rows the same way.
    """
    keyed = df.withColumn("_bucket", F.floor(F.col(order_col) / bucket))
    counts = keyed.groupBy(group_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(group_col, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        group_col, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy(group_col, "_bucket").orderBy(order_col)
    numbered = keyed.withColumn("_pos", F.row_number().over(within) - 1)
    return (
        join_dimension(numbered, starts, [group_col, "_bucket"], "inner")
        .withColumn(name, (F.col("_start") + F.col("_pos")).cast("long"))
        .drop("_bucket", "_pos", "_start")
    )


def fine_feed_records(lines: DataFrame, n: int = 500) -> DataFrame:
    """The fine feed: every n-th data line of each file, trimmed, keyed by ''.

    Output: file, line_no, offset, key, value; offsets number the records 0, 1, ... in
    (file, line_no) order, files in name order.
    """
    sampled = sample_every_nth(lines, n).select(
        "file", "line_no", F.lit("").alias("key"), trim_ctl("value").alias("value")
    )
    return number_rows(sampled, "file", "line_no").select(
        "file", "line_no", "offset", "key", "value"
    )


def fine_records(lines: DataFrame) -> DataFrame:
    """The whole fine feed as records: each delivered line once, trimmed, keyed by '', with its first arrival."""
    return dedupe_fine_deliveries(lines).select(
        "seq", "received", "file", "line_no", F.lit("").alias("key"), trim_ctl("line").alias("value")
    )


def feed_file_audit(lines: DataFrame) -> DataFrame:
    """Per fine report file: rows, data rows, re-deliveries, accepted and rejected lines,
    the range of event dates of accepted lines and the first arrival."""
    per_file = lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("line_no") >= 1, 1)).alias("data_rows"),
        F.min("received").alias("first_received"),
    )
    distinct_lines = (
        lines.select("file", "line_no", "line").distinct().groupBy("file")
        .agg(F.count(F.lit(1)).alias("_distinct"))
    )
    parsed = stamp_event_day(parse_fine_lines(lines))
    accepted = F.col("error").isNull()
    status = parsed.groupBy("file").agg(
        F.count(F.when(accepted, 1)).alias("accepted"),
        F.count(F.when(~accepted, 1)).alias("rejected"),
        F.min(F.when(accepted, F.col("event_date"))).alias("first_date"),
        F.max(F.when(accepted, F.col("event_date"))).alias("last_date"),
    )
    return (
        per_file.join(distinct_lines, "file")
        .join(status, "file", "left")
        .select(
            "file", "rows", "data_rows",
            (F.col("rows") - F.col("_distinct")).alias("redelivered"),
            F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
            F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
            "first_date", "last_date", "first_received",
        )
    )
