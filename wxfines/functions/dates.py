"""Calendar dates from year, month and day texts, with lenient roll-over."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wxfines.functions.text import col_, trim_ctl

_DIGITS = r"^[0-9]+$"
# Bounds beyond which no roll-over can land inside years 1-9999; they also keep the arithmetic
# below far from integer overflow.
_MAX_YEAR_TEXT = 1_000_000
_MAX_MONTH_TEXT = 10_000_000
_MAX_DAY_TEXT = 100_000_000


def lenient_date(anio: Column | str, mes: Column | str, dia: Column | str) -> Column:
    """1 January of ``anio``, plus ``mes - 1`` months, plus ``dia - 1`` days.

    Each part, trimmed of characters up to U+0020, must be one or more ASCII digits (leading
    zeros allowed). So 30 February is
    2 March and month 13 is January of the next year. Null when a part is not numeric or when
    the date falls outside years 1-9999.
    """
    a, m, d = (trim_ctl(col_(c)) for c in (anio, mes, dia))
    numeric = a.rlike(_DIGITS) & m.rlike(_DIGITS) & d.rlike(_DIGITS)
    y = a.try_cast("long")
    mo = m.try_cast("long")
    dy = d.try_cast("long")
    in_bounds = (
        y.isNotNull() & mo.isNotNull() & dy.isNotNull()
        & (y <= _MAX_YEAR_TEXT) & (mo <= _MAX_MONTH_TEXT) & (dy <= _MAX_DAY_TEXT)
    )
    months = y * 12 + (mo - 1)
    first_of_month = F.make_date(
        F.floor(months / 12).cast("int"), (F.pmod(months, F.lit(12)) + 1).cast("int"), F.lit(1)
    )
    rolled = F.date_add(first_of_month, (dy - 1).cast("int"))
    valid = F.when(numeric & in_bounds, rolled)
    return F.when(F.year(valid).between(1, 9999), valid)


def epoch_millis_text(event_date: Column | str, tz: str = "UTC") -> Column:
    """Milliseconds from 1970-01-01T00:00Z to midnight of ``event_date`` in ``tz``, as text."""
    d = col_(event_date)
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        millis = F.unix_date(d).cast("long") * F.lit(86_400_000)
    else:
        midnight = F.make_timestamp(
            F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0), F.lit(tz)
        )
        millis = F.unix_millis(midnight)
    return millis.cast("string")


def utc_date(moment: Column | str) -> Column:
    """The calendar date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_(moment)) / 86_400).cast("int"))
