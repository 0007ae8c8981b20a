"""Typing of numeric text fields: blank is zero, bad text is flagged rather than thrown."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wxfines.functions.text import col_, trim_ctl

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
# Decimal commas, units, NaN and Infinity do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Digits with an optional sign and an optional decimal point or comma.
COORDINATE_PATTERN = r"^[+-]?([0-9]{1,18}([.,][0-9]*)?|[.,][0-9]+)\z"
_DOUBLE_MAX = 1.7976931348623157e308


def coerce_double(text: Column | str) -> Column:
    """Trimmed text as a double: '' gives 0.0, a finite decimal its value, anything else null."""
    t = trim_ctl(text)
    parsed = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    finite = F.when(F.abs(parsed) <= F.lit(_DOUBLE_MAX), parsed)
    return F.when(t == "", F.lit(0.0)).otherwise(finite)


def coerce_int(text: Column | str) -> Column:
    """Trimmed text as a 32-bit int: '' gives 0, an integer in range its value, else null."""
    t = trim_ctl(text)
    return F.when(t == "", F.lit(0)).otherwise(F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int")))


def integer_or_null(text: Column | str) -> Column:
    """Trimmed text as a long when it is an optionally signed integer, else null."""
    t = trim_ctl(col_(text))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))


def coordinate_or_null(text: Column | str) -> Column:
    """Trimmed text as an exact decimal when it is a plain number (decimal point or comma, no exponent), else null."""
    t = trim_ctl(col_(text))
    return F.when(t.rlike(COORDINATE_PATTERN), F.replace(t, F.lit(","), F.lit(".")).try_cast("decimal(38,20)"))
