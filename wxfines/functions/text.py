"""Text column expressions: trimming, field splitting and the address key."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feeds are trimmed the way the JVM's String.trim does it: every character up to U+0020
# (spaces, tabs, CR, LF and other control characters) is removed at both ends.
_CTL_CHARS = "".join(chr(c) for c in range(0x21))

# Tokens dropped from a fine's address before it is compared with street names. They are street
# class abbreviations and filler marks. Matching is exact and case-sensitive.
ADDRESS_STOP_TOKENS = ("S/N", "AV", "-", "CR", "GT", "KM", "CL", "P.", "_", "CALLE")

# The part of an address after this separator describes a corner and is ignored.
CORNER_SEPARATOR = " - "


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ctl(c: Column | str) -> Column:
    """Remove every character up to U+0020 at both ends."""
    return F.trim(col_(c), F.lit(_CTL_CHARS))


def split_all(c: Column | str, sep: str = ";") -> Column:
    """Split on every separator, keeping empty fields, trailing ones included."""
    return F.split(col_(c), re.escape(sep), -1)


def split_drop_trailing(c: Column | str, sep: str = ";") -> Column:
    """Split on every separator and drop trailing empty fields (an empty text has no fields)."""
    stripped = F.rtrim(col_(c), F.lit(sep))
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, re.escape(sep), -1)
    )


def pinned(c: Column) -> Column:
    """Evaluate ``c`` once per row as a generator output.

    Filters on values derived from a split line are otherwise pushed down and inlined, which
    re-splits the line once per referenced field and can move the work below a shuffle.
    A predicate cannot be pushed beneath the generator that produces the value it reads.
    """
    return F.explode(F.array(c))


def field(arr: Column, i: int) -> Column:
    """Field ``i`` (from 0) of a split array, or null when the array is shorter."""
    return F.get(arr, i)


def before_first_space(c: Column | str) -> Column:
    """Text before the first space; whole text when it has none; '' when it starts with one."""
    return F.substring_index(col_(c), " ", 1)


def address_key(lugar: Column | str) -> Column:
    """The letters-only key of a free-text address that is compared with street names.

    Trim; cut before the first ' - '; split on single spaces; drop stop tokens; keep only the
    ASCII letters of what is left. Case is kept, repeated words stay, digits, spaces, punctuation
    and accented letters are deleted.
    """
    cut = F.substring_index(trim_ctl(lugar), CORNER_SEPARATOR, 1)
    tokens = F.split(cut, " ", -1)
    kept = F.filter(tokens, lambda t: ~t.isin(*ADDRESS_STOP_TOKENS))
    return F.regexp_replace(F.array_join(kept, ""), "[^A-Za-z]", "")
