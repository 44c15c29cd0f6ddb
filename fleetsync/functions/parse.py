"""Parsing of the exported texts: day counts and dates.

Both parsers are total: text that cannot be read becomes NULL and the line is
kept. They are plain column expressions (regular expressions guarding
``try_cast``), so they run inside whole-stage code generation and never depend
on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetsync.functions.text import UNIT_COLLATION, as_column, plain, trim_spaces

# An optional sign followed by ASCII digits: the only shape read as a day count.
_INTEGER = r"^[+-]?[0-9]+\z"

# ISO date, optionally followed by a time and a zone offset that is dropped.
# Groups: 1 the date (YYYY-MM-DD or YYYY-MM), 2 hours and minutes, 3 seconds,
# 4 the first six fraction digits.
_ISO = (
    r"^([0-9]{4}-[0-9]{2}(?:-[0-9]{2})?)"
    r"(?:(?<=-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6})[0-9]*)?)?"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?\z"
)

# Text made only of printable ASCII characters.
_PRINTABLE_ASCII = r"^[\x20-\x7E]*\z"

# Rewrites an ISO text that has a time into "date time", cutting fraction
# digits past the sixth and dropping the zone; applied only after _ISO matched.
_WITH_TIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)[0-9]*"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?\z"
)

# Day-first format accepted by parse_timestamp when the caller asks for it.
DAY_FIRST = "dd/MM/yyyy"


def strip_units(c: Column | str) -> Column:
    """Remove every ``days``, then every ``day``, ignoring case and accents.

    Printable ASCII text, nearly every exported value, takes a
    case-insensitive regular expression, which matches exactly what the
    accent- and case-blind collation matches on those characters; only other
    text pays for the collation-aware search.
    """
    col = as_column(c)
    ascii_path = F.regexp_replace(F.regexp_replace(col, r"(?i)days", ""), r"(?i)day", "")
    collated = F.collate(col, UNIT_COLLATION)
    unicode_path = plain(F.replace(F.replace(collated, F.lit("days"), F.lit("")), F.lit("day"), F.lit("")))
    return F.when(col.rlike(_PRINTABLE_ASCII), ascii_path).otherwise(unicode_path)


def parse_days(c: Column | str) -> Column:
    """Days offline as an int: ``'3 days'`` is 3, ``'n/a'``, ``'3.5 days'`` and ``''`` are NULL."""
    rest = trim_spaces(strip_units(c))
    return F.when(rest.rlike(_INTEGER), rest.try_cast("int"))


def parse_iso_timestamp(c: Column | str) -> Column:
    """A zone-less timestamp from an ISO date text, NULL for anything else.

    ``YYYY-MM-DD`` is midnight, ``YYYY-MM`` the first of the month. A time may
    follow after ``T`` or a space; fraction digits past the sixth are cut and a
    trailing offset or ``Z`` is dropped without conversion. Impossible dates
    such as ``2026-02-30`` give NULL.
    """
    t = trim_spaces(c)
    rewritten = F.regexp_replace(t, _WITH_TIME, "$1 $2")
    return F.when(t.rlike(_ISO), rewritten.try_cast("timestamp_ntz"))


def parse_with_format(c: Column | str, fmt: str) -> Column:
    """A zone-less timestamp read with a Java date pattern, NULL when it does not fit."""
    t = trim_spaces(c)
    pattern = F.lit(fmt)
    return F.when(F.try_to_timestamp(t, pattern).isNotNull(), F.to_timestamp_ntz(t, pattern))


def parse_timestamp(c: Column | str, formats: Sequence[str] = ()) -> Column:
    """ISO parsing first; each extra pattern is tried in turn only where that gave NULL."""
    parsed = parse_iso_timestamp(c)
    if formats:
        parsed = F.coalesce(parsed, *[parse_with_format(c, f) for f in formats])
    return parsed
