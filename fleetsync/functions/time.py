"""Run times, cutoffs and report casts.

Stamps are UTC wall-clock times without a zone (``timestamp_ntz``). A run's
time is read once, as a Python value, and passed on as a literal so that
every row of a run carries the same stamp and nothing depends on the
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> dt.datetime:
    """The current UTC time, without a zone, to microseconds."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def ts_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal built from text, so the session zone never applies."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def time_cutoff(as_of: dt.datetime, *, days: int = 0, hours: int = 0, minutes: int = 0) -> dt.datetime:
    """``as_of`` moved back by the given days, hours and minutes."""
    return as_of - dt.timedelta(days=days, hours=hours, minutes=minutes)


def to_megabytes(size_bytes: Column) -> Column:
    """Bytes as mebibytes, rounded to two decimals."""
    return F.round(size_bytes.cast("decimal(38,0)") / F.lit(1048576), 2).cast("decimal(10,2)")


def status_message(label: str, count: Column) -> Column:
    """A label followed by a count; a NULL count reads as an empty text, never a NULL message."""
    return F.concat_ws("", F.lit(label), count.cast("string"))
