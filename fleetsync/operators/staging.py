"""Staging: validate raw snapshot lines, clean them and keep the keyed ones.

A raw line carries the file name, its eleven untouched texts and either the
number of fields it had (``n_fields``) or a ``malformed`` flag from the CSV
reader. Validation splits lines into valid ones and rejects with a reason;
together the two parts hold every line exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsync.functions.parse import parse_days, parse_timestamp
from fleetsync.functions.text import is_blank, trim_spaces
from fleetsync.schema import EXPECTED_FIELDS, FIELD_WIDTHS, FILE_FIELDS, TEXT_FIELDS

REASON_FIELD_COUNT = "field_count"
REASON_TOO_LONG = "too_long:"


def field_count_ok(df: DataFrame) -> Column:
    """True when a line had exactly eleven fields."""
    if "n_fields" in df.columns:
        return F.coalesce(F.col("n_fields") == EXPECTED_FIELDS, F.lit(False))
    if "malformed" in df.columns:
        return ~F.coalesce(F.col("malformed"), F.lit(False))
    raise ValueError("raw snapshot lines need an n_fields or a malformed column")


def rejection_reason(df: DataFrame) -> Column:
    """Why a line breaks the staging shape, or NULL when it is valid.

    The field count is checked first; otherwise the first field, in file
    order, that is longer than its width in characters is named.
    """
    reason = F.when(~field_count_ok(df), F.lit(REASON_FIELD_COUNT))
    for name in FILE_FIELDS:
        reason = reason.when(
            F.length(F.col(name)) > FIELD_WIDTHS[name], F.lit(REASON_TOO_LONG + name)
        )
    return reason


def with_reason(raw: DataFrame) -> DataFrame:
    return raw.withColumn("reason", rejection_reason(raw))


def validate_snapshot(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into ``(valid, rejected)``; rejects carry a ``reason``."""
    tagged = with_reason(raw)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return valid, rejected


def rejected_lines(raw: DataFrame) -> DataFrame:
    return validate_snapshot(raw)[1]


def valid_lines(raw: DataFrame) -> DataFrame:
    return validate_snapshot(raw)[0]


def clean_snapshot(valid: DataFrame, date_formats: Sequence[str] = (), keep: Sequence[str] = ()) -> DataFrame:
    """Typed lines: eight texts trimmed of spaces, two dates and the day count parsed.

    No line is dropped here, whatever its serial. The columns ``keep`` stay as they are.
    """
    out = []
    for name in FILE_FIELDS:
        if name in TEXT_FIELDS:
            out.append(trim_spaces(name).alias(name))
        elif name == "offline":
            out.append(parse_days(name).alias(name))
        else:
            out.append(parse_timestamp(name, date_formats).alias(name))
    return valid.select(F.col("source_file"), *keep, *out)


def drop_blank_keys(clean: DataFrame) -> DataFrame:
    """Keep lines whose serial is neither NULL nor empty after trimming spaces."""
    return clean.where(~is_blank("serial_number"))


def keyed_lines(raw: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Valid, cleaned lines that carry a serial: what an import applies."""
    return drop_blank_keys(clean_snapshot(valid_lines(raw), date_formats))


def stamp_lineage(lines: DataFrame, imported_at: Column, source_file: Column | None = None) -> DataFrame:
    """Set the lineage columns an insert or update writes: import time and file name."""
    src = F.col("source_file") if source_file is None else source_file
    return lines.withColumn("imported_at", imported_at).withColumn("source_file", src)
