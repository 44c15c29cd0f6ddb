"""Grouping on names that compare ignoring case, accents and trailing spaces.

Spark plans a grouping on a collated string as a sort-based aggregate, so each
grouping here runs in two levels: a hash aggregate on the plain spelling first
(map-side combined, so a customer holding a large share of the rows is reduced
before any shuffle), then a merge of the spellings of one group under the
collated key. The group is labelled by its byte-wise smallest spelling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsync.functions.text import text_key


def group_text(
    df: DataFrame,
    text_col: str,
    label: str,
    partial: Sequence[Column],
    final: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``df`` per ``by`` keys and per text group of ``text_col``.

    ``partial`` aggregates run per plain spelling; ``final`` aggregates merge
    their results per group and must only use the partial columns. The group
    label is returned as ``label``, ahead of the final columns.
    """
    first = df.groupBy(*by, text_col).agg(*partial)
    second = first.groupBy(*by, text_key(text_col).alias("_group")).agg(
        F.min(text_col).alias(label), *final
    )
    return second.drop("_group")


def offline_stats(value: str = "offline") -> tuple[list[Column], list[Column]]:
    """Partial and final aggregates of a count and the min, max and mean of ``value``.

    The mean is exact: the sum and the count of non-NULL values are merged and
    rounded to one decimal with halves away from zero in integer arithmetic.
    """
    partial = [
        F.count(F.lit(1)).alias("_rows"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
        F.sum(F.col(value).cast("long")).alias("_sum"),
        F.count(value).alias("_n"),
    ]
    total = F.sum("_sum")
    n = F.sum("_n")
    final = [
        F.sum("_rows").alias("TotalImpressoras"),
        F.min("_min").alias("MinimoOffline"),
        F.max("_max").alias("MaximoOffline"),
        mean_one_decimal(total, n).alias("MediaOffline"),
    ]
    return partial, final


def mean_one_decimal(total: Column, n: Column) -> Column:
    """``total / n`` rounded to one decimal, halves away from zero; NULL when ``n`` is 0."""
    magnitude = (F.abs(total) * 20 + n).cast("decimal(38,0)")
    divisor = (n * 2).cast("decimal(38,0)")
    tenths = ((magnitude - F.pmod(magnitude, divisor)) / divisor).cast("decimal(38,0)")
    signed = F.when(total < 0, -tenths).otherwise(tenths)
    return F.when(n > 0, (signed / 10).cast("decimal(10,1)"))


# Texts of these characters alone compare equal exactly if they are the same in upper case.
_PLAIN_TEXT = r"^[ -~]*\z"


def _plain_key(text: str) -> Column:
    """Upper case without trailing spaces; NULL where other characters leave that to the collation."""
    return F.when(F.col(text).rlike(_PLAIN_TEXT), F.upper(F.rtrim(F.col(text))))


def plain_keys(serials: DataFrame) -> DataFrame:
    """Every distinct ``serial_number`` that is not plain text, with the ``_key`` of all that compare equal."""
    same = Window.partitionBy(text_key("serial_number"))
    plain = _plain_key("serial_number")
    key = F.coalesce(F.max(plain).over(same), F.min("serial_number").over(same))
    spellings = serials.distinct().withColumns({"_key": key, "_plain": plain})
    return spellings.where(F.col("_plain").isNull()).drop("_plain")


def with_plain_key(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows with a serial and its ``_key``, so that later steps hash and compare plain text.

    ``keys`` comes from :func:`plain_keys` over all serials to compare. Only the
    rows whose serials it holds are joined to it; the others carry their key.
    """
    keyed = df.withColumn("_key", _plain_key("serial_number"))
    others = keyed.where(F.col("_key").isNull()).drop("_key").join(keys, "serial_number")
    return keyed.where(F.col("_key").isNotNull()).unionByName(others)
