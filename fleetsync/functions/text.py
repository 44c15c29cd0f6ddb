"""Text helpers: space trimming and the case- and accent-blind comparison key.

Customer names and serials arrive in many spellings (``REDE SAUDE HORIZONTE``,
``  Rede Saúde Horizonte ``). Two spellings are the same customer or printer
when they are equal ignoring case, accents and trailing spaces, and Unicode
canonical equivalents are equal too. Spark's ICU collation
``UNICODE_CI_AI_RTRIM`` implements exactly that comparison, so every join,
grouping and ordering on such a column goes through :func:`text_key`.
Results keep plain strings: a group is labelled by the byte-wise smallest of
its spellings (``min`` over the uncollated column).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collation that ignores case, accents and trailing spaces.
TEXT_COLLATION = "UNICODE_CI_AI_RTRIM"

# Collation that ignores case and accents but keeps every space.
UNIT_COLLATION = "UNICODE_CI_AI"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces; tabs and other white space stay.

    NULL stays NULL and an all-space value becomes the empty string.
    """
    return F.trim(as_column(c))


def text_key(c: Column | str) -> Column:
    """The comparison key of a name or serial: case, accents and trailing spaces ignored."""
    return F.collate(as_column(c), TEXT_COLLATION)


def plain(c: Column | str) -> Column:
    """Drop a collation again, giving an ordinary byte-ordered string."""
    return F.collate(as_column(c), "UTF8_BINARY")


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty and all-space text."""
    col = as_column(c)
    return col.isNull() | (F.trim(col) == F.lit(""))
