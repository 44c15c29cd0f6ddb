"""Reading and writing snapshot CSV files.

A snapshot file has one header line, skipped unchecked, then one line per
offline printer with eleven comma-separated fields bound by position. The
schema is fixed and never inferred: every field is text, so cleaning and
validation decide what a value means, not the reader. Quoted fields may hold
commas and doubled quotes; LF and CRLF endings both read the same. A line
with the wrong number of fields still yields a row, flagged ``malformed``.

The read is splittable (no multi-line mode), so a large file is scanned by
many tasks, and the file name comes from the file itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetsync.schema import CSV_HEADERS, FILE_FIELDS

_CORRUPT = "_corrupt_record"

# The eleven text fields plus the reader's column for lines that did not fit.
READ_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in FILE_FIELDS]
    + [T.StructField(_CORRUPT, T.StringType(), True)]
)

CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "multiLine": "false",
}


WRITE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _bind(df: DataFrame) -> DataFrame:
    """Name each row by its file and turn the reader's corrupt-record column into a flag."""
    return df.select(
        F.col("_metadata.file_name").alias("source_file"),
        *FILE_FIELDS,
        F.col(_CORRUPT).isNotNull().alias("malformed"),
    )


def read_snapshot(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Raw lines of snapshot files: file name, eleven texts and a ``malformed`` flag.

    An empty field reads as NULL; everything else is kept as written.
    """
    reader = spark.read.schema(READ_SCHEMA).options(**CSV_OPTIONS)
    path_list = [paths] if isinstance(paths, str) else list(paths)
    return _bind(reader.csv(path_list))


# File streams skip files much older than the newest one unless told otherwise. A file moved into
# the inbox keeps its time, so after an outage an old one is as good as any: a hundred years.
ANY_AGE = "36500d"


def read_snapshot_stream(
    spark: SparkSession, inbox: str, files_per_batch: int = 1
) -> DataFrame:
    """The inbox as a stream of raw lines, oldest file first, ``files_per_batch`` files a batch."""
    stream = (
        spark.readStream.schema(READ_SCHEMA)
        .options(**CSV_OPTIONS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", ANY_AGE)
        .option("latestFirst", "false")
        .csv(inbox)
    )
    return _bind(stream)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 CSV with one header line; quotes where needed, NULL as empty.

    The header is the first part on its own, so the parts joined in order of their names are one CSV file.
    """
    names = F.struct(*[F.lit(c).alias(c) for c in df.columns])
    header = df.sparkSession.range(0, 1, 1, 1).select(F.to_csv(names, WRITE_OPTIONS).alias("value"))
    header.union(df.select(F.to_csv(F.struct(*df.columns), WRITE_OPTIONS))).write.text(path)


def snapshot_header() -> str:
    """The header line a snapshot file starts with."""
    return ",".join(CSV_HEADERS)
