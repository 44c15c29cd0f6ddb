"""Column names, types and widths of the snapshot and of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven positional fields of a snapshot line, in file order, with the CSV
# header each one carries.
FILE_FIELDS: list[str] = [
    "entity",
    "make",
    "model",
    "serial_number",
    "asset_id",
    "ip_address",
    "mac_address",
    "created",
    "check_in",
    "offline",
    "link",
]

CSV_HEADERS: list[str] = [
    "Entity",
    "Make",
    "Model",
    "Serial Number",
    "Asset ID",
    "IP Address",
    "Mac Address",
    "Created",
    "Check-in",
    "Offline",
    "Link",
]

# Staging widths in characters: a longer value is rejected by validation.
FIELD_WIDTHS: dict[str, int] = {
    "entity": 255,
    "make": 100,
    "model": 100,
    "serial_number": 100,
    "asset_id": 100,
    "ip_address": 50,
    "mac_address": 50,
    "created": 50,
    "check_in": 50,
    "offline": 50,
    "link": 1000,
}

# Text fields that are only trimmed when a line is cleaned.
TEXT_FIELDS: list[str] = [
    "entity",
    "make",
    "model",
    "serial_number",
    "asset_id",
    "ip_address",
    "mac_address",
    "link",
]

# A correct line has this many comma-separated fields.
EXPECTED_FIELDS = 11

# Raw snapshot lines as staged: the file name, the eleven untouched texts and
# the number of fields the line had.
RAW_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in FILE_FIELDS]
    + [T.StructField("n_fields", T.IntegerType(), True)]
)

# The eleven fields as a CSV reader binds them, all text.
CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FILE_FIELDS])

# A cleaned, typed snapshot line.
CLEAN_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType(), False)]
    + [
        T.StructField(c, T.TimestampNTZType(), True)
        if c in ("created", "check_in")
        else T.StructField(c, T.IntegerType(), True)
        if c == "offline"
        else T.StructField(c, T.StringType(), True)
        for c in FILE_FIELDS
    ]
)

# Columns of the state and of the history table, in stored order.
TABLE_COLUMNS: list[str] = ["id"] + FILE_FIELDS + ["imported_at", "source_file"]

TABLE_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), False)]
    + [f for f in CLEAN_SCHEMA.fields if f.name != "source_file"]
    + [
        T.StructField("imported_at", T.TimestampNTZType(), False),
        T.StructField("source_file", T.StringType(), True),
    ]
)

# Files delivered to the inbox.
FILES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("exported_at", T.TimestampNTZType(), False),
        T.StructField("landed_at", T.TimestampNTZType(), False),
        T.StructField("header_line", T.StringType(), False),
        T.StructField("line_ending", T.StringType(), False),
    ]
)

RUN_COLUMNS: list[str] = [
    "run_at",
    "source_file",
    "level",
    "outcome",
    "message",
    "staged",
    "rejected",
    "deleted",
    "updated",
    "inserted",
    "touched",
    "month",
]

# One row per commit of a stored table: which data folders make up the table
# after it, the last id handed out, and for imports the run's outcome and
# counts. Import commits double as the run log.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("mode", T.StringType(), False),
        T.StructField("data_paths", T.ArrayType(T.StringType(), False), False),
        T.StructField("last_id", T.LongType(), False),
        T.StructField("run_at", T.TimestampNTZType(), False),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("level", T.StringType(), False),
        T.StructField("outcome", T.IntegerType(), False),
        T.StructField("message", T.StringType(), False),
        T.StructField("staged", T.LongType(), False),
        T.StructField("rejected", T.LongType(), False),
        T.StructField("deleted", T.LongType(), False),
        T.StructField("updated", T.LongType(), False),
        T.StructField("inserted", T.LongType(), False),
        T.StructField("touched", T.LongType(), False),
        T.StructField("month", T.StringType(), False),
        T.StructField("quarantine_path", T.StringType(), True),
    ]
)

# Run outcomes, as the scheduled import reports them.
OUTCOME_SUCCESS = 0
OUTCOME_NO_FILE = 1
OUTCOME_SQL_ERROR = 3
OUTCOME_UNEXPECTED = 99
