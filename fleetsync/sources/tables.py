"""Reading the input tables of one folder.

A folder holds one Parquet table per name: ``snapshot_files`` (delivered
files), ``snapshot_rows`` (their raw lines), ``printer_state`` (the current
state table) and ``printer_history`` (the append-only history).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.schema import FILE_FIELDS, TABLE_COLUMNS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshot_files")


def snapshot_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines: file name, the eleven texts and the field count."""
    rows = read_table(spark, folder, "snapshot_rows")
    return rows.select("source_file", *FILE_FIELDS, F.col("n_fields").cast("int"))


def printer_state(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "printer_state").select(*TABLE_COLUMNS)


def printer_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "printer_history").select(*TABLE_COLUMNS)
