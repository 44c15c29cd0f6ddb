"""File-drop streams over a snapshot inbox.

The monitoring service drops one complete snapshot file into the inbox per
export. Two kinds of stream read it:

* Line streams (:func:`alert_stream`, :func:`quarantine_stream`) read the
  inbox as CSV with the fixed eleven-text schema and append rows to a
  Parquet sink. The file sink and the checkpoint give exactly-once output
  across stops and restarts.
* Import streams (:func:`import_stream`) apply each file to a stored table.
  Because a snapshot is complete, absence means deletion, so each file must
  be applied alone and oldest first, and a header-only file (no data lines)
  must still be applied. The stream therefore watches file arrivals with
  the ``binaryFile`` source (content pruned, one file per micro-batch,
  oldest modification time first) and each micro-batch reads its file with
  the fixed-schema CSV reader and imports it. The file's modification time
  is its landing time and the run's ``as_of``. The table's commit log names
  every applied file, so a micro-batch replayed after a crash skips files
  already committed: no file is applied twice or skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetsync.operators.snapshots import daily_offline_alerts
from fleetsync.operators.staging import keyed_lines, rejected_lines
from fleetsync.plans.catchup import catch_up
from fleetsync.plans.imports import ImportPolicy
from fleetsync.schema import FILE_FIELDS
from fleetsync.sources.csv import ANY_AGE, read_snapshot, read_snapshot_stream
from fleetsync.sources.store import StoredTable

_EPOCH = dt.datetime(1970, 1, 1)

# The fixed schema of the binary file source; only path and time are read.
ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def _start(df: DataFrame, sink: str, checkpoint: str, once: bool) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="15 minutes")
    return writer.start()


# Files a line stream takes per micro-batch when it catches up on a backlog.
LINE_FILES_PER_BATCH = 16


def alert_stream(
    spark: SparkSession,
    inbox: str,
    sink: str,
    checkpoint: str,
    days: int = 7,
    once: bool = True,
    files_per_batch: int = LINE_FILES_PER_BATCH,
) -> StreamingQuery:
    """Append each landed file's alert rows (offline strictly longer than ``days``) to ``sink``."""
    raw = read_snapshot_stream(spark, inbox, files_per_batch)
    return _start(alert_rows(raw, days), sink, checkpoint, once)


def quarantine_stream(
    spark: SparkSession,
    inbox: str,
    sink: str,
    checkpoint: str,
    once: bool = True,
    files_per_batch: int = LINE_FILES_PER_BATCH,
) -> StreamingQuery:
    """Append each landed file's invalid lines, with the reason, to the quarantine ``sink``."""
    raw = read_snapshot_stream(spark, inbox, files_per_batch)
    return _start(quarantine_rows(raw), sink, checkpoint, once)


def alert_rows(raw: DataFrame, days: int = 7) -> DataFrame:
    """The rows an alert stream appends for raw lines."""
    return daily_offline_alerts(keyed_lines(raw), days)


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """The rows a quarantine stream appends for raw lines."""
    return rejected_lines(raw).select("source_file", *FILE_FIELDS, "reason")


def file_arrivals(spark: SparkSession, inbox: str, files_per_batch: int = 1) -> DataFrame:
    """One row per file landing in ``inbox``: path and landing time (UTC, no zone)."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(ARRIVAL_SCHEMA)
        .option("maxFileAge", ANY_AGE)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .load(inbox)
    )
    return files.select("path", F.unix_micros("modificationTime").alias("landed_micros"))


def import_stream(
    table: StoredTable,
    inbox: str,
    checkpoint: str,
    policy: ImportPolicy = ImportPolicy(),
    once: bool = True,
    trigger_minutes: int = 15,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Apply every file landing in ``inbox`` to ``table``, oldest first.

    Each micro-batch takes up to ``files_per_batch`` files (one a day in
    normal running; more when a backlog is caught up) and applies them one
    after another, in landing order, with one commit for the micro-batch.
    """
    spark = table.spark

    def apply(batch: DataFrame, batch_id: int) -> None:
        arrivals = batch.orderBy("landed_micros", "path").collect()
        if not arrivals:
            return
        files = [
            (
                row["path"].rstrip("/").rsplit("/", 1)[-1],
                _EPOCH + dt.timedelta(microseconds=int(row["landed_micros"])),
            )
            for row in arrivals
        ]
        lines = read_snapshot(spark, [row["path"] for row in arrivals])
        catch_up(table, lines, files, policy)

    writer = (
        file_arrivals(spark, inbox, files_per_batch)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
    )
    if once:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_minutes} minutes")
    return writer.start()
