"""Upkeep of the stored tables: retention, compaction, duplicate checks and exports.

Retention and compaction rewrite a table as a new version and switch to it
with one commit, so readers of the old version are never disturbed and a
run that stops half way changes nothing. The monthly upkeep does its purge
and compaction in one read and one write.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetsync.functions.time import time_cutoff, ts_literal
from fleetsync.operators.reports import find_duplicates
from fleetsync.functions.text import text_key
from fleetsync.sources.csv import write_csv
from fleetsync.sources.store import REPLACE, ROWS_PER_FILE, Commit, StoredTable

# Cluster keys a table may be compacted by, and whether the key sorts descending.
CLUSTER_KEYS = {"id": False, "serial_number": False, "entity": False, "offline": True}


@dataclass
class UpkeepReport:
    removed: int
    size: DataFrame
    duplicates: DataFrame


def _unexpired(t: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """Rows stamped at or after ``as_of`` minus ``days``; the cutoff itself stays."""
    return t.where(F.col("imported_at") >= ts_literal(time_cutoff(as_of, days=days)))


def _sorted_files(t: DataFrame, cluster_by: str, rows: int) -> DataFrame:
    """Range-partition by the key into about ``rows / ROWS_PER_FILE`` files, each sorted."""
    order = F.desc(cluster_by) if CLUSTER_KEYS[cluster_by] else F.asc(cluster_by)
    files = max(1, -(-rows // ROWS_PER_FILE))
    return t.repartitionByRange(files, order).sortWithinPartitions(order)


def _counted(t: DataFrame) -> tuple[DataFrame, Observation]:
    """``t``, whose rows are counted while they are written."""
    count = Observation()
    return t.observe(count, F.count(F.lit(1)).alias("rows")), count


def purge_expired(table: StoredTable, as_of: dt.datetime, days: int = 90) -> int:
    """Remove rows imported strictly before ``as_of`` minus ``days``; returns how many.

    The table is read once: its rows are counted before and after the filter while the new version is written.
    """
    current, before = _counted(table.read())
    kept, after = _counted(_unexpired(current, as_of, days))
    path = table.write_data(kept, table.next_batch())
    removed = before.get["rows"] - after.get["rows"]
    _commit_rewrite(table, path, "purge", as_of, removed, "expired rows removed: ")
    return removed


def compact(table: StoredTable, cluster_by: str = "serial_number") -> None:
    """Rewrite the table into few files, sorted by ``cluster_by`` and covering disjoint ranges."""
    current = table.read()
    rows = current.count()
    path = table.write_data(_sorted_files(current, cluster_by, rows), table.next_batch())
    _commit_rewrite(table, path, "compact", None, 0, f"compacted by {cluster_by}: ")


def deduplicate(table: StoredTable, removed_path: str) -> int:
    """Keep the first imported row of every serial and check-in pair; returns how many rows went.

    The repeats are written to ``removed_path``, a new folder. Ids are unique, so the rows to keep are
    found on narrow rows: first per plain spelling, then per key that ignores case and accents.
    """
    current = table.read()
    first = F.min(F.struct("imported_at", "id"))
    spelled = current.groupBy("serial_number", "check_in").agg(first.alias("first"))
    kept = spelled.groupBy(text_key("serial_number").alias("_serial"), "check_in").agg(F.min("first")["id"].alias("id")).select("id")
    path = table.write_data(current.join(kept, "id", "left_semi"), table.next_batch())
    current.join(kept, "id", "left_anti").write.parquet(removed_path)
    removed = table.spark.read.parquet(removed_path).count()
    _commit_rewrite(table, path, "deduplicate", None, removed, "repeated rows set aside: ")
    return removed


def monthly_upkeep(table: StoredTable, as_of: dt.datetime, days: int = 90) -> UpkeepReport:
    """Purge expired rows and compact by serial in one write; report size and duplicates."""
    current = table.read()
    before = current.count()
    # Counted behind the sort: sampling the ranges reads the rows in front of it once more.
    kept, after = _counted(_sorted_files(_unexpired(current, as_of, days), "serial_number", before))
    path = table.write_data(kept, table.next_batch())
    removed = before - after.get["rows"]
    _commit_rewrite(table, path, "upkeep", as_of, removed, "expired rows removed: ")
    return UpkeepReport(removed, table.size(), find_duplicates(table.read()))


def _commit_rewrite(
    table: StoredTable, path: str, kind: str, as_of: dt.datetime | None, removed: int, label: str
) -> None:
    run_at = as_of or dt.datetime(1970, 1, 1)
    message = f"{label}{removed}"
    table.commit(
        Commit(table.next_batch(), kind, REPLACE, [path], table.last_id(), run_at,
               message=message, deleted=removed)
    )


def publish(feed: DataFrame, target: str, view: str) -> DataFrame:
    """Export ``feed`` under ``target`` as Parquet and as CSV, register ``view``, return the Parquet copy.

    Each export goes to a new folder ``<target>/export-<time>-<id>/`` holding
    ``parquet/`` and ``csv/``; the view is switched to the new export only
    once both are complete, so an export replaces the previous one for
    every reader without deleting anything a reader may still be using.
    """
    spark = feed.sparkSession
    folder = f"{target.rstrip('/')}/export-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    feed.write.parquet(f"{folder}/parquet")
    published = spark.read.parquet(f"{folder}/parquet")
    write_csv(published, f"{folder}/csv")
    published.createOrReplaceTempView(view)
    return spark.table(view)
