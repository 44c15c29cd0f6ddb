"""A history table kept through many imports with regular maintenance in between.

A pair of serial and check-in is appended when the history doesn't hold it. Once
maintenance has purged its rows, the history has forgotten the pair, and a later
file that reports it appends it again. So whether a report is new depends on the
pair's earlier reports and on the purges between them, but on no other pair: each
pair's reports are folded in order of time, in parallel for all pairs. That tells
which rows every maintenance run removes and keeps, and one job writes the
history as each of them leaves it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.functions.time import to_megabytes, ts_literal
from fleetsync.operators.grouping import plain_keys, with_plain_key
from fleetsync.operators.ids import assign_ids
from fleetsync.operators.reports import find_duplicates
from fleetsync.operators.staging import keyed_lines, with_reason
from fleetsync.plans.catchup import quarantine_lines, ranked_files
from fleetsync.schema import FILE_FIELDS, TABLE_COLUMNS
from fleetsync.session import broadcast_if_small, new_work_folder
from fleetsync.sources.store import REPLACE, UNCHANGED, Commit, StoredTable

REPORT = "as_of timestamp_ntz, removed bigint, remaining bigint, duplicate_pairs bigint, _total bigint, _used bigint"


def month_starts(landed: Sequence[dt.datetime]) -> list[dt.datetime]:
    """The first midnight of every month from that of the earliest landing to the one after the latest."""
    if not landed:
        return []
    months = range(min(landed).year * 12 + min(landed).month - 1, max(landed).year * 12 + max(landed).month + 1)
    return [dt.datetime(m // 12, m % 12 + 1, 1) for m in months]


def _how_many_by(moments: Sequence[dt.datetime], time: Column) -> Column:
    """How many of the ``moments`` are at or before ``time``."""
    return F.size(F.filter(F.array(*[ts_literal(m) for m in moments]), lambda m: m <= time))


def _new_reports(reports: DataFrame, held: DataFrame) -> DataFrame:
    """The reports to append: those of pairs that the history doesn't hold, or no longer.

    A row belongs to the runs from ``_from`` on and is purged by run ``_until``.
    """
    report = F.struct("_r", "_line", "_from", "_until")
    by_pair = reports.groupBy("_key", "check_in").agg(F.sort_array(F.collect_list(report)).alias("reports"))
    known = (by_pair["_key"] == held["_key"]) & by_pair["check_in"].eqNullSafe(held["check_in"])
    by_pair = by_pair.join(held, known, "left").select("reports", F.coalesce("_until", F.lit(-1)).alias("_until"))

    def take(kept: Column, report: Column) -> Column:
        last = F.when(F.size(kept) > 0, F.element_at(kept, -1)["_until"]).otherwise(F.col("_until"))
        return F.when(last < report["_from"], F.concat(kept, F.array(report))).otherwise(kept)

    none = F.filter("reports", lambda report: F.lit(False))
    return by_pair.select(F.explode(F.aggregate("reports", none, take)).alias("report")).select("report.*")


def import_with_upkeep(
    table: StoredTable,
    lines: DataFrame,
    files: Sequence[tuple[str, dt.datetime]],
    runs: Sequence[dt.datetime],
    days: int = 90,
) -> DataFrame:
    """Append ``files`` to a history table, with maintenance at each of ``runs``; returns the runs' report.

    Each run comes after all files that landed before it. It purges the rows
    imported more than ``days`` before and leaves a version of the table sorted
    by serial. Files that landed at or after the last run are left for a later
    call. The runs' reports and the pairs that each of them found more than once
    are stored beside the table. All commits become visible together. Without
    runs nothing is done.
    """
    if not runs:
        return _report_rows(table.spark, [])
    spark, work = table.spark, new_work_folder(table.spark, "upkeep")
    done = table.committed_files()
    files = [(name, landed) for name, landed in files if landed < runs[-1] and name not in done]
    cutoffs = [run - dt.timedelta(days=days) for run in runs]

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    ranked = broadcast_if_small(ranked_files(spark, files))
    raw = lines.join(ranked.select("source_file", F.col("_i").alias("_r")), "source_file")
    batch = table.next_batch()
    quarantine = quarantine_lines(table, raw, batch)
    figures = {
        r["source_file"]: r
        for r in with_reason(raw).groupBy("source_file").agg(F.count("*").alias("staged"), F.count("reason").alias("rejected")).collect()
    }
    keyed = keyed_lines(raw.drop("_r")).join(ranked, "source_file")
    keyed = store(keyed.select("_i", "_landed", F.monotonically_increasing_id().alias("_line"), "source_file", *FILE_FIELDS), "lines")

    history = table.read()
    with_serial = history.where(F.col("serial_number").isNotNull())
    keys = broadcast_if_small(store(plain_keys(keyed.select("serial_number").union(with_serial.select("serial_number"))), "keys"))
    held = with_serial.select("serial_number", "check_in", _how_many_by(cutoffs, F.col("imported_at")).alias("_until"))
    held = with_plain_key(held, keys).groupBy("_key", "check_in").agg(F.max("_until").alias("_until"))
    reports = with_plain_key(keyed.select("serial_number", "check_in", "_i", "_landed", "_line"), keys)
    reports = reports.groupBy("_key", "check_in", "_i", "_landed").agg(F.min("_line").alias("_line"))
    times = [_how_many_by(runs, F.col("_landed")).alias("_from"), _how_many_by(cutoffs, F.col("_landed")).alias("_until")]
    fresh = _new_reports(reports.select("_key", "check_in", F.col("_i").alias("_r"), "_line", *times), held)

    fresh = assign_ids(fresh.withColumn("id", F.lit(0).cast("long")), table.last_id(), group_col="_r")
    appended = fresh.join(keyed.drop("_i"), "_line").withColumnRenamed("_landed", "imported_at")
    kept = history.withColumns({"_from": F.lit(0), "_until": _how_many_by(cutoffs, F.col("imported_at"))})
    rows = store(kept.unionByName(appended.select(*TABLE_COLUMNS, "_from", "_until")), "rows")

    # Run number k leaves the rows that are there by then and not purged up to then.
    stays = rows.where(F.col("_until") > F.col("_from"))
    versions = stays.select(F.explode(F.sequence(F.col("_from"), F.col("_until") - 1)).alias("_r"), *TABLE_COLUMNS)
    total = stays.agg(F.sum(F.col("_until") - F.col("_from"))).first()[0] or 0
    folder = table.write_versions(versions, batch, total, "serial_number")
    versions = spark.read.schema(versions.schema).parquet(folder)
    remaining = _count_by(versions, "_r")
    inserted = _count_by(fresh, "_r")

    events = [(landed, 1, i, name) for i, (name, landed) in enumerate(files, start=1)]
    events += [(run, 0, k, None) for k, run in enumerate(runs)]
    commits, last_id = [], table.last_id()
    purged = _count_by(rows, "_until")
    for at, is_file, number, name in sorted(events):
        if is_file:
            n, figure = inserted.get(number, 0), figures.get(name, {"staged": 0, "rejected": 0})
            last_id += n
            message = f"{figure['staged']} staged, {figure['rejected']} rejected, {n} appended"
            found = f"{quarantine}/_r={number}" if figure["rejected"] else None
            counts = {"staged": figure["staged"], "rejected": figure["rejected"], "inserted": n, "touched": n}
            # Its rows are part of the version that the next run leaves.
            commit = Commit(batch, "append", UNCHANGED, [], last_id, at, name, message=message, quarantine_path=found, **counts)
        else:
            n, paths = purged.get(number, 0), [f"{folder}/_r={number}"] if number in remaining else []
            commit = Commit(batch, "upkeep", REPLACE, paths, last_id, at, message=f"expired rows removed: {n}", deleted=n)
        commits.append(commit)
        batch += 1
    report = _report(table, versions, runs, purged, remaining, folder)
    table.commit_many(commits)
    return report


def _count_by(df: DataFrame, column: str) -> dict[int, int]:
    return {r[0]: r["n"] for r in df.groupBy(column).agg(F.count("*").alias("n")).collect()}


def _report(
    table: StoredTable, versions: DataFrame, runs: Sequence[dt.datetime], purged: dict, remaining: dict, folder: str
) -> DataFrame:
    """Store each run's duplicate pairs and its report row below the table; returns the report."""
    spark, target = table.spark, f"{table.root}/reports/{folder.rsplit('/', 1)[-1]}"
    times = spark.createDataFrame(list(enumerate(runs)), "_r int, as_of timestamp_ntz")
    pairs = find_duplicates(versions, by=("_r",)).join(F.broadcast(times), "_r")
    pairs.write.parquet(f"{target}/duplicates")
    repeated = _count_by(spark.read.parquet(f"{target}/duplicates"), "_r")
    sizes = table.folder_sizes()
    total = sum(size for path, size in sizes.items() if not path.startswith(folder))
    rows = []
    for k, run in enumerate(runs):
        used = sizes.get(f"{folder}/_r={k}", 0)
        total += used
        rows.append((run, purged.get(k, 0), remaining.get(k, 0), repeated.get(k, 0), total, used))
    _report_rows(spark, rows).coalesce(1).write.parquet(f"{target}/runs")
    return spark.read.parquet(f"{target}/runs")


def _report_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, REPORT).select(
        "as_of", "removed", "remaining", "duplicate_pairs",
        to_megabytes(F.col("_total")).alias("TamanhoTotalMB"), to_megabytes(F.col("_used")).alias("TamanhoUsadoMB"),
    )
