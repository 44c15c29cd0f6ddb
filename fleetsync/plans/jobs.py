"""Ready-to-run jobs over a folder of input tables.

Each job takes a Spark session and the folder holding ``snapshot_files``,
``snapshot_rows``, ``printer_state`` and ``printer_history`` (one Parquet
table each) and returns a DataFrame. Jobs that store something write it
under a fresh folder below the session's shared checkpoint folder and
return what they read back, so a job's output is what a later reader sees.

Parameters such as thresholds and run times are keyword arguments; their
defaults are those of the daily import and of the monthly upkeep run at the
start of the snapshot period.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.functions.parse import DAY_FIRST
from fleetsync.functions.text import is_blank
from fleetsync.operators import maintenance, outages, reports, snapshots, staging
from fleetsync.operators.ids import assign_ids
from fleetsync.operators.sync import DELETE, INSERT, KEEP, UPDATE, no_change, plan_sync
from fleetsync.plans.catchup import catch_up
from fleetsync.plans.imports import HISTORY, ImportPolicy, files_in_order
from fleetsync.plans.replay import replay_sync
from fleetsync.plans.schedule import RUNS, daily_runs, run_imports, run_log
from fleetsync.plans.upkeep import import_with_upkeep, month_starts
from fleetsync.schema import FILE_FIELDS, TABLE_COLUMNS
from fleetsync.session import broadcast_if_small, new_work_folder
from fleetsync.sources import tables
from fleetsync.sources.lookup import LookupTable
from fleetsync.sources.store import StoredTable

# The monthly upkeep's run time and retention.
UPKEEP_AS_OF = dt.datetime(2026, 1, 1)
RETENTION_DAYS = 90
# The recent-imports report's run time and window.
RECENT_AS_OF = dt.datetime(2025, 12, 31, 12, 0, 0)
RECENT_HOURS = 24
# When the daily import starts (UTC).
IMPORT_TIME = dt.time(8, 30)
# Alert threshold in days offline.
ALERT_DAYS = 7


# -- staging ---------------------------------------------------------------


def validate_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid lines with their reason, read back from the quarantine table they are written to."""
    path = new_work_folder(spark, "quarantine")
    staging.rejected_lines(tables.snapshot_rows(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.quarantine_summary(staging.rejected_lines(tables.snapshot_rows(spark, folder)))


def clean_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return staging.clean_snapshot(staging.valid_lines(tables.snapshot_rows(spark, folder)))


def drop_blank_keys(spark: SparkSession, folder: str) -> DataFrame:
    return staging.drop_blank_keys(clean_snapshot(spark, folder))


def staged_count(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.staged_count(
        tables.snapshot_files(spark, folder), tables.snapshot_rows(spark, folder)
    )


def parse_days(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.distinct_day_counts(tables.snapshot_rows(spark, folder))


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.distinct_date_texts(tables.snapshot_rows(spark, folder))


def parse_timestamp_formats(
    spark: SparkSession, folder: str, formats: Sequence[str] = (DAY_FIRST,)
) -> DataFrame:
    return snapshots.distinct_date_texts(tables.snapshot_rows(spark, folder), formats)


def entity_spellings(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.entity_spellings(clean_snapshot(spark, folder))


def serial_spellings(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.serial_spellings(drop_blank_keys(spark, folder))


def stamp_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed lines with the import time (their file's landing time) and real file name."""
    files = tables.snapshot_files(spark, folder).select("source_file", "landed_at")
    keyed = drop_blank_keys(spark, folder).join(broadcast_if_small(files), "source_file")
    stamped = staging.stamp_lineage(keyed, F.col("landed_at"))
    return stamped.select("source_file", *FILE_FIELDS, "imported_at")


def assign_ids_to_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Number every keyed line of all files after the state table's last id, file by file."""
    files = tables.snapshot_files(spark, folder)
    order = files_in_order(files)
    rank = spark.createDataFrame(
        [(n, i) for i, (n, _) in enumerate(order)], "source_file string, _rank int"
    )
    keyed = drop_blank_keys(spark, folder).join(broadcast_if_small(rank), "source_file")
    last_id = _max_id(tables.printer_state(spark, folder))
    numbered = assign_ids(keyed.withColumn("id", F.lit(0).cast("long")), last_id, group_col="_rank")
    return numbered.select("id", "source_file", *FILE_FIELDS)


def _max_id(t: DataFrame) -> int:
    return int(t.agg(F.max("id")).collect()[0][0] or 0)


# -- reports on the stored tables -----------------------------------------


def csv_mirror(spark: SparkSession, folder: str) -> DataFrame:
    return reports.csv_mirror(tables.printer_state(spark, folder))


def criticality_board(spark: SparkSession, folder: str) -> DataFrame:
    return reports.criticality_board(tables.printer_state(spark, folder))


def entity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.entity_summary(tables.printer_state(spark, folder))


def offline_alert(spark: SparkSession, folder: str, days: int = ALERT_DAYS) -> DataFrame:
    return reports.offline_alert(tables.printer_state(spark, folder), days)


def serial_history(spark: SparkSession, folder: str, serial: str | None = None) -> DataFrame:
    """History of one serial; by default the serial of the oldest history row."""
    history = tables.printer_history(spark, folder)
    if serial is None:
        first = history.orderBy("id").select("serial_number").limit(1).collect()
        serial = first[0][0] if first else None
    if serial is None:
        return reports.serial_history(history.limit(0), "")
    return reports.serial_history(history, serial)


def history_lookups(spark: SparkSession, folder: str, days: int = ALERT_DAYS) -> DataFrame:
    """One lookup of each kind in a copy of the history laid out for them: a serial, a customer, days offline.

    Asked for are the serial of the oldest row and the customer of the oldest row that names one.
    """
    history = tables.printer_history(spark, folder)
    table = LookupTable(spark, new_work_folder(spark, "lookups")).create(history)
    named = F.when(~is_blank("entity"), F.struct("id", "entity"))
    serial, customer = history.agg(F.min(F.struct("id", "serial_number"))["serial_number"], F.min(named)["entity"]).first()
    found = {
        "serial": table.find("serial_number", serial),
        "entity": table.find("entity", customer),
        "offline": table.offline_above(days),
    }
    serials, customers, offline = (rows.select(F.lit(kind).alias("lookup"), "*") for kind, rows in found.items())
    return serials.union(customers).union(offline)


def import_audit(spark: SparkSession, folder: str) -> DataFrame:
    return reports.import_audit(tables.printer_history(spark, folder))


def recent_imports(
    spark: SparkSession, folder: str, as_of: dt.datetime = RECENT_AS_OF, hours: int = RECENT_HOURS
) -> DataFrame:
    return reports.recent_imports(tables.printer_history(spark, folder), as_of, hours)


def bi_feed(spark: SparkSession, folder: str) -> DataFrame:
    return reports.bi_feed(tables.printer_state(spark, folder))


def find_duplicates_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.find_duplicates(tables.printer_history(spark, folder))


def find_duplicates_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.find_duplicates(tables.printer_state(spark, folder))


# -- reports on the delivered lines ----------------------------------------


def snapshot_duplicate_serials(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.duplicate_serials(drop_blank_keys(spark, folder))


def daily_entity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.daily_entity_summary(drop_blank_keys(spark, folder))


def daily_offline_alerts(spark: SparkSession, folder: str, days: int = ALERT_DAYS) -> DataFrame:
    return snapshots.daily_offline_alerts(drop_blank_keys(spark, folder), days)


def outage_spans(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.outage_spans(drop_blank_keys(spark, folder), tables.snapshot_files(spark, folder))


def outage_durations(spark: SparkSession, folder: str) -> DataFrame:
    return outages.outage_durations(drop_blank_keys(spark, folder), tables.snapshot_files(spark, folder))


def recurrent_failures(spark: SparkSession, folder: str) -> DataFrame:
    return outages.recurrent_failures(tables.printer_history(spark, folder), drop_blank_keys(spark, folder))


def unparsed_values(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.unparsed_values(tables.snapshot_rows(spark, folder))


def late_files(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.late_files(tables.snapshot_files(spark, folder))


def approx_entity_offline_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.entity_offline_quantiles(drop_blank_keys(spark, folder))


def approx_distinct_serials(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.distinct_serials(drop_blank_keys(spark, folder))


# -- one import step: the earliest-landed file -----------------------------


def _first_step(spark: SparkSession, folder: str):
    """The state table and the sync plan for the first file's keyed lines; without a file nothing changes."""
    files = files_in_order(tables.snapshot_files(spark, folder))
    state = tables.printer_state(spark, folder)
    if not files:
        return state, no_change(state)
    name, landed = files[0]
    raw = tables.snapshot_rows(spark, folder).where(F.col("source_file") == F.lit(name))
    keyed = staging.keyed_lines(raw)
    empty = keyed.limit(1).count() == 0
    plan = plan_sync(state, keyed, landed, name, snapshot_empty=empty)
    return state, plan


def _plan_fails(plan) -> bool:
    worst = plan.stored.where(F.col("action") == UPDATE).agg(F.max("_matches")).collect()[0][0]
    return worst is not None and worst > 1


def delete_absent(spark: SparkSession, folder: str) -> DataFrame:
    _, plan = _first_step(spark, folder)
    return plan.removed()


def update_matched(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows matched by the first file, after the update; fails on an ambiguous match."""
    _, plan = _first_step(spark, folder)
    if _plan_fails(plan):
        raise RuntimeError("a stored serial matches two or more lines of the snapshot")
    return plan.stored.where(F.col("action") == UPDATE).select(*TABLE_COLUMNS)


def insert_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    state, plan = _first_step(spark, folder)
    numbered = assign_ids(plan.inserts.withColumn("id", F.lit(0).cast("long")), _max_id(state))
    return numbered.select(*TABLE_COLUMNS)


def sync_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What the first import step does to each stored row and which lines it inserts."""
    state, plan = _first_step(spark, folder)
    if _plan_fails(plan):
        return state.select("id", "serial_number", F.lit(KEEP).alias("action"))
    numbered = assign_ids(plan.inserts.withColumn("id", F.lit(0).cast("long")), _max_id(state))
    return plan.stored.select("id", "serial_number", "action").unionByName(
        numbered.select("id", "serial_number", F.lit(INSERT).alias("action"))
    )


def change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows removed, inserted and updated by the first import step; zeros when it fails."""
    changes = sync_changes(spark, folder)
    return changes.agg(
        F.count_if(F.col("action") == DELETE).alias("RegistrosRemovidosPorAusencia"),
        F.count_if(F.col("action") == INSERT).alias("inserted"),
        F.count_if(F.col("action") == UPDATE).alias("updated"),
    )


def touched_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the table after the first step stamped within a minute of its run time; none without a file."""
    files = files_in_order(tables.snapshot_files(spark, folder))
    landed = files[0][1] if files else dt.datetime.max
    table = sync_snapshot(spark, folder)
    cutoff = F.lit((landed - dt.timedelta(minutes=1)).isoformat(sep=" ")).cast("timestamp_ntz")
    return table.agg(F.count_if(F.col("imported_at") >= cutoff).alias("RegistrosNovosInseridos"))


def _stored_state(spark: SparkSession, folder: str, name: str) -> StoredTable:
    return StoredTable(spark, new_work_folder(spark, name), "printer_state").create(
        tables.printer_state(spark, folder)
    )


def _stored_history(spark: SparkSession, folder: str, name: str) -> StoredTable:
    return StoredTable(spark, new_work_folder(spark, name), "printer_history").create(
        tables.printer_history(spark, folder)
    )


def sync_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The state table after the first file's import, as committed."""
    files = files_in_order(tables.snapshot_files(spark, folder))
    table = _stored_state(spark, folder, "sync-one")
    catch_up(table, tables.snapshot_rows(spark, folder), files[:1])
    return table.read()


def append_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the first file appends to the stored history table."""
    files = files_in_order(tables.snapshot_files(spark, folder))
    table = _stored_history(spark, folder, "history-step")
    before = table.last_id()
    catch_up(table, tables.snapshot_rows(spark, folder), files[:1], ImportPolicy(mode=HISTORY))
    return table.read().where(F.col("id") > before)


# -- all files in arrival order --------------------------------------------


def _sync_all(spark: SparkSession, folder: str, policy: ImportPolicy, name: str) -> StoredTable:
    files = files_in_order(tables.snapshot_files(spark, folder))
    table = _stored_state(spark, folder, name)
    catch_up(table, tables.snapshot_rows(spark, folder), files, policy)
    return table


def sync_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return _sync_all(spark, folder, ImportPolicy(), "sync").read()


def sync_snapshots_strict(spark: SparkSession, folder: str) -> DataFrame:
    return _sync_all(spark, folder, ImportPolicy(reject_invalid=True), "sync-strict").read()


def sync_snapshots_keep_latest(spark: SparkSession, folder: str) -> DataFrame:
    return _sync_all(spark, folder, ImportPolicy(on_duplicate="latest"), "sync-latest").read()


def sync_snapshots_no_empty(spark: SparkSession, folder: str) -> DataFrame:
    return _sync_all(spark, folder, ImportPolicy(allow_empty=False), "sync-no-empty").read()


def import_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """The run table written by the catch-up import: one row per file."""
    table = _sync_all(spark, folder, ImportPolicy(), "sync-log")
    runs = table.runs().select(
        "run_at", "source_file", "level", "outcome", "message", "staged", "rejected",
        "deleted", "updated", "inserted", "touched", "month",
    )
    # The log holds each commit in one file; the run table for readers is laid out by month.
    path = f"{table.root}/runs"
    runs.repartition("month").write.partitionBy("month").parquet(path)
    return spark.read.schema(runs.schema).parquet(path)


def import_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines the import of all files rejected, from its quarantine, so they can be corrected at the source."""
    table = _sync_all(spark, folder, ImportPolicy(), "sync-quarantine")
    runs = table.runs().select("source_file", "run_at")
    lines = table.quarantined().join(broadcast_if_small(runs), "source_file")
    return lines.select("run_at", "source_file", *FILE_FIELDS, "n_fields", "reason")


def final_entity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.entity_summary(sync_snapshots(spark, folder))


def entity_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per week in which a file landed and per customer, the printers offline at its end, and the change."""
    files = files_in_order(tables.snapshot_files(spark, folder))
    table = _sync_all(spark, folder, ImportPolicy(), "trend")
    # The last file of each week, by its Monday.
    closing = {landed.date() - dt.timedelta(days=landed.weekday()): name for name, landed in files}
    weeks = spark.createDataFrame(
        [(name, week, i) for i, (week, name) in enumerate(sorted(closing.items()))], "after string, week date, number int"
    )
    return snapshots.entity_trend(table.read_after(list(closing.values())), weeks)


def scheduled_imports(spark: SparkSession, folder: str, at: dt.time = IMPORT_TIME) -> DataFrame:
    """The run table of daily imports over the whole period, runs without a file included."""
    files = files_in_order(tables.snapshot_files(spark, folder))
    table = _stored_state(spark, folder, "scheduled")
    runs = daily_runs([landed for _, landed in files], at)
    if not runs:
        return spark.createDataFrame([], RUNS)
    run_imports(table, tables.snapshot_rows(spark, folder), files, runs)
    return run_log(table)


def sync_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Per applied file, the printers it removed (back online) and inserted (newly offline)."""
    files = files_in_order(tables.snapshot_files(spark, folder))
    state = tables.printer_state(spark, folder)
    replay = replay_sync(state, tables.snapshot_rows(spark, folder), files, _max_id(state))
    return replay.changes.select("source_file", "id", "serial_number", "action")


def resume_sync_after_stop(spark: SparkSession, folder: str, stop_after: int = 50) -> DataFrame:
    """Stop a catch-up after some files, leave a half-written version behind, then resume."""
    files = files_in_order(tables.snapshot_files(spark, folder))
    lines = tables.snapshot_rows(spark, folder)
    table = _stored_state(spark, folder, "sync-resume")
    catch_up(table, lines, files, stop_after=stop_after)
    # A write cut short by the stop: its folder exists but no commit names it.
    table.write_data(table.read().limit(1), table.next_batch())
    resumed = StoredTable(spark, table.root, table.name)
    catch_up(resumed, lines, files)
    return resumed.read()


def append_snapshots_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the whole backlog appends to the history table, in history mode."""
    files = files_in_order(tables.snapshot_files(spark, folder))
    table = _stored_history(spark, folder, "history")
    base = set(table.paths())
    catch_up(table, tables.snapshot_rows(spark, folder), files, ImportPolicy(mode=HISTORY))
    added = [p for p in table.paths() if p not in base]
    if not added:
        return table.read().limit(0)
    return spark.read.schema(table.read().schema).parquet(*added).select(*TABLE_COLUMNS)


# -- maintenance -------------------------------------------------------------


def purge_expired_state(
    spark: SparkSession, folder: str, as_of: dt.datetime = UPKEEP_AS_OF, days: int = RETENTION_DAYS
) -> DataFrame:
    table = _stored_state(spark, folder, "purge-state")
    maintenance.purge_expired(table, as_of, days)
    return table.read()


def purge_expired_history(
    spark: SparkSession, folder: str, as_of: dt.datetime = UPKEEP_AS_OF, days: int = RETENTION_DAYS
) -> DataFrame:
    table = _stored_history(spark, folder, "purge-history")
    maintenance.purge_expired(table, as_of, days)
    return table.read()


def deduplicate_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history table after its repeated pairs were set aside."""
    table = _stored_history(spark, folder, "deduplicate")
    maintenance.deduplicate(table, f"{table.root}/repeats")
    return table.read()


def compact_state(spark: SparkSession, folder: str, cluster_by: str = "serial_number") -> DataFrame:
    table = _stored_state(spark, folder, "compact-state")
    maintenance.compact(table, cluster_by)
    return table.read()


def compact_history(spark: SparkSession, folder: str) -> DataFrame:
    table = _stored_history(spark, folder, "compact-history")
    maintenance.compact(table, "serial_number")
    return table.read()


def table_size(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the stored state and history tables."""
    state = _stored_state(spark, folder, "size-state")
    history = _stored_history(spark, folder, "size-history")
    return state.size().unionByName(history.size())


def monthly_maintenance(
    spark: SparkSession, folder: str, as_of: dt.datetime = UPKEEP_AS_OF, days: int = RETENTION_DAYS
) -> DataFrame:
    """The history table after its upkeep; the size and duplicate reports are stored beside it."""
    table = _stored_history(spark, folder, "upkeep")
    report = maintenance.monthly_upkeep(table, as_of, days)
    report.size.write.parquet(f"{table.root}/reports/size")
    report.duplicates.write.parquet(f"{table.root}/reports/duplicates")
    return table.read()


def maintenance_log(spark: SparkSession, folder: str, days: int = RETENTION_DAYS) -> DataFrame:
    """What each monthly maintenance of the history table did while all files were imported."""
    files = files_in_order(tables.snapshot_files(spark, folder))
    table = _stored_history(spark, folder, "maintenance")
    runs = month_starts([landed for _, landed in files])
    return import_with_upkeep(table, tables.snapshot_rows(spark, folder), files, runs, days)


def publish_dashboard_feed(spark: SparkSession, folder: str, view: str = "painel_offline") -> DataFrame:
    """Publish the dashboard feed as a view and as Parquet and CSV exports; return the Parquet copy."""
    target = new_work_folder(spark, "dashboard")
    return maintenance.publish(bi_feed(spark, folder), target, view)

