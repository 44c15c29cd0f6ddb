"""The import job: validate, clean and apply snapshot files to a stored table.

One call of :func:`import_snapshot` is the daily import of one file. It
quarantines the file's invalid lines, cleans the rest, plans the sync (or
the history append), and either commits a new table version together with
the run's row in the log, or, when the file fails, commits only a run row
with outcome 3 and leaves the table as it was. Nothing becomes visible
before the commit record is written, so a run stopped at any point leaves
the previous version in force and a restart applies the file again.

:func:`apply_snapshots` replays many files in arrival order, skipping the
ones the log already holds, which is how a stopped catch-up resumes.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsync.functions.text import is_blank
from fleetsync.functions.time import utc_now
from fleetsync.operators.ids import assign_ids
from fleetsync.operators.staging import clean_snapshot, drop_blank_keys, with_reason
from fleetsync.operators.sync import (
    DELETE,
    INSERT,
    KEEP,
    UPDATE,
    keep_latest,
    new_history_pairs,
    plan_sync,
)
from fleetsync.schema import (
    OUTCOME_SQL_ERROR,
    OUTCOME_SUCCESS,
    TABLE_COLUMNS,
)
from fleetsync.sources.store import APPEND, REPLACE, UNCHANGED, Commit, StoredTable

SYNC = "sync"
HISTORY = "history"


@dataclass(frozen=True)
class ImportPolicy:
    """How an import treats doubtful input.

    ``mode``: ``sync`` makes the state table match the file; ``history``
    appends new (serial, check-in) pairs. ``reject_invalid`` fails a file
    holding any invalid line instead of quarantining those lines.
    ``on_duplicate``: ``fail`` fails a file in which a stored serial matches
    two or more lines; ``latest`` keeps each serial's line with the greatest
    check-in first. ``allow_empty=False`` refuses a file without any keyed
    line instead of emptying the table.
    """

    mode: str = SYNC
    reject_invalid: bool = False
    on_duplicate: str = "fail"
    allow_empty: bool = True
    date_formats: tuple[str, ...] = ()


class ImportFailed(Exception):
    """A snapshot file that cannot be applied; the table stays as it was."""


@dataclass
class ImportResult:
    source_file: str
    outcome: int
    staged: int = 0
    rejected: int = 0
    deleted: int = 0
    updated: int = 0
    inserted: int = 0
    touched: int = 0
    message: str = ""
    quarantine_path: str | None = None


def quarantine_path(table: StoredTable) -> str:
    return f"{table.root}/quarantine"


def import_snapshot(
    table: StoredTable,
    raw: DataFrame,
    source_file: str,
    as_of: dt.datetime | None = None,
    policy: ImportPolicy = ImportPolicy(),
) -> ImportResult:
    """Apply one complete snapshot file (its raw lines) to ``table`` and commit the outcome.

    ``raw`` holds the file's lines as staged: the eleven texts plus
    ``n_fields`` or ``malformed``. A failed file still gets its run row.
    """
    as_of = as_of or utc_now()
    tagged = with_reason(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = tagged.agg(
            F.count(F.lit(1)).alias("staged"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"),
            F.count_if(F.col("reason").isNull() & ~is_blank("serial_number")).alias("keyed"),
        ).collect()[0]
        staged, rejected = int(counts["staged"]), int(counts["rejected"])
        empty = int(counts["keyed"]) == 0
        batch = table.next_batch()
        quarantine = None
        if rejected:
            quarantine = f"{quarantine_path(table)}/batch-{batch}-{uuid.uuid4().hex[:12]}"
            tagged.where(F.col("reason").isNotNull()).withColumn("source_file", F.lit(source_file)).write.parquet(quarantine)
        result = ImportResult(source_file, OUTCOME_SUCCESS, staged, rejected, quarantine_path=quarantine)
        try:
            if rejected and policy.reject_invalid:
                raise ImportFailed(f"{rejected} invalid lines")
            valid = tagged.where(F.col("reason").isNull()).drop("reason")
            keyed = drop_blank_keys(clean_snapshot(valid.withColumn("source_file", F.lit(source_file)), policy.date_formats))
            if policy.on_duplicate == "latest":
                keyed = keep_latest(keyed)
            if policy.mode == HISTORY:
                _append(table, keyed, source_file, as_of, batch, result)
            else:
                _sync(table, keyed, source_file, as_of, batch, policy, result, empty)
        except ImportFailed as failure:
            result = ImportResult(
                source_file, OUTCOME_SQL_ERROR, staged, rejected, message=f"import failed: {failure}"
            )
            table.commit(
                Commit(
                    batch,
                    "import" if policy.mode == SYNC else "append",
                    UNCHANGED,
                    [],
                    table.last_id(),
                    as_of,
                    source_file=source_file,
                    level="ERROR",
                    outcome=OUTCOME_SQL_ERROR,
                    message=result.message,
                    staged=staged,
                    rejected=rejected,
                    quarantine_path=quarantine,
                )
            )
        return result
    finally:
        tagged.unpersist()


def _sync(
    table: StoredTable,
    keyed: DataFrame,
    source_file: str,
    as_of: dt.datetime,
    batch: int,
    policy: ImportPolicy,
    result: ImportResult,
    empty: bool,
) -> None:
    state = table.read()
    last_id = table.last_id()
    if empty and not policy.allow_empty:
        raise ImportFailed("the snapshot has no line with a serial")
    plan = plan_sync(state, keyed, as_of, source_file, snapshot_empty=empty)
    stats = {r["action"]: r for r in plan.stats().collect()}
    worst = stats.get(UPDATE)["max_matches"] if UPDATE in stats else None
    if worst is not None and worst > 1:
        raise ImportFailed(f"a stored serial matches {worst} lines of the snapshot")

    def rows(action: str) -> int:
        return int(stats[action]["rows"]) if action in stats else 0

    inserted = rows(INSERT)
    new_rows = assign_ids(plan.inserts, last_id) if inserted else None
    version = plan.kept()
    if new_rows is not None:
        version = version.unionByName(new_rows.select(*TABLE_COLUMNS))
    path = table.write_data(version, batch)
    kept_recent = int(stats[KEEP]["recent"]) if KEEP in stats else 0
    result.deleted, result.updated, result.inserted = rows(DELETE), rows(UPDATE), inserted
    result.touched = result.updated + result.inserted + kept_recent
    result.message = (
        f"{result.staged} staged, {result.rejected} rejected, {result.deleted} removed, "
        f"{result.updated} updated, {result.inserted} inserted"
    )
    table.commit(
        Commit(
            batch,
            "import",
            REPLACE,
            [path],
            last_id + inserted,
            as_of,
            source_file=source_file,
            message=result.message,
            staged=result.staged,
            rejected=result.rejected,
            quarantine_path=result.quarantine_path,
            deleted=result.deleted,
            updated=result.updated,
            inserted=result.inserted,
            touched=result.touched,
        )
    )


def _append(
    table: StoredTable,
    keyed: DataFrame,
    source_file: str,
    as_of: dt.datetime,
    batch: int,
    result: ImportResult,
) -> None:
    history = table.read()
    last_id = table.last_id()
    fresh = new_history_pairs(history, keyed, as_of, source_file)
    numbered = assign_ids(fresh, last_id)
    path = table.write_data(numbered, batch)
    inserted = table.spark.read.parquet(path).count()
    result.inserted = inserted
    result.touched = inserted
    result.message = f"{result.staged} staged, {result.rejected} rejected, {inserted} appended"
    table.commit(
        Commit(
            batch,
            "append",
            APPEND,
            [path],
            last_id + inserted,
            as_of,
            source_file=source_file,
            message=result.message,
            staged=result.staged,
            rejected=result.rejected,
            quarantine_path=result.quarantine_path,
            inserted=inserted,
            touched=inserted,
        )
    )


def apply_snapshots(
    table: StoredTable,
    lines: DataFrame,
    files: Sequence[tuple[str, dt.datetime]],
    policy: ImportPolicy = ImportPolicy(),
) -> list[ImportResult]:
    """Apply each file in the given order, with ``as_of`` its landing time.

    ``lines`` holds the raw lines of all files with their ``source_file``;
    each file's lines are selected by name, so the filter reaches the scan.
    Files the table's log already holds are skipped, so calling this again
    after a stop continues with the first file not yet committed.
    """
    done = table.committed_files()
    results = []
    for name, landed_at in files:
        if name in done:
            continue
        raw = lines.where(F.col("source_file") == F.lit(name))
        results.append(import_snapshot(table, raw, name, landed_at, policy))
    return results


def files_in_order(files: DataFrame) -> list[tuple[str, dt.datetime]]:
    """(name, landed_at) of each delivered file, by landing time then name.

    This reads the file catalogue (one small row per delivered file), which
    drives the loop of imports.
    """
    rows = files.select("source_file", "landed_at").orderBy("landed_at", "source_file").collect()
    return [(r[0], r[1]) for r in rows]


def changes_of(results: Iterable[ImportResult]) -> dict[str, int]:
    totals = {"deleted": 0, "updated": 0, "inserted": 0}
    for r in results:
        for k in totals:
            totals[k] += getattr(r, k)
    return totals
