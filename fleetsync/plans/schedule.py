"""The import on its schedule: what each run found and did, kept in a run table.

A run takes every file that landed by its start and that no earlier run took.
Runs that find no file and runs that break leave a row as well, so a gap in the
feed shows up as well as an error.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetsync.plans.catchup import catch_up
from fleetsync.plans.imports import ImportPolicy
from fleetsync.schema import OUTCOME_NO_FILE, OUTCOME_UNEXPECTED
from fleetsync.sources.store import StoredTable

COUNTS = ["staged", "rejected", "deleted", "updated", "inserted"]
RUNS = (
    "run_at timestamp_ntz, source_file string, level string, outcome int, message string, "
    "staged bigint, rejected bigint, deleted bigint, updated bigint, inserted bigint"
)


def daily_runs(landed: Sequence[dt.datetime], at: dt.time) -> list[dt.datetime]:
    """A run a day at ``at``, from the day of the first landing to the first run at or after the last one."""
    if not landed:
        return []
    runs = [dt.datetime.combine(min(landed).date(), at)]
    while runs[-1] < max(landed):
        runs.append(runs[-1] + dt.timedelta(days=1))
    return runs


def run_log(table: StoredTable) -> DataFrame:
    """One row per file taken by a run, per run without a file and per run that broke."""
    return table.spark.read.schema(RUNS).parquet(f"{table.root}/schedule")


def run_imports(
    table: StoredTable,
    lines: DataFrame,
    files: Sequence[tuple[str, dt.datetime]],
    runs: Sequence[dt.datetime],
    policy: ImportPolicy = ImportPolicy(),
) -> None:
    """Do the imports due at ``runs`` (rising start times) and append their rows to the run table.

    In daily running ``runs`` is one start time. Given many, as after an outage of
    the scheduler, all files due are imported in one pass, each counted for the first run
    that would have taken it. If an import breaks, its run gets a row with outcome 99
    and the error, later runs are left out, and a later call takes the files again.
    """
    done = table.committed_files()
    due = [(name, landed) for name, landed in files if landed <= runs[-1] and name not in done]
    run_of = {name: runs[bisect_left(runs, landed)] for name, landed in due}
    rows, broken = [], None
    try:
        catch_up(table, lines, due, policy)
    except Exception as error:
        left = [name for name, _ in due if name not in table.committed_files()]
        broken = run_of[left[0]] if left else runs[-1]
        message = str(error).strip() or type(error).__name__
        rows.append((broken, None, "ERROR", OUTCOME_UNEXPECTED, f"import broke: {message[:2000]}", *[0] * len(COUNTS)))
    for record in table.records():
        if record["source_file"] in run_of:
            run = [record[c] for c in ("source_file", "level", "outcome", "message", *COUNTS)]
            rows.append((run_of[record["source_file"]], *run))
    busy = {row[0] for row in rows}
    for run in runs:
        if run not in busy and not (broken and run > broken):
            rows.append((run, None, "WARN", OUTCOME_NO_FILE, "no snapshot file found", *[0] * len(COUNTS)))
    table.spark.createDataFrame(rows, RUNS).coalesce(1).write.mode("append").parquet(f"{table.root}/schedule")
