"""Batch catch-up: apply a backlog of snapshot files to a stored table, resumably.

Files are taken in arrival order. A backlog is computed in one pass
(:func:`fleetsync.plans.replay.replay_sync`, or :func:`replay_history` in
history mode) from the table as the last commit left it. One job writes what
each file makes of the table to a folder of its own, and each file gets its own
commit: its version, its last id and its run row. A run stopped at any point
leaves the last committed file in force; calling :func:`catch_up` again
continues with the first file the log does not name. A single file, as in the
daily import, goes through :func:`fleetsync.plans.imports.import_snapshot`.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetsync.operators.grouping import plain_keys, with_plain_key
from fleetsync.operators.ids import assign_ids
from fleetsync.operators.staging import drop_blank_keys, with_reason
from fleetsync.plans.imports import HISTORY, ImportPolicy, import_snapshot, quarantine_path
from fleetsync.plans.replay import RUN_COLUMNS, clean_once, replay_sync
from fleetsync.schema import FILE_FIELDS, OUTCOME_SQL_ERROR, OUTCOME_SUCCESS, TABLE_COLUMNS
from fleetsync.session import broadcast_if_small, checkpoint_dir
from fleetsync.sources.store import APPEND, REPLACE, UNCHANGED, Commit, StoredTable


@dataclass
class HistoryReplay:
    """Rows a backlog of files appends to a history table, and one run row per file.

    ``appended`` has the position of the appending file as ``_r``.
    """

    appended: DataFrame
    runs: DataFrame
    last_id: int


def ranked_files(spark: SparkSession, files: Sequence[tuple[str, dt.datetime]]) -> DataFrame:
    """The files, one row each, with their position from 1 and landing time."""
    schema = T.StructType(
        [
            T.StructField("source_file", T.StringType(), False),
            T.StructField("_i", T.IntegerType(), False),
            T.StructField("_landed", T.TimestampNTZType(), False),
        ]
    )
    return spark.createDataFrame([(n, i + 1, t) for i, (n, t) in enumerate(files)], schema)


def replay_history(
    history: DataFrame,
    lines: DataFrame,
    files: Sequence[tuple[str, dt.datetime]],
    last_id: int,
    policy: ImportPolicy = ImportPolicy(mode=HISTORY),
) -> HistoryReplay:
    """Append every new (serial, check-in) pair of ``files``, in order, in one pass.

    A pair is new when neither the history nor an earlier file of the
    backlog holds it, so each new pair is appended once, by the first file
    that reports it, stamped with that file's landing time and name. Serials
    compare ignoring case, accents and trailing spaces; NULL check-ins are
    equal. With ``reject_invalid``, a file holding an invalid line appends
    nothing and its run row records the failure.
    """
    spark = history.sparkSession
    ranked = broadcast_if_small(ranked_files(spark, files))
    cleaned = clean_once(lines, ranked.withColumnRenamed("_i", "_r"), policy.date_formats).withColumnRenamed("_r", "_i")
    figures = {
        r["_i"]: r
        for r in cleaned.groupBy("_i").agg(F.count(F.lit(1)).alias("staged"), F.count("reason").alias("rejected")).collect()
    }

    def fig(i: int, name: str) -> int:
        return int(figures[i][name]) if i in figures else 0

    failed = {i for i in range(1, len(files) + 1) if policy.reject_invalid and fig(i, "rejected")}
    keyed = drop_blank_keys(cleaned).where(~F.col("_i").isin(list(failed) or [-1]))
    seen = history.select("serial_number", F.col("check_in").alias("_hc")).where(F.col("serial_number").isNotNull())
    checkpoint_dir(spark)
    keys = plain_keys(keyed.select("serial_number").union(seen.select("serial_number"))).checkpoint()
    keys = broadcast_if_small(keys)

    # The first line of the first file reporting each pair; one row per pair.
    line = F.struct(F.col("_i"), *[F.col(c) for c in FILE_FIELDS])
    first = with_plain_key(keyed.drop("_line"), keys).groupBy("_key", F.col("check_in").alias("_ci")).agg(F.min(line).alias("_line"))
    seen = with_plain_key(seen, keys).select(F.col("_key").alias("_hk"), "_hc")
    fresh = first.join(
        seen,
        (first["_key"] == seen["_hk"]) & first["_ci"].eqNullSafe(seen["_hc"]),
        "left_anti",
    ).select(F.col("_line._i").alias("_i"), *[F.col("_line")[c].alias(c) for c in FILE_FIELDS])
    fresh = fresh.join(ranked, "_i").select(
        "_i",
        *FILE_FIELDS,
        F.col("_landed").alias("imported_at"),
        F.col("source_file"),
    )
    numbered = assign_ids(fresh.withColumn("id", F.lit(0).cast("long")), last_id, group_col="_i")
    numbered = numbered.checkpoint(eager=True)
    per_file = {
        r["_i"]: int(r["n"])
        for r in numbered.groupBy("_i").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    rows = []
    for i, (name, landed) in enumerate(files, start=1):
        staged, rejected = fig(i, "staged"), fig(i, "rejected")
        if i in failed:
            rows.append(
                (landed, name, "ERROR", OUTCOME_SQL_ERROR, f"import failed: {rejected} invalid lines",
                 staged, rejected, 0, 0, 0, 0)
            )
            continue
        n = per_file.get(i, 0)
        rows.append(
            (landed, name, "INFO", OUTCOME_SUCCESS, f"{staged} staged, {rejected} rejected, {n} appended",
             staged, rejected, 0, 0, n, n)
        )
    schema = (
        "run_at timestamp_ntz, source_file string, level string, outcome int, message string, "
        "staged bigint, rejected bigint, deleted bigint, updated bigint, inserted bigint, touched bigint"
    )
    runs = spark.createDataFrame(rows, schema).withColumn("month", F.date_format("run_at", "yyyy-MM"))
    return HistoryReplay(
        numbered.select(F.col("_i").alias("_r"), *TABLE_COLUMNS), runs.select(*RUN_COLUMNS), last_id + sum(per_file.values())
    )


def quarantine_lines(table: StoredTable, lines: DataFrame, batch: int) -> str:
    """Keep the files' invalid lines, with their reason, beside the table, in one folder per file."""
    rejected = with_reason(lines).where(F.col("reason").isNotNull())
    path = f"{quarantine_path(table)}/batch-{batch}-{uuid.uuid4().hex[:12]}"
    rejected.repartition("_r").write.partitionBy("_r").parquet(path)
    return path


def catch_up(
    table: StoredTable,
    lines: DataFrame,
    files: Sequence[tuple[str, dt.datetime]],
    policy: ImportPolicy = ImportPolicy(),
    chunk_files: int | None = None,
    stop_after: int | None = None,
) -> list[dict]:
    """Apply the files the table's log does not name yet, up to ``chunk_files`` in one pass.

    ``lines`` holds the raw lines of all files (``source_file``, the eleven
    texts and ``n_fields`` or ``malformed``). ``stop_after`` commits that many
    files only, as a run does that is stopped there. Returns the run rows written.
    """
    done = table.committed_files()
    todo = [(n, t) for n, t in files if n not in done]
    size = chunk_files or max(len(todo), 1)
    left = len(todo) if stop_after is None else stop_after
    for start in range(0, len(todo), size):
        chunk = todo[start:start + min(size, left)]
        if not chunk:
            break
        if len(chunk) == 1:
            (name, landed), = chunk
            import_snapshot(table, lines.where(F.col("source_file") == F.lit(name)), name, landed, policy)
        else:
            table.commit_many(_replay_chunk(table, lines, chunk, policy))
        left -= len(chunk)
    names = {n for n, _ in todo}
    return [r for r in table.records() if r["source_file"] in names]


def _replay_chunk(
    table: StoredTable, lines: DataFrame, files: Sequence[tuple[str, dt.datetime]], policy: ImportPolicy
) -> list[Commit]:
    """Write what each file makes of the table, in one job; returns one commit per file."""
    batch, last_id = table.next_batch(), table.last_id()
    ranked = ranked_files(table.spark, files).select("source_file", F.col("_i").alias("_r"))
    lines = lines.join(broadcast_if_small(ranked), "source_file")
    quarantine = quarantine_lines(table, lines, batch)
    lines = lines.drop("_r")
    history = policy.mode == HISTORY
    replay = (replay_history if history else replay_sync)(table.read(), lines, files, last_id, policy)
    runs = {r["source_file"]: r.asDict() for r in replay.runs.collect()}
    rows = sum(r["updated"] + r["inserted"] for r in runs.values())
    folder = None
    if rows:
        folder = table.write_versions(replay.appended, batch, rows) if history else table.write_spread(replay.versions, batch)
    unkeyed = None
    if not history and replay.applied and replay.unkeyed_until > 1 and not replay.unkeyed.isEmpty():
        unkeyed = table.write_data(replay.unkeyed, batch)
    commits = []
    for r, (name, _) in enumerate(files, start=1):
        run = runs[name]
        paths = [f"{folder}/_r={r}"] if run["updated"] + run["inserted"] else []
        if unkeyed and r < replay.unkeyed_until:
            paths.append(unkeyed)
        last_id += run["inserted"]
        applied = run["outcome"] == OUTCOME_SUCCESS
        commits.append(
            Commit(
                batch + r - 1,
                "append" if history else "import",
                (APPEND if history else REPLACE) if applied else UNCHANGED,
                paths if applied else [],
                last_id,
                quarantine_path=f"{quarantine}/_r={r}" if run["rejected"] else None,
                **run,
            )
        )
    return commits
