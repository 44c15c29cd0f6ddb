"""Catch-up import: apply many snapshot files in one pass instead of one job per file.

Applying files one after another costs a handful of Spark jobs per file.
When a backlog of files must be applied (a first load, or after an outage),
the end result can be computed for all files at once, because each file is
a complete snapshot:

* after a file with at least one keyed line is applied, the table holds
  exactly that file's serials (plus untouched NULL-serial rows);
* so a serial's rows survive from one applied file to the next exactly while
  the serial appears in consecutive applied files. Such a run of files (an
  *island*) starts with an insert (or with the initial table), carries the
  same ids and row count throughout, takes the values of each file's line,
  and ends with a delete in the next applied file.

The job therefore groups each file's keyed lines per serial, finds islands
with a window over each serial's applied files (gaps and islands), and
derives from them the table after every file, the counts of the run log and
the change log. Which files fail (a stored serial matching two or more lines
of a file, or a policy refusal) depends on the table before each file; that
is decided on the small per-file catalogue, from the pairs (file with a
repeated serial, earlier file holding that serial).

Windows and joins that find out which row lives where carry only serials,
file positions, ids and line numbers. The lines' other fields are stored once
and fetched at the end by line number, for the versions that are asked for.
Everything that scales with the data runs as shuffles keyed by serial or line;
only per-file figures (one row per delivered file) reach the Spark driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetsync.functions.text import is_blank
from fleetsync.operators.grouping import plain_keys, with_plain_key
from fleetsync.operators.ids import assign_ids
from fleetsync.operators.staging import clean_snapshot, drop_blank_keys, with_reason
from fleetsync.operators.sync import DELETE, INSERT
from fleetsync.plans.imports import ImportPolicy
from fleetsync.schema import (
    FILE_FIELDS,
    OUTCOME_SQL_ERROR,
    OUTCOME_SUCCESS,
    TABLE_COLUMNS,
)
from fleetsync.session import broadcast_if_small, new_work_folder
from fleetsync.sources.store import sorting_tasks, spread_versions

RUN_COLUMNS = [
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


@dataclass
class Replay:
    """Result of a catch-up: the table after every file, one run row per file, and the change log.

    ``versions`` holds the rows with a serial of the table after each applied
    file, whose position in the list of files is ``_r``. Rows without one never
    change: ``unkeyed`` belongs to each version before the file at position
    ``unkeyed_until``.
    """

    versions: DataFrame
    unkeyed: DataFrame
    unkeyed_until: int
    table: DataFrame
    runs: DataFrame
    changes: DataFrame
    last_id: int
    applied: list[str]


def _catalogue(spark: SparkSession, files: Sequence[tuple[str, dt.datetime]]) -> DataFrame:
    """The files to apply, one row each, with their position in arrival order."""
    schema = T.StructType(
        [
            T.StructField("source_file", T.StringType(), False),
            T.StructField("landed_at", T.TimestampNTZType(), False),
            T.StructField("_r", T.IntegerType(), False),
        ]
    )
    return spark.createDataFrame([(n, t, i + 1) for i, (n, t) in enumerate(files)], schema)


def clean_once(lines: DataFrame, files: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """The cleaned lines of ``files`` (``source_file``, ``_r``), numbered by ``_line`` and stored.

    Reading and cleaning text is slow, so every later step takes the stored lines. An invalid
    line has its ``reason`` and no fields.
    """
    tagged = with_reason(lines).join(files.select("source_file", "_r"), "source_file")
    tagged = tagged.withColumns({c: F.when(F.col("reason").isNull(), F.col(c)) for c in FILE_FIELDS})
    cleaned = clean_snapshot(tagged, date_formats, keep=("_r", "reason"))
    numbered = cleaned.select("_r", "reason", F.monotonically_increasing_id().alias("_line"), *FILE_FIELDS)
    path = new_work_folder(lines.sparkSession, "lines")
    numbered.write.option("compression", "zstd").parquet(path)
    return lines.sparkSession.read.schema(numbered.schema).parquet(path)


def _with_fields(rows: DataFrame, lines: DataFrame, count: int) -> DataFrame:
    """``rows`` (``_r``, ``_line``, id and serial) with the other fields of their lines; about ``count`` in all.

    Rows and lines are dealt by file, large files in several parts, so that the
    result can be written file by file as it lies: the wide lines move once.
    """
    fields = [c for c in FILE_FIELDS if c != "serial_number"]
    both = lines.select("_r", "_line", F.struct(*fields).alias("_fields")).unionByName(
        rows.select("_r", "_line", "id", "serial_number"), allowMissingColumns=True
    )
    dealt = spread_versions(both, count, "_line").withColumn("_has", F.col("id").isNotNull())
    # The line comes first, then every row that takes its fields.
    same = Window.partitionBy("_r", "_part", "_line").orderBy("_has").rowsBetween(Window.unboundedPreceding, 0)
    filled = dealt.withColumn("_fields", F.first("_fields", ignorenulls=True).over(same))
    return filled.where("_has").select("_r", "id", "serial_number", "_fields.*")


def replay_sync(
    initial: DataFrame,
    lines: DataFrame,
    files: Sequence[tuple[str, dt.datetime]],
    last_id: int,
    policy: ImportPolicy = ImportPolicy(),
) -> Replay:
    """Apply ``files`` (name, landing time; in that order) to ``initial`` in one pass.

    ``lines`` are the raw lines of the files (``source_file``, the eleven
    texts and ``n_fields`` or ``malformed``); ``last_id`` is the last id
    the table has handed out. The result equals applying the files one by one
    with :func:`fleetsync.plans.imports.import_snapshot`.
    """
    spark = initial.sparkSession
    cat = _catalogue(spark, files)
    cat_b = broadcast_if_small(cat)
    names = {i + 1: n for i, (n, _) in enumerate(files)}
    landed = {i + 1: t for i, (_, t) in enumerate(files)}

    work = new_work_folder(spark, "replay")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{work}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work}/{name}")

    staged_lines = clean_once(lines, cat_b, policy.date_formats)
    per_file = {
        r["_r"]: r
        for r in staged_lines.groupBy("_r")
        .agg(
            F.count(F.lit(1)).alias("staged"),
            F.count("reason").alias("rejected"),
            F.count_if(~is_blank("serial_number")).alias("keyed"),
        )
        .collect()
    }

    def fig(r: int, name: str) -> int:
        return int(per_file[r][name]) if r in per_file else 0

    keyed = drop_blank_keys(staged_lines).drop("reason")
    # Lines compress so well that Spark, going by their bytes, would give each task more than it can sort in memory.
    tasks = sorting_tasks(spark, sum(fig(r, "keyed") for r in per_file))

    stored = initial.select(*TABLE_COLUMNS)
    with_serial = stored.where(F.col("serial_number").isNotNull())
    spellings = keyed.select("serial_number").union(with_serial.select("serial_number"))
    keys = broadcast_if_small(store(plain_keys(spellings), "keys"))
    serials = with_plain_key(keyed.select("_r", "_line", "serial_number", "check_in"), keys)

    # One row per (file, serial): how many lines, and one of them with its spelling where that is not the key.
    latest = policy.on_duplicate == "latest"
    rank = [F.col("check_in").isNotNull(), F.col("check_in")] if latest else []
    line = F.struct(*rank, F.col("_line"), F.nullif(F.col("serial_number"), F.col("_key")).alias("_as"))
    dealt = serials.select("_r", "_key", line.alias("_one")).repartition(tasks, "_r", "_key")
    groups = dealt.groupBy("_r", "_key").agg((F.lit(1).cast("long") if latest else F.count(F.lit(1))).alias("_n"), F.max("_one").alias("_one"))
    groups = store(groups.select("_r", "_key", "_n", "_one._line", "_one._as"), "groups")
    stored_ids = with_plain_key(with_serial.select("id", "serial_number"), keys)
    stored_keys = stored_ids.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).select(F.lit(0).alias("_r"), "_key", "_n")

    # Which earlier file (0 = the initial table) holds a serial repeated in a later file.
    repeated = groups.where(F.col("_n") >= 2).select("_r", "_key")
    presence = groups.select(F.col("_r").alias("_p"), "_key").unionByName(
        stored_keys.select(F.col("_r").alias("_p"), "_key")
    )
    clashes = {
        (r["_r"], r["_p"])
        for r in repeated.join(presence, "_key")
        .where(F.col("_p") < F.col("_r"))
        .select("_r", "_p")
        .distinct()
        .collect()
    }

    applied: list[int] = []
    failed: dict[int, str] = {}
    prev = 0
    for r in range(1, len(files) + 1):
        if policy.reject_invalid and fig(r, "rejected"):
            failed[r] = f"{fig(r, 'rejected')} invalid lines"
        elif not policy.allow_empty and fig(r, "keyed") == 0:
            failed[r] = "the snapshot has no line with a serial"
        elif (r, prev) in clashes:
            failed[r] = "a stored serial matches two or more lines of the snapshot"
        else:
            applied.append(r)
            prev = r
    index = {r: i + 1 for i, r in enumerate(applied)}
    m = len(applied)
    empty_at = [index[r] for r in applied if fig(r, "keyed") == 0]
    first_empty = empty_at[0] if empty_at else None

    order_schema = T.StructType(
        [T.StructField("_r", T.IntegerType(), False), T.StructField("_i", T.IntegerType(), False)]
    )
    order = broadcast_if_small(spark.createDataFrame([(r, i) for r, i in index.items()], order_schema))

    # Presence of each serial in applied files (index 0: the initial table).
    present = (
        groups.join(order, "_r")
        .select("_i", "_r", "_key", "_n", "_line", "_as")
        .unionByName(stored_keys.withColumn("_i", F.lit(0)), allowMissingColumns=True)
    )
    by_key = Window.partitionBy("_key").orderBy("_i")
    islands = present.repartition(tasks, "_key").withColumn("_island", F.col("_i") - F.row_number().over(by_key))
    span = Window.partitionBy("_key", "_island")
    islands = store(
        islands.withColumn("_s", F.min("_i").over(span))
        .withColumn("_e", F.max("_i").over(span))
        .withColumn("_c", F.first("_n").over(span.orderBy("_i")))
        .drop("_island"),
        "islands",
    )

    # The rows of each island: stored ones, or the lines of the file it starts at, numbered by file.
    starts = islands.where((F.col("_i") == F.col("_s")) & (F.col("_s") >= 1))
    columns = ["_i", "_r", "_key", "_s", "_e", "_line", "serial_number"]
    single = starts.where(F.col("_n") == 1).withColumn("serial_number", F.coalesce("_as", "_key")).select(columns)
    several = broadcast_if_small(starts.where(F.col("_n") > 1).drop("_line", "_as"))
    new_lines = single.unionByName(serials.join(several, ["_r", "_key"]).select(columns))
    inserted = assign_ids(new_lines.withColumn("id", F.lit(0).cast("long")), last_id, group_col="_i")
    kept_from = islands.where((F.col("_i") == 0)).select("_key", "_s", "_e")
    members = stored_ids.join(kept_from, "_key").select("_key", "_s", "_e", "id", "serial_number").unionByName(
        inserted.select("_key", "_s", "_e", "id", "serial_number")
    )

    # -- the table after every applied file ---------------------------------
    # Nearly every line is among these rows. Their files are small for their number, so without
    # the hint Spark would send them all to every task.
    later = islands.where(F.col("_i") > F.col("_s")).select("_r", "_key", "_s", "_line").hint("merge")
    updated = later.join(members.drop("_e"), ["_key", "_s"])
    rows = updated.select("_r", "_line", "id", "serial_number").unionByName(
        inserted.select("_r", "_line", "id", "serial_number")
    )
    stamps = cat_b.select("_r", F.col("landed_at").alias("imported_at"), "source_file")
    versions = _with_fields(rows, keyed, sum(fig(r, "keyed") for r in applied)).join(stamps, "_r").select("_r", *TABLE_COLUMNS)
    nulls = stored.where(F.col("serial_number").isNull())
    if m == 0:
        table = stored
    else:
        table = versions.where(F.col("_r") == applied[-1]).drop("_r")
        if first_empty is None:
            table = table.unionByName(nulls)

    # -- change log --------------------------------------------------------
    removed = members.where(F.col("_e") < m).select((F.col("_e") + 1).alias("_i"), "id", "serial_number")
    if first_empty is not None:
        removed = removed.unionByName(nulls.select(F.lit(first_empty).alias("_i"), "id", "serial_number"))
    named = spark.createDataFrame([(i, names[r]) for r, i in index.items()], "_i int, source_file string")
    moved = removed.withColumn("action", F.lit(DELETE)).unionByName(
        inserted.select("_i", "id", "serial_number", F.lit(INSERT).alias("action"))
    )
    changes = moved.join(broadcast_if_small(named), "_i").select("source_file", "id", "serial_number", "action")

    # -- run rows ----------------------------------------------------------
    counts = {i: {"deleted": 0, "updated": 0, "inserted": 0} for i in range(1, m + 1)}
    per_index = (
        islands.where(F.col("_i") >= 1)
        .groupBy("_i")
        .agg(
            F.sum(F.when(F.col("_i") > F.col("_s"), F.col("_c")).otherwise(0)).alias("updated"),
            F.sum(F.when(F.col("_i") == F.col("_s"), F.col("_n")).otherwise(0)).alias("inserted"),
        )
        .collect()
    )
    for row in per_index:
        counts[row["_i"]]["updated"] = int(row["updated"])
        counts[row["_i"]]["inserted"] = int(row["inserted"])
    for row in (
        islands.where((F.col("_i") == F.col("_e")) & (F.col("_e") < m))
        .groupBy((F.col("_e") + 1).alias("_at"))
        .agg(F.sum("_c").alias("deleted"))
        .collect()
    ):
        counts[row["_at"]]["deleted"] = int(row["deleted"])
    # NULL-serial rows stay until the first applied file without keyed lines;
    # count them per applied file, and those stamped within a minute of it.
    kept_until = first_empty if first_empty is not None else m + 1
    runs_at = spark.createDataFrame(
        [(i, landed[r] - dt.timedelta(minutes=1)) for r, i in index.items()],
        "_i int, _cutoff timestamp_ntz",
    )
    null_count = nulls.count()
    if first_empty is not None:
        counts[first_empty]["deleted"] += null_count
    recent_nulls = {
        row["_i"]: int(row["n"])
        for row in nulls.select("imported_at")
        .join(broadcast_if_small(runs_at), F.col("imported_at") >= F.col("_cutoff"))
        .where(F.col("_i") < kept_until)
        .groupBy("_i")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    } if null_count else {}

    run_rows = []
    for r in range(1, len(files) + 1):
        name, at = names[r], landed[r]
        staged, rejected = fig(r, "staged"), fig(r, "rejected")
        if r in failed:
            run_rows.append(
                (at, name, "ERROR", OUTCOME_SQL_ERROR, f"import failed: {failed[r]}", staged, rejected, 0, 0, 0, 0)
            )
            continue
        i = index[r]
        c = counts[i]
        touched = c["updated"] + c["inserted"] + recent_nulls.get(i, 0)
        message = (
            f"{staged} staged, {rejected} rejected, {c['deleted']} removed, "
            f"{c['updated']} updated, {c['inserted']} inserted"
        )
        run_rows.append(
            (at, name, "INFO", OUTCOME_SUCCESS, message, staged, rejected, c["deleted"], c["updated"], c["inserted"], touched)
        )
    run_schema = (
        "run_at timestamp_ntz, source_file string, level string, outcome int, message string, "
        "staged bigint, rejected bigint, deleted bigint, updated bigint, inserted bigint, touched bigint"
    )
    runs = spark.createDataFrame(run_rows, run_schema).withColumn(
        "month", F.date_format("run_at", "yyyy-MM")
    )
    return Replay(
        versions,
        nulls,
        applied[first_empty - 1] if first_empty is not None else len(files) + 1,
        table.select(*TABLE_COLUMNS),
        runs.select(*RUN_COLUMNS),
        changes,
        last_id + sum(c["inserted"] for c in counts.values()),
        [names[r] for r in applied],
    )
