"""Stored tables on plain Parquet folders, with atomic versions and a commit log.

Parquet tables accept neither ``MERGE`` nor ``DELETE``, and overwriting a
folder that the same plan reads loses the data. So every change to a table
is written to a fresh data folder, and becomes the table only when a
one-row commit record naming it is appended to the table's log::

    <root>/data/v000003-1f2e.../part-*.parquet   one folder per write attempt,
    <root>/data/v000004-9b0c.../_r=7/...         or one per version, if one job writes many
    <root>/log/part-*.parquet                    one file per write, one row per commit

A commit either replaces the table with its folders (an import, a purge or a
compaction) or adds its folders to the table (a history append). Every version
stays readable, also those a catch-up of many files wrote in one job. Readers
take the latest replace and the appends after it; a folder no commit names,
such as one left by a crashed write, is never read. Import commits carry the
run's outcome and counts, so the log is also the import run table, and the
stored ``last_id`` keeps ids of deleted rows from being handed out again.
This assumes one writer per table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.functions.time import to_megabytes
from fleetsync.schema import LOG_SCHEMA, RAW_SCHEMA, TABLE_COLUMNS, TABLE_SCHEMA

REPLACE = "replace"
APPEND = "append"
UNCHANGED = "none"

# The folder of a data file, below the table's data folder.
FOLDER_OF_FILE = "/data/(v[^/]+(/_r=[0-9]+)?)/[^/]+$"

# About how many rows a data file holds.
ROWS_PER_FILE = 2_000_000

# About how many rows a task sorts before it writes them: few enough for its memory.
ROWS_PER_TASK = 100_000
# Spark deals rows to this many partitions as they come; for more it gathers them in memory first.
UNSORTED_PARTITIONS = 200


def spread_versions(df: DataFrame, rows: int, by: str) -> DataFrame:
    """Deal rows to tasks by version (``_r``) and, for about ``rows`` in all, by a ``_part`` that the number ``by`` gives."""
    parts = max(1, rows // ROWS_PER_FILE)
    return df.withColumn("_part", F.pmod(by, F.lit(parts))).repartition(sorting_tasks(df.sparkSession, rows), "_r", "_part")


def sorting_tasks(spark: SparkSession, rows: int) -> int:
    """As :func:`version_tasks`, but at least one for every core."""
    return max(spark.sparkContext.defaultParallelism, version_tasks(rows))


def version_tasks(rows: int) -> int:
    """How many tasks write ``rows`` rows, so that each can sort its share in memory."""
    return max(min(rows // ROWS_PER_TASK, UNSORTED_PARTITIONS), rows // (10 * ROWS_PER_TASK), 1)


@dataclass
class Commit:
    """One row of a table's log."""

    batch_id: int
    kind: str
    mode: str
    data_paths: Sequence[str]
    last_id: int
    run_at: dt.datetime
    source_file: str | None = None
    level: str = "INFO"
    outcome: int = 0
    message: str = ""
    staged: int = 0
    rejected: int = 0
    deleted: int = 0
    updated: int = 0
    inserted: int = 0
    touched: int = 0
    month: str = field(default="")
    quarantine_path: str | None = None

    def as_row(self) -> tuple:
        month = self.month or self.run_at.strftime("%Y-%m")
        return (
            self.batch_id,
            self.kind,
            self.mode,
            list(self.data_paths),
            self.last_id,
            self.run_at,
            self.source_file,
            self.level,
            self.outcome,
            self.message or self.kind,
            self.staged,
            self.rejected,
            self.deleted,
            self.updated,
            self.inserted,
            self.touched,
            month,
            self.quarantine_path,
        )


class StoredTable:
    """A table of the 14 state columns kept as committed Parquet versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str, name: str = "table"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.data_dir = f"{self.root}/data"
        self.log_dir = f"{self.root}/log"
        self._records: list | None = None

    # -- log -------------------------------------------------------------
    def log(self) -> DataFrame:
        """Every commit so far; empty when the table was never created."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_dir)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def records(self) -> list[dict]:
        """The commit records, oldest first: one small row per write, read once per object.

        This object is the table's only writer, so it keeps the records it
        appends itself instead of listing the log folder again.
        """
        if self._records is None:
            self._records = [r.asDict() for r in self.log().orderBy("batch_id").collect()]
        return self._records

    def _commits(self) -> list:
        """Commits from the latest replace on, oldest first."""
        records = self.records()
        starts = [i for i, r in enumerate(records) if r["mode"] == REPLACE]
        return records[starts[-1]:] if starts else []

    def exists(self) -> bool:
        return bool(self._commits())

    def head(self):
        """The latest commit, or None."""
        records = self.records()
        return records[-1] if records else None

    def last_id(self) -> int:
        head = self.head()
        return int(head["last_id"]) if head else 0

    def committed_files(self, kinds: tuple[str, ...] = ("import", "append")) -> set[str]:
        """Source files already applied, failed or not: a restart skips them."""
        return {r["source_file"] for r in self.records() if r["kind"] in kinds and r["source_file"]}

    def runs(self) -> DataFrame:
        """The import run table: one row per applied or failed snapshot file."""
        return self.log().where(F.col("kind").isin("import", "append"))

    # -- data ------------------------------------------------------------
    def paths(self) -> list[str]:
        return [path for r in self._commits() if r["mode"] in (REPLACE, APPEND) for path in r["data_paths"]]

    def read(self) -> DataFrame:
        """The current table: the latest replaced version plus the appends after it."""
        return self._scan().select(*TABLE_COLUMNS)

    def _scan(self) -> DataFrame:
        if not self.exists():
            raise RuntimeError(f"table {self.root} has not been created")
        paths = self.paths()
        # A version without rows has no folder.
        return self.spark.read.schema(TABLE_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], TABLE_SCHEMA)

    def read_after(self, files: Sequence[str]) -> DataFrame:
        """The table as it was after the import of each of ``files``, which the column ``after`` names.

        For tables that imports replace. A file that failed left the table as it was.
        """
        wanted, current, folders = set(files), [], []
        for record in self.records():
            if record["mode"] == REPLACE:
                current = record["data_paths"]
            if record["source_file"] in wanted:
                folders += [(record["source_file"], path) for path in current]
        if not folders:
            return self.spark.createDataFrame([], TABLE_SCHEMA).select(F.lit("").alias("after"), "*")
        stored = self.spark.read.schema(TABLE_SCHEMA).parquet(*sorted({path for _, path in folders}))
        folder = F.regexp_extract("_metadata.file_path", FOLDER_OF_FILE, 1)
        # Several versions may share a folder, such as that of the rows without a serial.
        after = self.spark.createDataFrame(
            [(name, path[len(self.data_dir) + 1:]) for name, path in folders], "after string, _folder string"
        )
        return stored.withColumn("_folder", folder).join(F.broadcast(after), "_folder").select("after", *TABLE_COLUMNS)

    def new_data_path(self, batch_id: int) -> str:
        return f"{self.data_dir}/v{batch_id:06d}-{uuid.uuid4().hex[:12]}"

    def write_data(self, df: DataFrame, batch_id: int) -> str:
        """Write a version's rows to a folder of their own; not yet part of the table."""
        path = self.new_data_path(batch_id)
        df.select(*TABLE_COLUMNS).write.parquet(path)
        return path

    def write_versions(self, df: DataFrame, batch_id: int, rows: int, sort_by: str = "id") -> str:
        """Write the rows of many versions, told apart by ``_r``, in one job; returns the folder above theirs.

        ``rows`` is about how many there are in all. Large versions are spread over several files.
        """
        return self.write_spread(spread_versions(df, rows, "id").sortWithinPartitions("_r", sort_by), batch_id)

    def write_spread(self, df: DataFrame, batch_id: int) -> str:
        """As :meth:`write_versions`, for rows that :func:`spread_versions` has dealt already."""
        path = self.new_data_path(batch_id)
        df.select("_r", *TABLE_COLUMNS).write.option("compression", "zstd").partitionBy("_r").parquet(path)
        return path

    def commit(self, commit: Commit) -> None:
        """Append the commit record: the single step that makes a write visible."""
        self.commit_many([commit])

    def commit_many(self, commits: list[Commit]) -> None:
        """Append several commit records in one write, so they become visible together.

        A catch-up that applies many files in one pass records one run row
        per file this way. The rows of one call are one data file, whatever
        months they cover, and so appear all at once or not at all.
        """
        if not commits:
            return
        rows = self.spark.createDataFrame([c.as_row() for c in commits], LOG_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(self.log_dir)
        self.records().extend(dict(zip(LOG_SCHEMA.names, c.as_row())) for c in commits)

    def quarantined(self) -> DataFrame:
        """Rejected lines of all committed imports, with their reason.

        Only folders that a commit names count, so an attempt that was cut short is never read.
        """
        paths = [r["quarantine_path"] for r in self.log().where("quarantine_path is not null").select("quarantine_path").collect()]
        return self.spark.read.parquet(*paths) if paths else self.spark.createDataFrame([], RAW_SCHEMA).withColumn("reason", F.lit(""))

    def next_batch(self) -> int:
        head = self.head()
        return int(head["batch_id"]) + 1 if head else 0

    # -- creation --------------------------------------------------------
    def create(self, initial: DataFrame | None = None, as_of: dt.datetime | None = None) -> "StoredTable":
        """Create the table from ``initial`` (or empty); does nothing when it exists."""
        if self.exists():
            return self
        df = initial if initial is not None else self.spark.createDataFrame([], TABLE_SCHEMA)
        df = df.select(*TABLE_COLUMNS)
        batch = self.next_batch()
        path = self.write_data(df, batch)
        stored = self.spark.read.parquet(path)
        last = stored.agg(F.max("id")).collect()[0][0] or 0
        run_at = as_of or dt.datetime(1970, 1, 1)
        self.commit(
            Commit(batch, "create", REPLACE, [path], int(last), run_at, message="table created")
        )
        return self

    # -- size ------------------------------------------------------------
    def folder_sizes(self) -> dict[str, int]:
        """Bytes of each data folder, one entry per version or append; files are listed, not read."""
        files = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .load(self.data_dir)
        )
        folder = F.regexp_extract("path", FOLDER_OF_FILE, 1)
        sizes = files.groupBy(folder.alias("folder")).agg(F.sum("length").alias("bytes")).collect()
        return {f"{self.data_dir}/{r['folder']}": r["bytes"] for r in sizes}

    def size(self) -> DataFrame:
        """Rows, bytes of every retained data file, and bytes of the current version's files."""
        sizes = self.folder_sizes()
        used = sum(sizes.get(path, 0) for path in self.paths())
        return self.read().agg(F.count(F.lit(1)).alias("TotalLinhas")).select(
            F.lit(self.name).alias("Tabela"),
            "TotalLinhas",
            to_megabytes(F.lit(sum(sizes.values()))).alias("TamanhoTotalMB"),
            to_megabytes(F.lit(used)).alias("TamanhoUsadoMB"),
        )
