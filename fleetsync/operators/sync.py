"""Keyed sync of the state table with one complete snapshot, and history appends.

A snapshot lists every printer that is offline, so one import makes the
state table match it: stored printers missing from the snapshot are deleted
(back online), matched ones take the line's values, and new serials are
inserted. Serials match ignoring case, accents and trailing spaces.

The whole import is one left join of the stored rows to the snapshot's
serials (pre-aggregated, so each stored row meets at most one group) plus
one anti join for the new lines; each row is then labelled ``delete``,
``update``, ``keep`` or ``insert``. Both joins shuffle on the serial key
only; repeated serials in a snapshot are counted map-side before the
shuffle, so a hot key cannot blow up a task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsync.functions.text import text_key
from fleetsync.functions.time import time_cutoff, ts_literal
from fleetsync.schema import FILE_FIELDS, TABLE_COLUMNS

DELETE = "delete"
UPDATE = "update"
KEEP = "keep"
INSERT = "insert"

# File fields an update overwrites; the stored serial spelling is kept.
UPDATED_FIELDS = [c for c in FILE_FIELDS if c != "serial_number"]


def keep_latest(keyed: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One line per serial (per ``by`` group): the greatest check-in wins, NULL counting lowest.

    ``max`` over a struct led by (check-in present, check-in) picks the
    winner and carries the rest of that same line; it aggregates partially
    on each partition before the shuffle.
    """
    line = F.struct(
        F.col("check_in").isNotNull().alias("_has"),
        F.col("check_in").alias("_ci"),
        *[F.col(c) for c in keyed.columns],
    )
    best = keyed.groupBy(*by, text_key("serial_number").alias("_key")).agg(F.max(line).alias("_line"))
    return best.select(*[F.col("_line")[c].alias(c) for c in keyed.columns])


@dataclass
class SyncPlan:
    """The labelled rows of one import, before anything is written.

    ``stored`` holds every stored row with its action and new values,
    ``inserts`` the new lines without ids yet. ``lines`` is the keyed
    snapshot the plan was built from.
    """

    stored: DataFrame
    inserts: DataFrame
    lines: DataFrame
    as_of: dt.datetime
    source_file: str

    def stats(self) -> DataFrame:
        """One row of counts per action and the most lines any stored row matched."""
        cutoff = ts_literal(time_cutoff(self.as_of, minutes=1))
        stored = self.stored.groupBy("action").agg(
            F.count(F.lit(1)).alias("rows"),
            F.max("_matches").alias("max_matches"),
            F.count_if(F.col("imported_at") >= cutoff).alias("recent"),
        )
        inserted = self.inserts.agg(
            F.lit(INSERT).alias("action"),
            F.count(F.lit(1)).alias("rows"),
            F.lit(None).cast("long").alias("max_matches"),
            F.count(F.lit(1)).alias("recent"),
        )
        return stored.unionByName(inserted)

    def kept(self) -> DataFrame:
        """Stored rows that stay in the table, with their new values."""
        return self.stored.where(F.col("action") != DELETE).select(*TABLE_COLUMNS)

    def removed(self) -> DataFrame:
        return self.stored.where(F.col("action") == DELETE).select(*TABLE_COLUMNS)


def plan_sync(
    state: DataFrame,
    keyed: DataFrame,
    as_of: dt.datetime,
    source_file: str,
    snapshot_empty: bool,
) -> SyncPlan:
    """Label every stored row and find the lines to insert.

    ``keyed`` are the snapshot's valid, cleaned lines with a serial.
    ``snapshot_empty`` says whether it has none, in which case every stored
    row is deleted, NULL serials included; otherwise a NULL-serial row is
    kept untouched. A stored row's ``_matches`` is how many lines share its
    serial: more than one makes the import fail.
    """
    stamp = ts_literal(as_of)
    line = F.struct(*[F.col(c) for c in UPDATED_FIELDS])
    groups = keyed.groupBy(text_key("serial_number").alias("_key")).agg(
        F.count(F.lit(1)).alias("_matches"), F.max(line).alias("_line")
    )
    joined = state.join(groups, text_key(state["serial_number"]) == groups["_key"], "left")
    if snapshot_empty:
        action: Column = F.lit(DELETE)
    else:
        action = (
            F.when(F.col("serial_number").isNull(), F.lit(KEEP))
            .when(F.col("_matches").isNull(), F.lit(DELETE))
            .otherwise(F.lit(UPDATE))
        )
    matched = F.col("action") == UPDATE
    stored = joined.withColumn("action", action).select(
        "action",
        "_matches",
        "id",
        *[
            F.when(matched, F.col("_line")[c]).otherwise(F.col(c)).alias(c)
            if c in UPDATED_FIELDS
            else F.col(c)
            for c in FILE_FIELDS
        ],
        F.when(matched, stamp).otherwise(F.col("imported_at")).alias("imported_at"),
        F.when(matched, F.lit(source_file)).otherwise(F.col("source_file")).alias("source_file"),
    )
    stored_keys = state.select(F.col("serial_number").alias("_stored")).where(
        F.col("_stored").isNotNull()
    )
    inserts = keyed.join(
        stored_keys, text_key(keyed["serial_number"]) == text_key(stored_keys["_stored"]), "left_anti"
    ).select(
        *FILE_FIELDS,
        stamp.alias("imported_at"),
        F.lit(source_file).alias("source_file"),
    )
    return SyncPlan(stored, inserts, keyed, as_of, source_file)


def no_change(state: DataFrame) -> SyncPlan:
    """The plan of a run that finds no file: every stored row stays as it is."""
    stored = state.select(F.lit(KEEP).alias("action"), F.lit(None).cast("long").alias("_matches"), *TABLE_COLUMNS)
    none = state.limit(0)
    inserts = none.select(*FILE_FIELDS, "imported_at", "source_file")
    return SyncPlan(stored, inserts, none.select(*FILE_FIELDS), dt.datetime(1970, 1, 1), "")


def new_history_pairs(history: DataFrame, keyed: DataFrame, as_of: dt.datetime, source_file: str) -> DataFrame:
    """Lines whose (serial, check-in) pair the history lacks, one line per new pair.

    Serials compare ignoring case, accents and trailing spaces, and a NULL
    check-in equals a NULL check-in. When several lines share a new pair,
    all fields of the kept row come from one of them.
    """
    line = F.struct(*[F.col(c) for c in FILE_FIELDS])
    one_per_pair = keyed.groupBy(text_key("serial_number").alias("_key"), F.col("check_in").alias("_ci")).agg(
        F.max(line).alias("_line")
    )
    seen = history.select(F.col("serial_number").alias("_hs"), F.col("check_in").alias("_hc")).where(
        F.col("_hs").isNotNull()
    )
    fresh = one_per_pair.join(
        seen,
        (one_per_pair["_key"] == text_key(seen["_hs"])) & one_per_pair["_ci"].eqNullSafe(seen["_hc"]),
        "left_anti",
    )
    return fresh.select(
        *[F.col("_line")[c].alias(c) for c in FILE_FIELDS],
        ts_literal(as_of).alias("imported_at"),
        F.lit(source_file).alias("source_file"),
    )
