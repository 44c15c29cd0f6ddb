"""Commits, quarantine, change log and inbox age, and the reports on outages.

The printers, customers and serials here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetsync.functions.parse import parse_days, parse_timestamp
from fleetsync.operators import maintenance, outages, snapshots
from fleetsync.operators.reports import find_duplicates
from fleetsync.operators.staging import keyed_lines
from fleetsync.plans.catchup import catch_up
from fleetsync.plans.replay import replay_sync
from fleetsync.session import new_work_folder
from fleetsync.sources.csv import write_csv
from fleetsync.sources.store import StoredTable
from fleetsync.streaming.inbox import import_stream
from tests.builders import line, raw_lines, state, state_row

DAYS = [("a.csv", dt.datetime(2026, 1, 30)), ("b.csv", dt.datetime(2026, 1, 31)), ("c.csv", dt.datetime(2026, 2, 1))]


@pytest.fixture
def three_files(spark):
    """The middle file fails: it repeats a stored serial. The last one drops S1 and brings S3."""
    return raw_lines(spark, [
        line("a.csv", "S1"), line("a.csv", "S2"), line("a.csv", "S9", n_fields=10),
        line("b.csv", "S1"), line("b.csv", "S1"), line("c.csv", "S2"), line("c.csv", "S3"),
    ])


def test_change_log_names_files_after_a_failed_one(spark, three_files):
    replay = replay_sync(state(spark, [state_row(1, "S0")]), three_files, DAYS, last_id=1)
    changes = sorted((r["source_file"], r["action"], r["serial_number"]) for r in replay.changes.collect())
    assert changes == [("a.csv", "delete", "S0"), ("a.csv", "insert", "S1"), ("a.csv", "insert", "S2"), ("c.csv", "delete", "S1"), ("c.csv", "insert", "S3")]
    runs = {r["source_file"]: (r["deleted"], r["inserted"]) for r in replay.runs.collect()}
    assert runs == {"a.csv": (1, 2), "b.csv": (0, 0), "c.csv": (1, 1)}


def test_a_commit_over_two_months_is_one_file(spark, three_files, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table")).create(state(spark, [state_row(1, "S0")]))
    before = set(os.listdir(table.log_dir))
    catch_up(table, three_files, DAYS)
    assert len([f for f in set(os.listdir(table.log_dir)) - before if f.endswith(".parquet")]) == 1
    assert {r["month"] for r in table.runs().collect()} == {"2026-01", "2026-02"}


def test_only_committed_rejects_are_read(spark, three_files, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table")).create(state(spark, [state_row(1, "S0")]))
    assert table.quarantined().isEmpty()
    # An attempt that stopped before its commit leaves a folder behind.
    three_files.withColumn("reason", F.lit("left over")).write.parquet(f"{table.root}/quarantine/batch-1-stopped")
    catch_up(table, three_files, DAYS, chunk_files=1)
    assert [(r["source_file"], r["serial_number"]) for r in table.quarantined().collect()] == [("a.csv", "S9")]


def test_inbox_takes_files_older_than_the_newest(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "table")).create(state(spark, []))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    row = "{0},HP,M404,{1},A,ip,mac,2025-01-01,2026-01-01,3 days,link\n"
    for name, serial, day in (("new.csv", "S1", 40), ("old.csv", "S2", 10)):
        (inbox / name).write_text("h\n" + row.format("Site", serial))
        stamp = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc).timestamp() + day * 86400
        os.utime(inbox / name, (stamp, stamp))
        import_stream(table, str(inbox), str(tmp_path / "checkpoint")).awaitTermination(120)
    assert {r["source_file"] for r in StoredTable(spark, table.root).runs().collect()} == {"new.csv", "old.csv"}


def test_line_breaks_at_the_end_are_not_numbers_or_dates(spark):
    rows = spark.createDataFrame([("3\n", "2026-01-05\n"), ("3\r", "2026-01-05\r"), ("3 days\n", "2026-01-05 10:00\n")], "d string, t string")
    assert {tuple(r) for r in rows.select(parse_days("d"), parse_timestamp("t")).collect()} == {(None, None)}


def test_csv_export_keeps_edge_white_space(spark, tmp_path):
    write_csv(spark.createDataFrame([("\ta ", "")], "x string, y string").coalesce(1), str(tmp_path / "out"))
    text = "".join(p.read_text() for p in (tmp_path / "out").glob("part-*"))
    assert text == 'x,y\n\ta ,""\n'


def test_history_keeps_the_first_of_repeated_pairs(spark, tmp_path):
    day = lambda n: dt.datetime(2026, 1, n)
    rows = [state_row(1, "Só1", imported_at=day(2)), state_row(2, "so1 ", imported_at=day(1)), state_row(3, "so1", imported_at=day(1)),
            state_row(4, "so1", check_in=None), state_row(5, None, check_in=None), state_row(6, None, check_in=None)]
    table = StoredTable(spark, str(tmp_path / "table")).create(state(spark, rows))
    assert maintenance.deduplicate(table, str(tmp_path / "repeats")) == 3
    assert sorted(r["id"] for r in table.read().collect()) == [2, 4, 5]
    assert find_duplicates(table.read()).isEmpty()
    assert sorted(r["id"] for r in spark.read.parquet(str(tmp_path / "repeats")).collect()) == [1, 3, 6]


def test_outage_lengths_and_recurrent_failures(spark):
    raw = raw_lines(spark, [
        line("a.csv", "S1", "Sítio", "2026-01-01 08:00:00"), line("c.csv", "s1", "SITIO", "2026-01-01 08:00:00.5"),
        line("b.csv", "S2", "Sitio", "2026-01-02"), line("c.csv", "S2", None, "2026-01-02"), line("c.csv", "S1", "Sitio", "2026-01-30"),
        line("a.csv", "S3", None, "2026-01-03"), line("a.csv", "S4", "Sitio", "n/a"),
    ])
    files = spark.createDataFrame([(n, t) for n, t in DAYS], "source_file string, exported_at timestamp_ntz")
    found = {tuple(r) for r in outages.outage_durations(keyed_lines(raw), files).collect()}
    assert found == {("SITIO", 0, 1, 1 / 3), ("SITIO", 1, 1, 2 / 3), ("SITIO", 2, 1, 1.0), (None, 0, 1, 1.0)}
    history = state(spark, [state_row(1, "S3", check_in=dt.datetime(2026, 1, 3)), state_row(2, "s3", check_in=dt.datetime(2025, 1, 3)), state_row(3, " ")])
    worst = [tuple(r) for r in outages.recurrent_failures(history, keyed_lines(raw)).collect()]
    assert sorted(worst) == [("S1", 2, dt.datetime(2026, 1, 1, 8), dt.datetime(2026, 1, 30)), ("S3", 2, dt.datetime(2025, 1, 3), dt.datetime(2026, 1, 3))]


def test_unparsed_values_count_lines_and_files(spark):
    raw = raw_lines(spark, [line("a.csv", "S1", check_in="N/D"), line("a.csv", "S2", check_in="N/D"), line("b.csv", "S1", check_in="N/D", offline=" 7 dias"),
                            line("b.csv", " ", check_in="N/D"), line("b.csv", "S3", check_in="  "), line("b.csv", "S4", check_in="bad", n_fields=10)])
    assert {tuple(r) for r in snapshots.unparsed_values(raw).collect()} == {("check_in", "N/D", 3, 2), ("offline", " 7 dias", 1, 1)}
