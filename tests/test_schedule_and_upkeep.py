"""Scheduled imports, the weekly trend and regular maintenance against step-by-step runs.

The printers and customers here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetsync.operators import maintenance
from fleetsync.operators.reports import find_duplicates
from fleetsync.operators.snapshots import entity_trend
from fleetsync.plans import jobs
from fleetsync.plans.catchup import catch_up
from fleetsync.plans.imports import HISTORY, ImportPolicy
from fleetsync.plans.schedule import daily_runs, run_imports, run_log
from fleetsync.plans.upkeep import import_with_upkeep, month_starts
from fleetsync.session import new_work_folder
from fleetsync.sources.store import StoredTable
from tests.builders import line, raw_lines, state, state_row

AT = dt.time(8, 30)


def day(number, hour=7):
    return dt.datetime(2026, 1, 1, hour) + dt.timedelta(days=number - 1)


def stored(spark, rows, name, kind="printer_state"):
    return StoredTable(spark, new_work_folder(spark, name), kind).create(state(spark, rows))


def test_a_run_a_day_until_the_last_file_is_taken():
    assert daily_runs([], AT) == []
    assert daily_runs([day(1, 9)], AT) == [dt.datetime(2026, 1, 1, 8, 30), dt.datetime(2026, 1, 2, 8, 30)]
    assert daily_runs([day(3), day(1)], AT) == [dt.datetime(2026, 1, d, 8, 30) for d in (1, 2, 3)]


def test_every_file_and_every_run_has_a_row(spark):
    raw = raw_lines(spark, [line("a.csv", "S1"), line("b.csv", "S1"), line("b.csv", "S2", n_fields=12), line("c.csv", "S3")])
    files = [("a.csv", day(1)), ("b.csv", day(1, 9)), ("c.csv", day(2)), ("d.csv", day(5))]
    table = stored(spark, [state_row(1, "S0")], "schedule")
    run_imports(table, raw, files, daily_runs([t for _, t in files], AT))
    rows = {(r["run_at"].day, r["source_file"]): r for r in run_log(table).collect()}
    assert set(rows) == {(1, "a.csv"), (2, "b.csv"), (2, "c.csv"), (3, None), (4, None), (5, "d.csv")}
    assert tuple(rows[2, "b.csv"])[2:4] == ("INFO", 0) and tuple(rows[2, "b.csv"])[5:] == (2, 1, 0, 1, 0)
    assert tuple(rows[3, None])[2:4] == ("WARN", 1) and tuple(rows[3, None])[5:] == (0,) * 5
    # The next day's run finds nothing, and one after a new file landed takes that alone.
    run_imports(table, raw, files, [dt.datetime(2026, 1, 6, 8, 30)])
    run_imports(table, raw, files + [("e.csv", day(7))], [dt.datetime(2026, 1, 7, 8, 30)])
    late = {(r["run_at"].day, r["source_file"], r["outcome"]) for r in run_log(table).where("run_at > '2026-01-06'").collect()}
    assert late == {(6, None, 1), (7, "e.csv", 0)}


def test_an_import_that_breaks_leaves_a_row_and_is_taken_up_again(spark):
    raw = raw_lines(spark, [line("a.csv", "S1"), line("b.csv", "S2")])
    broken = raw.withColumn("entity", F.when(F.col("source_file") == "b.csv", F.raise_error(F.lit("disk gone"))).otherwise(F.col("entity")))
    files = [("a.csv", day(1)), ("b.csv", day(2))]
    table = stored(spark, [state_row(1, "S0")], "broken")
    run_imports(table, broken, files[:1], [dt.datetime(2026, 1, 1, 8, 30)])
    run_imports(table, broken, files, [dt.datetime(2026, 1, 2, 8, 30)])
    run_imports(table, raw, files, [dt.datetime(2026, 1, 3, 8, 30)])
    rows = sorted((r["run_at"].day, r["source_file"] or "", r["outcome"], r["level"]) for r in run_log(table).collect())
    assert rows == [(1, "a.csv", 0, "INFO"), (2, "", 99, "ERROR"), (3, "b.csv", 0, "INFO")]
    assert "disk gone" in run_log(table).where("outcome = 99").first()["message"]


def test_trend_counts_each_closing_table(spark):
    closing = [("a", "Rede Azul"), ("a", "REDE AZUL "), ("a", None), ("b", "rede azul"), ("b", ""), ("c", None)]
    weeks = spark.createDataFrame([("a", dt.date(2026, 1, 5), 0), ("b", dt.date(2026, 1, 12), 1), ("c", dt.date(2026, 2, 2), 2)], "after string, week date, number int")
    found = entity_trend(spark.createDataFrame(closing, "after string, entity string"), weeks).collect()
    assert {(r["week"].isoformat()[5:], r["Cliente"]): (r["printers"], r["change"]) for r in found} == {
        ("01-05", "REDE AZUL "): (2, None), ("01-05", None): (1, None),
        ("01-12", "REDE AZUL "): (1, -1), ("01-12", None): (0, -1), ("01-12", ""): (1, 1),
        ("02-02", "REDE AZUL "): (0, -1), ("02-02", ""): (0, -1), ("02-02", None): (1, 1),
    }


def test_trend_adds_up_to_the_table_after_each_weeks_last_file(spark, sf001):
    runs = jobs.import_run_log(spark, sf001).orderBy("run_at", "source_file").collect()
    size, expected = spark.read.parquet(f"{sf001}/printer_state.parquet").count(), {}
    for r in runs:
        size += r["inserted"] - r["deleted"]
        expected[r["run_at"].date() - dt.timedelta(days=r["run_at"].weekday())] = size
    trend = jobs.entity_trend(spark, sf001)
    assert {r[0]: r[1] for r in trend.groupBy("week").agg(F.sum("printers")).collect()} == expected
    changes = {r[0]: r[1] for r in trend.groupBy("week").agg(F.sum("change")).collect()}
    weeks = sorted(expected)
    assert changes == {weeks[0]: None, **{b: expected[b] - expected[a] for a, b in zip(weeks, weeks[1:])}}


def test_maintenance_in_one_pass_equals_a_month_by_month_run(spark, days=20):
    old = dt.datetime(2025, 12, 1)
    rows = [
        state_row(1, "S1", imported_at=old, check_in=day(1)), state_row(2, "s1", imported_at=day(20), check_in=day(1)),
        state_row(3, None, imported_at=old), state_row(4, "S4", imported_at=old, check_in=None), state_row(5, "S4 ", imported_at=old, check_in=None),
        state_row(6, "S6", imported_at=dt.datetime(2026, 1, 12), check_in=day(3)),
    ]
    said = {"S1": "2026-01-01 07:00:00", "S4": "never", "s6": "2026-01-03 07:00:00", "S7": "2026-01-09"}
    landed = [("a.csv", day(2)), ("b.csv", dt.datetime(2026, 2, 1)), ("c.csv", day(40)), ("d.csv", day(70)), ("e.csv", day(140)), ("f.csv", day(141))]
    lines = [line(name, serial, check_in=check) for name, _ in landed[:-1] for serial, check in said.items() if (name, serial) != ("a.csv", "S4")]
    raw = raw_lines(spark, lines + [line("c.csv", "S9", n_fields=12), line("c.csv", "s7", check_in="2026-01-09")])
    runs = month_starts([t for _, t in landed])
    assert (runs[0], runs[-1]) == (dt.datetime(2026, 1, 1), dt.datetime(2026, 6, 1))

    table = stored(spark, rows, "folded", "printer_history")
    report = import_with_upkeep(table, raw, landed, runs, days).orderBy("as_of").collect()

    stepwise = stored(spark, rows, "stepwise", "printer_history")
    for found, run in zip(report, runs, strict=True):
        due = [(name, t) for name, t in landed if t < run]
        if due:
            catch_up(stepwise, raw, due, ImportPolicy(mode=HISTORY))
        removed = maintenance.purge_expired(stepwise, run, days)
        assert tuple(found)[:4] == (run, removed, stepwise.read().count(), find_duplicates(stepwise.read()).count())
    facts = lambda t: sorted(((r["serial_number"] or "-").lower().strip(), str(r["check_in"]), r["imported_at"]) for r in t.read().collect())
    assert facts(table) == facts(stepwise)
    assert table.last_id() == stepwise.last_id()
    assert table.committed_files() == {name for name, _ in landed}
    assert table.quarantined().count() == 1
