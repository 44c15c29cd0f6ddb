"""Keyed sync of the state table with complete snapshots, one file and many."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetsync.operators.staging import keyed_lines
from fleetsync.operators.sync import DELETE, KEEP, UPDATE, plan_sync
from fleetsync.plans import replay
from fleetsync.plans.catchup import catch_up, replay_history
from fleetsync.plans.imports import ImportPolicy, apply_snapshots
from fleetsync.plans.replay import replay_sync
from fleetsync.session import new_work_folder
from fleetsync.sources import store
from fleetsync.sources.store import ROWS_PER_TASK, StoredTable, spread_versions
from tests.builders import line, raw_lines, state, state_row

T1 = dt.datetime(2026, 1, 1, 6, 30)
T2 = dt.datetime(2026, 1, 2, 6, 30)
T3 = dt.datetime(2026, 1, 3, 6, 30)


def actions(plan):
    return {r["id"]: r["action"] for r in plan.stored.collect()}


def test_one_step_labels_each_case(spark):
    t = state(spark, [state_row(1, "SN-1"), state_row(2, "SN-2"), state_row(3, None)])
    raw = raw_lines(spark, [line("a.csv", "  sn-1 "), line("a.csv", "SN-9")])
    plan = plan_sync(t, keyed_lines(raw), T1, "a.csv", snapshot_empty=False)
    assert actions(plan) == {1: UPDATE, 2: DELETE, 3: KEEP}
    inserted = plan.inserts.collect()
    assert [r["serial_number"] for r in inserted] == ["SN-9"]
    updated = plan.stored.where(F.col("id") == 1).collect()[0]
    # The stored spelling of the serial is kept; lineage is restamped.
    assert updated["serial_number"] == "SN-1"
    assert updated["imported_at"] == T1 and updated["source_file"] == "a.csv"


def test_empty_snapshot_removes_every_row(spark):
    t = state(spark, [state_row(1, "SN-1"), state_row(2, None)])
    raw = raw_lines(spark, [line("a.csv", "   ")])
    plan = plan_sync(t, keyed_lines(raw), T1, "a.csv", snapshot_empty=True)
    assert set(actions(plan).values()) == {DELETE}


def test_update_overwrites_with_nulls(spark):
    t = state(spark, [state_row(1, "SN-1")])
    raw = raw_lines(spark, [line("a.csv", "SN-1", check_in="not a date", offline="n/a", entity=None)])
    plan = plan_sync(t, keyed_lines(raw), T1, "a.csv", snapshot_empty=False)
    row = plan.kept().collect()[0]
    assert row["check_in"] is None and row["offline"] is None and row["entity"] is None


def test_serials_match_ignoring_case_accents_and_trailing_spaces(spark):
    t = state(spark, [state_row(1, "ÉQUIPE-1")])
    raw = raw_lines(spark, [line("a.csv", "equipe-1  ")])
    plan = plan_sync(t, keyed_lines(raw), T1, "a.csv", snapshot_empty=False)
    assert actions(plan) == {1: UPDATE}
    assert plan.inserts.count() == 0


def _table(spark, rows, name):
    return StoredTable(spark, new_work_folder(spark, name)).create(state(spark, rows))


def test_repeated_matched_serial_fails_the_file_and_keeps_the_table(spark):
    table = _table(spark, [state_row(1, "SN-1")], "dup")
    raw = raw_lines(spark, [line("a.csv", "SN-1"), line("a.csv", "sn-1")])
    runs = catch_up(table, raw, [("a.csv", T1)])
    assert runs[0]["outcome"] == 3 and runs[0]["level"] == "ERROR"
    assert [tuple(r) for r in table.read().collect()] == [tuple(state_row(1, "SN-1"))]


def test_repeated_new_serial_is_inserted_twice(spark):
    table = _table(spark, [state_row(1, "SN-1")], "dup-new")
    raw = raw_lines(spark, [line("a.csv", "SN-1"), line("a.csv", "SN-5"), line("a.csv", "SN-5")])
    catch_up(table, raw, [("a.csv", T1)])
    ids = sorted(r["id"] for r in table.read().collect())
    assert ids == [1, 2, 3]


def test_keep_latest_resolves_repeats(spark):
    table = _table(spark, [state_row(1, "SN-1")], "latest")
    raw = raw_lines(spark, [
        line("a.csv", "SN-1", check_in="2026-01-01 08:00:00"),
        line("a.csv", "sn-1", check_in="2026-01-02 08:00:00"),
        line("a.csv", "SN-1", check_in=None),
    ])
    catch_up(table, raw, [("a.csv", T1)], ImportPolicy(on_duplicate="latest"))
    row = table.read().collect()[0]
    assert row["id"] == 1 and row["check_in"] == dt.datetime(2026, 1, 2, 8)


def test_no_empty_policy_refuses_a_header_only_file(spark):
    table = _table(spark, [state_row(1, "SN-1")], "no-empty")
    raw = raw_lines(spark, [line("a.csv", "SN-1")])
    runs = catch_up(table, raw, [("a.csv", T1), ("b.csv", T2)], ImportPolicy(allow_empty=False))
    assert [r["outcome"] for r in runs] == [0, 3]
    assert table.read().count() == 1


def test_strict_policy_fails_a_file_with_an_invalid_line(spark):
    table = _table(spark, [state_row(1, "SN-1")], "strict")
    raw = raw_lines(spark, [line("a.csv", "SN-1"), line("a.csv", "SN-2", n_fields=12)])
    runs = catch_up(table, raw, [("a.csv", T1)], ImportPolicy(reject_invalid=True))
    assert runs[0]["outcome"] == 3 and runs[0]["rejected"] == 1
    assert table.read().collect()[0]["imported_at"] == dt.datetime(2025, 12, 31, 6)


def _three_files(spark):
    rows = [state_row(1, "SN-1"), state_row(2, "SN-2"), state_row(3, None, imported_at=T1)]
    raw = raw_lines(spark, [
        line("a.csv", "SN-1"), line("a.csv", "SN-3"), line("a.csv", "SN-3"), line("a.csv", None),
        line("b.csv", "sn-1"), line("b.csv", "SN-4", n_fields=10),
        line("c.csv", "SN-3"), line("c.csv", "SN-1"), line("c.csv", "SN-1 "),
        line("d.csv", "SN-2"),
    ])
    files = [("a.csv", T1), ("b.csv", T2), ("c.csv", T3), ("e.csv", T3 + dt.timedelta(days=1)),
             ("d.csv", T3 + dt.timedelta(days=2))]
    return rows, raw, files


def _without_ids(rows):
    return sorted((tuple(r)[1:] for r in rows), key=str)


def test_one_pass_replay_equals_file_by_file_import(spark):
    rows, raw, files = _three_files(spark)
    one_by_one = _table(spark, rows, "by-file")
    results = apply_snapshots(one_by_one, raw, files)
    replay = replay_sync(state(spark, rows), raw, files, last_id=3)
    assert _without_ids(replay.table.collect()) == _without_ids(one_by_one.read().collect())
    by_file = {r.source_file: r for r in results}
    for run in replay.runs.collect():
        expected = by_file[run["source_file"]]
        assert (run["outcome"], run["deleted"], run["updated"], run["inserted"], run["touched"]) == (
            expected.outcome, expected.deleted, expected.updated, expected.inserted, expected.touched
        )
    assert replay.last_id == one_by_one.last_id()


def test_ids_are_never_reused_after_a_delete(spark):
    rows, raw, files = _three_files(spark)
    table = _table(spark, rows, "ids")
    runs = catch_up(table, raw, files, chunk_files=1)
    final = table.read().collect()
    ids = [r["id"] for r in final]
    assert len(ids) == len(set(ids))
    inserted = sum(r["inserted"] for r in runs)
    assert table.last_id() == 3 + inserted
    # Row counts follow the run log: after = before - deleted + inserted.
    assert len(final) == len(rows) - sum(r["deleted"] for r in runs) + inserted


@pytest.mark.parametrize("stop_after, chunk", [(1, 1), (1, None), (2, 2), (3, None), (4, 3), (5, None)])
def test_resume_after_stop_matches_an_uninterrupted_run(spark, stop_after, chunk):
    rows, raw, files = _three_files(spark)
    whole = _table(spark, rows, "whole")
    catch_up(whole, raw, files)
    stopped = _table(spark, rows, "stopped")
    catch_up(stopped, raw, files, chunk_files=chunk, stop_after=stop_after)
    assert [r["source_file"] for r in stopped.records()[1:]] == [n for n, _ in files[:stop_after]]
    # A version written but never committed is never read.
    stopped.write_data(stopped.read().limit(1), stopped.next_batch())
    resumed = StoredTable(spark, stopped.root)
    catch_up(resumed, raw, files, chunk_files=chunk)
    assert _without_ids(resumed.read().collect()) == _without_ids(whole.read().collect())
    names = [r["source_file"] for r in resumed.runs().collect()]
    assert sorted(names) == sorted(n for n, _ in files)
    assert resumed.last_id() == whole.last_id()
    assert resumed.quarantined().count() == whole.quarantined().count() == 1


@pytest.mark.parametrize("chunk", [1, None])
def test_each_file_leaves_a_version_that_stays_readable(spark, chunk):
    rows, raw, files = _three_files(spark)
    table = _table(spark, rows, "versions")
    catch_up(table, raw, files, chunk_files=chunk)
    after = table.read_after([n for n, _ in files])
    found = {n: sorted((r["serial_number"] or "-") for r in after.where(F.col("after") == n).collect()) for n, _ in files}
    assert found == {"a.csv": ["-", "SN-1", "SN-3", "SN-3"], "b.csv": ["-", "SN-1"], "c.csv": ["-", "SN-1"], "e.csv": [], "d.csv": ["SN-2"]}
    counts = {r["source_file"]: r for r in table.records() if r["source_file"]}
    size = len(rows)
    for n, _ in files:
        size += counts[n]["inserted"] - counts[n]["deleted"]
        assert len(found[n]) == size


def test_replaying_a_file_changes_only_lineage(spark):
    table = _table(spark, [state_row(1, "SN-1")], "replay")
    raw = raw_lines(spark, [line("a.csv", "SN-1"), line("a.csv", "SN-2")])
    catch_up(table, raw, [("a.csv", T1)])
    first = {r["id"]: r for r in table.read().collect()}
    again = raw.withColumn("source_file", F.lit("a2.csv"))
    runs = catch_up(table, again, [("a2.csv", T2)])
    assert (runs[0]["deleted"], runs[0]["inserted"]) == (0, 0)
    second = {r["id"]: r for r in table.read().collect()}
    assert first.keys() == second.keys()
    for k in first:
        assert tuple(first[k])[:12] == tuple(second[k])[:12]
        assert second[k]["imported_at"] == T2


def test_a_stopped_catch_up_writes_only_the_versions_it_commits(spark):
    rows, raw, files = _three_files(spark)
    table = _table(spark, rows, "stopped-early")
    catch_up(table, raw, files, stop_after=2)
    written = {folder for folder in table.folder_sizes() if "/_r=" in folder}
    assert written == {path for record in table.records() for path in record["data_paths"] if "/_r=" in path}


@pytest.mark.parametrize("on_duplicate", ["fail", "latest"])
def test_versions_come_dealt_by_file_so_that_lines_move_once(spark, on_duplicate):
    raw = raw_lines(spark, [line(f"{name}.csv", f"SN-{i}") for name in "abc" for i in range(40)])
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "5"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        files = [("a.csv", T1), ("b.csv", T2), ("c.csv", T3)]
        replay = replay_sync(state(spark, []), raw, files, 0, ImportPolicy(on_duplicate=on_duplicate))
        places = replay.versions.select("_r", F.spark_partition_id().alias("place")).groupBy("_r").agg(F.count_distinct("place").alias("n"), F.count("*").alias("rows"))
        assert {tuple(r) for r in places.collect()} == {(1, 1, 40), (2, 1, 40), (3, 1, 40)}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_repeats_resolved_in_a_backlog_keep_each_serials_latest_line(spark):
    table = _table(spark, [state_row(1, "SN-1")], "latest-backlog")
    raw = raw_lines(spark, [
        line("a.csv", "sn-1", check_in="2026-01-02 08:00:00", entity="B"), line("a.csv", "SN-1", check_in=None, entity="C"),
        line("a.csv", "sn-é", check_in="2026-01-01 08:00:00", entity="D"), line("a.csv", "SN-E", check_in="2026-01-03 08:00:00", entity="E"),
        line("b.csv", "SN-1", entity="F"), line("b.csv", "SN-É ", entity="G"),
    ])
    catch_up(table, raw, [("a.csv", T1), ("b.csv", T2)], ImportPolicy(on_duplicate="latest"))
    after = table.read_after(["a.csv", "b.csv"]).select("after", "serial_number", "entity").collect()
    assert {tuple(r) for r in after} == {("a.csv", "SN-1", "B"), ("a.csv", "SN-E", "E"), ("b.csv", "SN-1", "F"), ("b.csv", "SN-E", "G")}
    assert len(after) == 4


def test_a_task_writes_few_enough_rows_to_sort_them_in_memory(spark):
    rows = 15_000_000
    dealt = spread_versions(spark.range(10).withColumn("_r", F.lit(1)), rows, "id")
    assert rows / dealt.rdd.getNumPartitions() <= ROWS_PER_TASK


def test_rows_of_later_files_are_not_sent_to_every_task(spark):
    raw = raw_lines(spark, [line("a.csv", "SN-1"), line("b.csv", "SN-1")])
    replay = replay_sync(state(spark, [state_row(1, "SN-1")]), raw, [("a.csv", T1), ("b.csv", T2)], 1)
    assert "strategy=merge" in replay.versions._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("replay", [replay_sync, replay_history])
def test_lines_are_read_once(spark, replay):
    read = spark.sparkContext.accumulator(0)

    def count(text):
        read.add(1)
        return text

    raw = raw_lines(spark, [line("a.csv", "SN-1"), line("a.csv", "SN-2", n_fields=10), line("b.csv", "SN-1")])
    raw = raw.withColumn("serial_number", F.udf(count).asNondeterministic()("serial_number"))
    runs = replay(state(spark, [state_row(1, "SN-1")]), raw, [("a.csv", T1), ("b.csv", T2)], 1).runs.collect()
    assert [(r["staged"], r["rejected"]) for r in runs] == [(2, 1), (1, 0)]
    assert read.value == 3


def test_serials_of_a_backlog_are_sorted_in_enough_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "new_work_folder", lambda _, name: f"{tmp_path}/{name}")
    monkeypatch.setattr(store, "ROWS_PER_TASK", 4)
    raw = raw_lines(spark, [line(name, f"SN-{i}") for name in ("a.csv", "b.csv") for i in range(200)])
    replay.replay_sync(state(spark, []), raw, [("a.csv", T1), ("b.csv", T2)], 0)
    for sorted_rows in ("groups", "islands"):
        assert len(spark.read.parquet(f"{tmp_path}/replay/{sorted_rows}").inputFiles()) > 50
