"""History mode, snapshot reports, CSV reading and upkeep on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fleetsync.operators import maintenance, reports, snapshots
from fleetsync.operators.ids import assign_ids
from fleetsync.operators.snapshots import serial_spellings
from fleetsync.plans import jobs
from fleetsync.plans.catchup import replay_history
from fleetsync.session import new_work_folder
from fleetsync.sources.csv import read_snapshot
from fleetsync.sources.store import StoredTable
from tests.builders import line, raw_lines, state, state_row

T1 = dt.datetime(2026, 1, 1, 6, 30)
T2 = dt.datetime(2026, 1, 2, 6, 30)


def test_history_appends_each_new_pair_once(spark):
    hist = state(spark, [state_row(1, "SN-1", check_in=dt.datetime(2026, 1, 1, 8))])
    raw = raw_lines(spark, [
        line("a.csv", "sn-1", check_in="2026-01-01 08:00:00"),
        line("a.csv", "SN-2", check_in=None), line("a.csv", "SN-2", check_in=None),
        line("b.csv", "SN-2", check_in=None), line("b.csv", "SN-3"),
    ])
    result = replay_history(hist, raw, [("a.csv", T1), ("b.csv", T2)], last_id=1)
    rows = result.appended.collect()
    got = sorted((r["serial_number"], r["source_file"], r["imported_at"], r["id"]) for r in rows)
    assert got == [("SN-2", "a.csv", T1, 2), ("SN-3", "b.csv", T2, 3)]
    runs = {r["source_file"]: r["inserted"] for r in result.runs.collect()}
    assert runs == {"a.csv": 1, "b.csv": 1}
    again = replay_history(hist.unionByName(result.appended.drop("_r")), raw, [("a.csv", T1)], last_id=3)
    assert again.appended.count() == 0


def test_assign_ids_are_dense_ordered_and_split_independent(spark):
    df = spark.range(0, 500).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    for parts in (1, 7):
        out = assign_ids(df.repartition(parts).withColumn("id", F.lit(0).cast("long")), 10, group_col="g")
        rows = out.collect()
        ids = sorted(r["id"] for r in rows)
        assert ids == list(range(11, 511))
        top = {g: max(r["id"] for r in rows if r["g"] == g) for g in range(3)}
        low = {g: min(r["id"] for r in rows if r["g"] == g) for g in range(3)}
        assert top[0] < low[1] and top[1] < low[2]


def test_entity_summary_rounds_half_away_from_zero(spark):
    t = state(spark, [state_row(1, "A", "Rede X", 1), state_row(2, "B", "REDE X ", 2),
                      state_row(3, "C", None, None), state_row(4, "D", "", 4), state_row(5, "E", "rede x", 2)])
    rows = {r["Cliente"]: r for r in reports.entity_summary(t).collect()}
    assert rows["REDE X "]["TotalImpressoras"] == 3
    assert str(rows["REDE X "]["MediaOffline"]) == "1.7"
    assert rows[None]["MinimoOffline"] is None and rows[None]["TotalImpressoras"] == 1
    assert rows[""]["MaximoOffline"] == 4


def test_criticality_board_order(spark):
    t = state(spark, [state_row(1, "A", "b", 3), state_row(2, "B", "Á", 3), state_row(3, "C", None, 3),
                      state_row(4, "D", "z", None), state_row(5, "E", "c", 9)])
    got = [r["Serial"] for r in reports.criticality_board(t).collect()]
    assert got == ["E", "C", "B", "A", "D"]


def test_offline_alert_is_strict(spark):
    t = state(spark, [state_row(1, "A", offline=7), state_row(2, "B", offline=8), state_row(3, "C", offline=None)])
    assert [r["Serial"] for r in reports.offline_alert(t, 7).collect()] == ["B"]


def test_late_files(spark):
    files = spark.createDataFrame(
        [("a", dt.datetime(2026, 1, 1, 6), dt.datetime(2026, 1, 3, 7)),
         ("b", dt.datetime(2026, 1, 2, 6), dt.datetime(2026, 1, 2, 7)),
         ("c", dt.datetime(2026, 1, 3, 6), dt.datetime(2026, 1, 3, 6, 30))],
        "source_file string, exported_at timestamp_ntz, landed_at timestamp_ntz",
    )
    got = {r["source_file"]: r["overtaken_by"] for r in snapshots.late_files(files).collect()}
    assert got == {"a": 2}


def test_read_snapshot_binds_by_position(spark, tmp_path):
    header = "﻿Entity,Make,Model,Serial Number,Asset ID,IP Address,Mac Address,Created,Check-in,Offline,Link"
    body = [
        '"Rede, Sul",HP,M1, sn-1 ,A,1.1.1.1,aa,2026-01-01,2026-01-02,3 days,http://x.invalid',
        'Rede,HP,M1,SN-2,A,1.1.1.1,aa,2026-01-01,2026-01-02,3 days',
        'Rede,"say ""hi""",M1,SN-3,,1.1.1.1,aa,2026-01-01,2026-01-02,3 days,l,extra',
    ]
    for name, sep in (("offline_20260101.csv", "\n"), ("offline_20260102.csv", "\r\n")):
        (tmp_path / name).write_bytes((sep.join([header] + body) + sep).encode("utf-8"))
    (tmp_path / "offline_20260103.csv").write_bytes((header + "\n").encode("utf-8"))
    df = read_snapshot(spark, str(tmp_path))
    rows = sorted(df.collect(), key=lambda r: (r["source_file"], r["serial_number"] or ""))
    assert len(rows) == 6
    a = [r for r in rows if r["source_file"] == "offline_20260101.csv"]
    b = [r for r in rows if r["source_file"] == "offline_20260102.csv"]
    assert [tuple(r)[1:] for r in a] == [tuple(r)[1:] for r in b]
    first = [r for r in a if r["entity"] == "Rede, Sul"][0]
    assert first["serial_number"] == " sn-1 " and first["link"] == "http://x.invalid" and not first["malformed"]
    flags = {r["serial_number"]: r["malformed"] for r in a}
    assert flags["SN-2"] and flags["SN-3"]
    third = [r for r in a if r["serial_number"] == "SN-3"][0]
    assert third["make"] == 'say "hi"' and third["asset_id"] is None


def test_purge_and_compaction_keep_rows_and_switch_versions(spark):
    rows = [state_row(i, f"SN-{i % 7}", imported_at=dt.datetime(2025, 9, 1) + dt.timedelta(days=i)) for i in range(1, 80)]
    table = StoredTable(spark, new_work_folder(spark, "upkeep")).create(state(spark, rows))
    before = sorted(tuple(r) for r in table.read().collect())
    maintenance.compact(table, "serial_number")
    assert sorted(tuple(r) for r in table.read().collect()) == before
    removed = maintenance.purge_expired(table, dt.datetime(2026, 1, 1), 90)
    cutoff = dt.datetime(2025, 10, 3)
    assert removed == sum(1 for r in before if r[12] < cutoff)
    assert all(r["imported_at"] >= cutoff for r in table.read().collect())
    assert maintenance.purge_expired(table, dt.datetime(2026, 1, 1), 90) == 0
    size = table.size().collect()[0]
    # A table this small rounds to 0.00 MB; the current version never exceeds what is retained.
    assert size["TamanhoUsadoMB"] <= size["TamanhoTotalMB"]
    assert size["TotalLinhas"] == len(before) - removed


def test_upkeep_counts_what_it_removes(spark):
    old, new = dt.datetime(2025, 9, 1), dt.datetime(2025, 10, 3)
    rows = [state_row(1, "SN-2", imported_at=old), state_row(2, None, imported_at=new), state_row(3, "SN-1", imported_at=new)]
    for given, removed in ((rows, 1), (rows[:1], 1), (rows[1:], 0), ([], 0)):
        table = StoredTable(spark, new_work_folder(spark, "counted")).create(state(spark, given))
        report = maintenance.monthly_upkeep(table, dt.datetime(2026, 1, 1), 90)
        assert (report.removed, table.read().count()) == (removed, len(given) - removed)
        table = StoredTable(spark, new_work_folder(spark, "counted")).create(state(spark, given))
        assert maintenance.purge_expired(table, dt.datetime(2026, 1, 1), 90) == removed
        assert table.head()["deleted"] == removed


def test_jobs_without_a_delivered_file(spark, sf001):
    folder = new_work_folder(spark, "no-files")
    for name in ("snapshot_files", "snapshot_rows", "printer_state", "printer_history"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet")
        (table.limit(0) if name.startswith("snapshot") else table).write.parquet(f"{folder}/{name}.parquet")
    size = spark.read.parquet(f"{folder}/printer_state.parquet").count()
    for job in (jobs.delete_absent, jobs.update_matched, jobs.insert_unmatched, jobs.append_history, jobs.import_quarantine,
                jobs.sync_change_log, jobs.append_snapshots_history, jobs.maintenance_log, jobs.entity_trend):
        assert job(spark, folder).count() == 0, job.__name__
    for job in (jobs.sync_snapshot, jobs.sync_snapshots, jobs.sync_changes):
        assert job(spark, folder).count() == size, job.__name__
    assert tuple(jobs.change_counts(spark, folder).first()) == (0, 0, 0)
    assert jobs.touched_count(spark, folder).first()[0] == 0


def test_change_counts_and_touched_rows_fit_the_run_table(spark, sf001):
    first = jobs.import_run_log(spark, sf001).orderBy("run_at", "source_file").first()
    assert tuple(jobs.change_counts(spark, sf001).first()) == (first["deleted"], first["inserted"], first["updated"])
    assert jobs.touched_count(spark, sf001).first()[0] == first["touched"]


def test_publish_writes_parquet_csv_and_view(spark, tmp_path):
    t = state(spark, [state_row(1, "SN-1", entity='Rede "Sul", Filial'), state_row(2, "SN-2", offline=None)])
    target = new_work_folder(spark, "publish")
    out = maintenance.publish(reports.bi_feed(t), target, "painel_teste")
    assert out.count() == 2
    maintenance.publish(reports.bi_feed(t.limit(1)), target, "painel_teste")
    assert spark.table("painel_teste").count() == 1
    path = target[len("file:"):] if target.startswith("file:") else target
    exports = sorted(os.listdir(path))
    assert len(exports) == 2
    counts = []
    for e in exports:
        parquet_back = spark.read.parquet(f"{path}/{e}/parquet")
        parts = sorted(name for name in os.listdir(f"{path}/{e}/csv") if name.startswith("part-"))
        joined = tmp_path / f"{e}.csv"
        joined.write_bytes(b"".join(open(f"{path}/{e}/csv/{name}", "rb").read() for name in parts))
        assert joined.read_text("utf-8").count(",".join(out.columns)) == 1
        csv_back = spark.read.schema(out.schema).option("header", True).option("escape", '"').csv(str(joined))
        assert sorted(map(tuple, csv_back.collect()), key=str) == sorted(map(tuple, parquet_back.collect()), key=str)
        counts.append(parquet_back.count())
    assert sorted(counts) == [1, 2]


def test_ids_are_numbered_from_rows_stored_in_compressed_files(spark):
    df = spark.range(5000).select(F.lit("the same text in every row").alias("text"), (F.col("id") % 3).alias("g"), F.lit(0).cast("long").alias("id"))
    out = assign_ids(df, 0, group_col="g")
    assert out.inputFiles() and all(name.endswith(".zstd.parquet") for name in out.inputFiles())
    assert out.agg(F.count_distinct("id"), F.max("id")).first()[:] == (5000, 5000)


def test_spellings_of_a_serial_are_compared_once_each(spark):
    rows = [(f"{name}.csv", serial) for name in "abc" for serial in ("SN-1", "SN-2")] + [("c.csv", "sn-1"), ("d.csv", "SN-1 "), ("d.csv", "sn-é"), ("e.csv", "SN-E")]
    found = serial_spellings(spark.createDataFrame(rows, "source_file string, serial_number string"))
    assert {tuple(r) for r in found.collect()} == {("SN-1", 3, 4), ("SN-E", 2, 2)}
    # Only serials with several spellings are grouped with their files.
    assert "UNICODE_CI_AI" not in found._jdf.queryExecution().optimizedPlan().toString()
