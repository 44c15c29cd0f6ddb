"""Lookups in the laid-out history against a full search, and repair of shifted lines.

The printers, customers and lines here are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetsync.functions.text import text_key
from fleetsync.operators.repair import importable, repair_shifted_lines
from fleetsync.operators.staging import keyed_lines
from fleetsync.schema import FILE_FIELDS
from fleetsync.session import new_work_folder
from fleetsync.sources import tables
from fleetsync.sources.lookup import LookupTable
from tests.builders import state, state_row


def test_lookups_equal_a_full_search_and_leave_folders_unread(spark, sf001):
    history = tables.printer_history(spark, sf001)
    table = LookupTable(spark, new_work_folder(spark, "lookup")).create(history, slices=3)
    later = state(spark, [state_row(900001, "ZZ-é9 ", entity="clinica SAO jose"), state_row(900002, None, entity=None, offline=None)])
    everything = history.union(table.append(later).spark.createDataFrame(later.collect(), history.schema))
    ids = lambda rows: sorted(r["id"] for r in rows.select("id").collect())
    a, b = history.orderBy("id").select("serial_number", "entity").limit(40).collect()[::39]
    for column, text in [("serial_number", a[0].lower() + " "), ("serial_number", "zz-E9"), ("serial_number", "none"), ("serial_number", None),
                         ("entity", b[1].upper()), ("entity", "CLÍNICA SÃO JOSÉ"), ("entity", None)]:
        found = table.find(column, text)
        assert ids(found) == ids(everything.where(text_key(column) == text_key(F.lit(text)))), (column, text)
        files = len(found.inputFiles())
        assert files <= len(table.rows().inputFiles())
    assert ids(table.find("serial_number", "zz-E9")) == [900001]
    for days in (-1, 7, 30, 10_000):
        assert ids(table.offline_above(days)) == ids(everything.where(F.col("offline") > days))
    plan = table.find("serial_number", a[0])._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(serial_slice" in plan or "PartitionFilters: [serial_slice" in plan
    assert "PushedFilters" in plan


def test_shifted_lines_are_repaired_where_one_way_fits(spark):
    mac = "aa:bb:cc:00:11:22"
    lines = [
        f"Sol,HP,M404,S1,A1,10.0.0.1,{mac},2025-01-01,2026-01-01,3 days,https://example.invalid/1",
        f"Sol, Filial,HP,M404,S2,A1,10.0.0.1,{mac},,2026-01-01,3 days,",
        f"Sol, Filial, Sul,HP,M404,S3,A1,10.0.0.1,,,2026-01-01,3 days,",
        f"Sol,HP,M404,S4,A1,10.0.0.1,{mac},2025-01-01,2026-01-01,3 days,https://example.invalid/a,b",
        f"Sol,HP,M404,S5,x,A1,10.0.0.1,{mac},,2026-01-01,3 days,l",
        f"Sol, Filial,HP,M405,S6,A1,10.0.0.1,{mac},,2026-01-01,3 days,l",
        "a,b,c",
    ]
    rows = spark.createDataFrame([("a.csv", text) for text in lines + lines[1:2]], "source_file string, line string")
    repairs = repair_shifted_lines(rows)
    found = repairs.collect()
    assert sorted((r["line"], r["repaired"]) for r in found) == sorted(
        [(lines[1], True)] * 2 + [(lines[2], True), (lines[3], True), (lines[4], False), (lines[5], False)]
    )
    for r in found:
        fields = [r[c] for c in FILE_FIELDS]
        assert ",".join(fields) == r["line"] if r["repaired"] else fields == [None] * 11
    assert {r["entity"] for r in found if r["repaired"]} == {"Sol, Filial", "Sol, Filial, Sul", "Sol"}
    assert sorted(r["serial_number"] for r in keyed_lines(importable(repairs)).collect()) == ["S2", "S2", "S3", "S4"]


def test_a_customer_with_most_rows_is_laid_out_by_several_tasks(spark):
    rows = state(spark, [state_row(i, f"SN-{i}") for i in range(400)])
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "4"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        table = LookupTable(spark, new_work_folder(spark, "hot")).create(rows, slices=1)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    per_file = [r["count"] for r in table.rows().groupBy(F.input_file_name()).count().collect()]
    assert sum(per_file) == 400 and max(per_file) <= 200
