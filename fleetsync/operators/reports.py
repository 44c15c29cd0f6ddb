"""Reports over the state and history tables.

Each report is one filter, optional aggregate, sort and projection under the
Portuguese column names the dashboards already use. Sorts are global
(range-partitioned), aggregates partial-then-final, and filters on plain
columns reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsync.functions.text import text_key
from fleetsync.functions.time import time_cutoff, ts_literal
from fleetsync.operators.grouping import group_text, offline_stats


def csv_mirror(t: DataFrame) -> DataFrame:
    """The eleven file columns under their CSV headers, newest import first, then by id."""
    return t.orderBy(F.desc("imported_at"), F.asc("id")).select(
        F.col("entity").alias("Entity"),
        F.col("make").alias("Make"),
        F.col("model").alias("Model"),
        F.col("serial_number").alias("Serial Number"),
        F.col("asset_id").alias("Asset ID"),
        F.col("ip_address").alias("IP Address"),
        F.col("mac_address").alias("Mac Address"),
        F.col("created").alias("Created"),
        F.col("check_in").alias("Check-in"),
        F.col("offline").alias("Offline"),
        F.col("link").alias("Link"),
    )


def criticality_board(t: DataFrame) -> DataFrame:
    """Every printer, longest offline first (NULL last), then by customer name."""
    return t.orderBy(
        F.col("offline").desc_nulls_last(), text_key("entity").asc_nulls_first()
    ).select(
        F.col("entity").alias("Cliente"),
        F.col("make").alias("Marca"),
        F.col("model").alias("Modelo"),
        F.col("serial_number").alias("Serial"),
        F.col("ip_address").alias("IP"),
        F.col("check_in").alias("UltimoContato"),
        F.col("offline").alias("DiasOffline"),
    )


def entity_summary(t: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per customer: printers, and min, max and mean days offline, worst maximum first."""
    partial, final = offline_stats("offline")
    out = group_text(t, "entity", "Cliente", partial, final, by=by)
    return out.select(
        *by, "Cliente", "TotalImpressoras", "MinimoOffline", "MaximoOffline", "MediaOffline"
    ).orderBy(F.col("MaximoOffline").desc_nulls_last())


def offline_alert(t: DataFrame, days: int = 7) -> DataFrame:
    """Printers offline strictly longer than ``days``, worst first; NULL is left out."""
    return (
        t.where(F.col("offline") > F.lit(days))
        .orderBy(F.desc("offline"))
        .select(alert_columns())
    )


def alert_columns() -> list:
    return [
        F.col("entity").alias("Cliente"),
        F.col("make").alias("Marca"),
        F.col("model").alias("Modelo"),
        F.col("serial_number").alias("Serial"),
        F.col("ip_address").alias("IP"),
        F.col("offline").alias("DiasOffline"),
        F.col("link").alias("LinkMonitor"),
    ]


def serial_history(t: DataFrame, serial: str) -> DataFrame:
    """All rows of one serial, newest import first, matching case- and accent-blind."""
    return (
        t.where(text_key("serial_number") == text_key(F.lit(serial)))
        .orderBy(F.desc("imported_at"))
        .select(
            F.col("entity").alias("Entity"),
            F.col("make").alias("Make"),
            F.col("model").alias("Model"),
            F.col("serial_number").alias("SerialNumber"),
            F.col("ip_address").alias("IPAddress"),
            F.col("check_in").alias("UltimoContato"),
            F.col("offline").alias("DiasOffline"),
            F.col("link").alias("Link"),
            F.col("imported_at").alias("ImportadoEm"),
            F.col("source_file").alias("ArquivoOrigem"),
        )
    )


def import_audit(t: DataFrame) -> DataFrame:
    """Per source file and import date: rows, first and last import stamp."""
    dated = t.withColumn("DataImportacao", F.to_date("imported_at"))
    out = group_text(
        dated,
        "source_file",
        "Arquivo",
        partial=[
            F.count(F.lit(1)).alias("_rows"),
            F.min("imported_at").alias("_first"),
            F.max("imported_at").alias("_last"),
        ],
        final=[
            F.sum("_rows").alias("TotalRegistros"),
            F.min("_first").alias("PrimeiraInsercao"),
            F.max("_last").alias("UltimaInsercao"),
        ],
        by=("DataImportacao",),
    )
    return out.select(
        "Arquivo", "DataImportacao", "TotalRegistros", "PrimeiraInsercao", "UltimaInsercao"
    ).orderBy(F.desc("DataImportacao"))


def recent_imports(t: DataFrame, as_of: dt.datetime, hours: int = 24) -> DataFrame:
    """Rows stamped at or after ``as_of`` minus ``hours``, newest first; no upper bound."""
    cutoff = time_cutoff(as_of, hours=hours)
    return (
        t.where(F.col("imported_at") >= ts_literal(cutoff))
        .orderBy(F.desc("imported_at"))
        .select(
            F.col("entity").alias("Entity"),
            F.col("make").alias("Make"),
            F.col("model").alias("Model"),
            F.col("serial_number").alias("SerialNumber"),
            F.col("ip_address").alias("IPAddress"),
            F.col("offline").alias("DiasOffline"),
            F.col("imported_at").alias("ImportadoEm"),
        )
    )


def bi_feed(t: DataFrame) -> DataFrame:
    """The dashboard query: eleven renamed columns, longest offline first (NULL last)."""
    return t.orderBy(F.col("offline").desc_nulls_last()).select(
        F.col("entity").alias("Cliente"),
        F.col("make").alias("Marca"),
        F.col("model").alias("Modelo"),
        F.col("serial_number").alias("Serial"),
        F.col("asset_id").alias("Patrimonio"),
        F.col("ip_address").alias("IP"),
        F.col("mac_address").alias("MAC"),
        F.col("created").alias("Criado"),
        F.col("check_in").alias("UltimoContato"),
        F.col("offline").alias("DiasOffline"),
        F.col("link").alias("LinkMonitor"),
    )


def find_duplicates(t: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Serial and check-in pairs stored more than once, per value of ``by``; NULLs group together."""
    out = group_text(
        t,
        "serial_number",
        "SerialNumber",
        partial=[F.count(F.lit(1)).alias("_rows")],
        final=[F.sum("_rows").alias("Ocorrencias")],
        by=(*by, "check_in"),
    )
    return (
        out.where(F.col("Ocorrencias") > 1)
        .select(*by, "SerialNumber", F.col("check_in").alias("CheckIn"), "Ocorrencias")
        .orderBy(F.desc("Ocorrencias"))
    )
