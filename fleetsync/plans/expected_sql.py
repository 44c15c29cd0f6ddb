"""Expected-result SQL (DuckDB dialect) stating what several jobs return.

Each statement reads the input tables registered as views under their own
names and computes, in plain SQL, the result of the job of the same name.
The tests run both and compare. Names and serials compare through
``TEXT_KEY``: lower case, accents stripped, trailing spaces removed.
"""

from __future__ import annotations


def text_key(expr: str) -> str:
    """The case-, accent- and trailing-space-blind comparison key in DuckDB."""
    return f"lower(strip_accents(nfc_normalize(rtrim({expr}, ' '))))"


# The staging widths of the eleven fields, in file order.
WIDTH_CHECKS = [
    ("entity", 255), ("make", 100), ("model", 100), ("serial_number", 100), ("asset_id", 100),
    ("ip_address", 50), ("mac_address", 50), ("created", 50), ("check_in", 50), ("offline", 50),
    ("link", 1000),
]

REASON = (
    "CASE WHEN n_fields IS DISTINCT FROM 11 THEN 'field_count' "
    + " ".join(f"WHEN length({c}) > {w} THEN 'too_long:{c}'" for c, w in WIDTH_CHECKS)
    + " END"
)


def parse_days_sql(expr: str) -> str:
    rest = (
        f"trim(regexp_replace(regexp_replace(strip_accents({expr}), 'days', '', 'gi'), 'day', '', 'gi'), ' ')"
    )
    return f"(CASE WHEN regexp_full_match({rest}, '[+-]?[0-9]+') THEN TRY_CAST({rest} AS INTEGER) END)"


_ISO_MONTH = r"([0-9]{4}-[0-9]{2})"
_ISO_FULL = (
    r"([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6})[0-9]*)?)?"
    r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?"
)


def parse_timestamp_sql(expr: str) -> str:
    t = f"trim({expr}, ' ')"
    full = (
        f"regexp_extract({t}, '^{_ISO_FULL}$', 1)"
        f" || CASE WHEN regexp_extract({t}, '^{_ISO_FULL}$', 2) <> '' THEN ' ' || regexp_extract({t}, '^{_ISO_FULL}$', 2)"
        f" || CASE WHEN regexp_extract({t}, '^{_ISO_FULL}$', 3) <> '' THEN ':' || regexp_extract({t}, '^{_ISO_FULL}$', 3) ELSE '' END"
        f" || CASE WHEN regexp_extract({t}, '^{_ISO_FULL}$', 4) <> '' THEN '.' || regexp_extract({t}, '^{_ISO_FULL}$', 4) ELSE '' END"
        f" ELSE '' END"
    )
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_ISO_MONTH}') THEN TRY_CAST({t} || '-01' AS TIMESTAMP)"
        f" WHEN regexp_full_match({t}, '{_ISO_FULL}') THEN TRY_CAST({full} AS TIMESTAMP) END)"
    )


RAW_COLUMNS = (
    "source_file, entity, make, model, serial_number, asset_id, ip_address, mac_address, "
    "created, check_in, offline, link"
)

TEXT = ["entity", "make", "model", "serial_number", "asset_id", "ip_address", "mac_address"]

CLEAN = (
    "SELECT source_file, "
    + ", ".join(f"trim({c}, ' ') AS {c}" for c in TEXT)
    + f", {parse_timestamp_sql('created')} AS created, {parse_timestamp_sql('check_in')} AS check_in, "
    + f"{parse_days_sql('offline')} AS offline, trim(link, ' ') AS link "
    + f"FROM snapshot_rows WHERE ({REASON}) IS NULL"
)

KEYED = f"SELECT * FROM ({CLEAN}) WHERE serial_number IS NOT NULL AND trim(serial_number, ' ') <> ''"


def _entity_summary(source: str, by: str = "") -> str:
    group_by = f"{by}, " if by else ""
    return (
        f"SELECT {group_by}min(entity) AS Cliente, count(*) AS TotalImpressoras, "
        "min(offline) AS MinimoOffline, max(offline) AS MaximoOffline, "
        "CAST(round(avg(offline::DOUBLE)::DECIMAL(38,10), 1) AS DECIMAL(10,1)) AS MediaOffline "
        f"FROM ({source}) GROUP BY {group_by}{text_key('entity')}"
    )


def _duplicates(table: str) -> str:
    return (
        f"SELECT min(serial_number) AS SerialNumber, check_in AS CheckIn, count(*) AS Ocorrencias "
        f"FROM {table} GROUP BY {text_key('serial_number')}, check_in HAVING count(*) > 1 "
        "ORDER BY Ocorrencias DESC"
    )


def _purge(table: str) -> str:
    return f"SELECT * FROM {table} WHERE imported_at >= TIMESTAMP '2025-10-03 00:00:00'"


_ALERT_COLUMNS = (
    "entity AS Cliente, make AS Marca, model AS Modelo, serial_number AS Serial, "
    "ip_address AS IP, offline AS DiasOffline, link AS LinkMonitor"
)

VALIDATE = f"SELECT {RAW_COLUMNS}, n_fields, {REASON} AS reason FROM snapshot_rows WHERE ({REASON}) IS NOT NULL"

# Expected results, one statement per job, named for the job it states.
VALIDATE_SNAPSHOT_SQL = VALIDATE

QUARANTINE_SUMMARY_SQL = f"SELECT source_file, reason, count(*) AS lines FROM ({VALIDATE}) GROUP BY source_file, reason"

STREAM_QUARANTINE_SQL = f"SELECT {RAW_COLUMNS}, reason FROM ({VALIDATE})"

CLEAN_SNAPSHOT_SQL = CLEAN

DROP_BLANK_KEYS_SQL = KEYED

STAGED_COUNT_SQL = (
    "SELECT f.source_file, count(r.source_file) AS LinhasCarregadasNaStaging "
    "FROM snapshot_files f LEFT JOIN snapshot_rows r ON r.source_file = f.source_file "
    "GROUP BY f.source_file"
)

PARSE_DAYS_SQL = f"SELECT offline, {parse_days_sql('offline')} AS days FROM (SELECT DISTINCT offline FROM snapshot_rows)"

PARSE_TIMESTAMP_SQL = (
    f"SELECT value, {parse_timestamp_sql('value')} AS parsed FROM "
    "(SELECT created AS value FROM snapshot_rows UNION SELECT check_in FROM snapshot_rows)"
)

ENTITY_SPELLINGS_SQL = (
    "SELECT min(entity) AS Cliente, count(DISTINCT entity) AS spellings, count(*) AS lines "
    f"FROM ({CLEAN}) WHERE entity IS NOT NULL AND entity <> '' GROUP BY {text_key('entity')}"
)

SERIAL_SPELLINGS_SQL = (
    "SELECT min(serial_number) AS serial, count(DISTINCT serial_number) AS spellings, "
    f"count(DISTINCT source_file) AS files FROM ({KEYED}) GROUP BY {text_key('serial_number')} "
    "HAVING count(DISTINCT serial_number) >= 2"
)

STAMP_LINEAGE_SQL = f"SELECT k.*, f.landed_at AS imported_at FROM ({KEYED}) k JOIN snapshot_files f USING (source_file)"

ENTITY_SUMMARY_SQL = _entity_summary("SELECT * FROM printer_state") + " ORDER BY MaximoOffline DESC NULLS LAST"

DAILY_ENTITY_SUMMARY_SQL = _entity_summary(KEYED, "source_file")

CRITICALITY_BOARD_SQL = (
    "SELECT entity AS Cliente, make AS Marca, model AS Modelo, serial_number AS Serial, "
    "ip_address AS IP, check_in AS UltimoContato, offline AS DiasOffline FROM printer_state "
    f"ORDER BY offline DESC NULLS LAST, {text_key('entity')} ASC NULLS FIRST"
)

OFFLINE_ALERT_SQL = f"SELECT {_ALERT_COLUMNS} FROM printer_state WHERE offline > 7 ORDER BY offline DESC"

DAILY_OFFLINE_ALERTS_SQL = f"SELECT source_file, {_ALERT_COLUMNS} FROM ({KEYED}) WHERE offline > 7"

STREAM_OFFLINE_ALERTS_SQL = f"SELECT source_file, {_ALERT_COLUMNS} FROM ({KEYED}) WHERE offline > 7"

BI_FEED_SQL = (
    "SELECT entity AS Cliente, make AS Marca, model AS Modelo, serial_number AS Serial, "
    "asset_id AS Patrimonio, ip_address AS IP, mac_address AS MAC, created AS Criado, "
    "check_in AS UltimoContato, offline AS DiasOffline, link AS LinkMonitor FROM printer_state "
    "ORDER BY offline DESC NULLS LAST"
)

SERIAL_HISTORY_SQL = (
    "SELECT entity AS Entity, make AS Make, model AS Model, serial_number AS SerialNumber, "
    "ip_address AS IPAddress, check_in AS UltimoContato, offline AS DiasOffline, link AS Link, "
    "imported_at AS ImportadoEm, source_file AS ArquivoOrigem FROM printer_history "
    f"WHERE {text_key('serial_number')} = (SELECT {text_key('serial_number')} FROM printer_history "
    "ORDER BY id LIMIT 1) ORDER BY imported_at DESC"
)

IMPORT_AUDIT_SQL = (
    "SELECT min(source_file) AS Arquivo, CAST(imported_at AS DATE) AS DataImportacao, "
    "count(*) AS TotalRegistros, min(imported_at) AS PrimeiraInsercao, max(imported_at) AS UltimaInsercao "
    f"FROM printer_history GROUP BY {text_key('source_file')}, CAST(imported_at AS DATE) "
    "ORDER BY DataImportacao DESC"
)

RECENT_IMPORTS_SQL = (
    "SELECT entity AS Entity, make AS Make, model AS Model, serial_number AS SerialNumber, "
    "ip_address AS IPAddress, offline AS DiasOffline, imported_at AS ImportadoEm FROM printer_history "
    "WHERE imported_at >= TIMESTAMP '2025-12-30 12:00:00' ORDER BY imported_at DESC"
)

FIND_DUPLICATES_HISTORY_SQL = _duplicates("printer_history")

FIND_DUPLICATES_STATE_SQL = _duplicates("printer_state")

PURGE_EXPIRED_STATE_SQL = _purge("printer_state")

PURGE_EXPIRED_HISTORY_SQL = _purge("printer_history")

MONTHLY_MAINTENANCE_SQL = _purge("printer_history")

COMPACT_STATE_SQL = "SELECT * FROM printer_state"

COMPACT_HISTORY_SQL = "SELECT * FROM printer_history"

SNAPSHOT_DUPLICATE_SERIALS_SQL = (
    f"SELECT source_file, min(serial_number) AS serial, count(*) AS lines FROM ({KEYED}) "
    f"GROUP BY source_file, {text_key('serial_number')} HAVING count(*) >= 2"
)

OUTAGE_SPANS_SQL = (
    "SELECT min(k.serial_number) AS serial, k.check_in, min(f.exported_at) AS first_export, "
    "max(f.exported_at) AS last_export, count(DISTINCT f.exported_at) AS files, "
    f"max(k.offline) AS max_offline FROM ({KEYED}) k JOIN snapshot_files f USING (source_file) "
    f"GROUP BY {text_key('k.serial_number')}, k.check_in"
)

LATE_FILES_SQL = (
    "SELECT f.source_file, f.exported_at, f.landed_at, count(*) AS overtaken_by "
    "FROM snapshot_files f JOIN snapshot_files g ON g.exported_at > f.exported_at "
    "AND g.landed_at < f.landed_at GROUP BY f.source_file, f.exported_at, f.landed_at"
)

STATEMENTS: dict[str, str] = {
    "validate_snapshot": VALIDATE_SNAPSHOT_SQL,
    "quarantine_summary": QUARANTINE_SUMMARY_SQL,
    "stream_quarantine": STREAM_QUARANTINE_SQL,
    "clean_snapshot": CLEAN_SNAPSHOT_SQL,
    "drop_blank_keys": DROP_BLANK_KEYS_SQL,
    "staged_count": STAGED_COUNT_SQL,
    "parse_days": PARSE_DAYS_SQL,
    "parse_timestamp": PARSE_TIMESTAMP_SQL,
    "entity_spellings": ENTITY_SPELLINGS_SQL,
    "serial_spellings": SERIAL_SPELLINGS_SQL,
    "stamp_lineage": STAMP_LINEAGE_SQL,
    "entity_summary": ENTITY_SUMMARY_SQL,
    "daily_entity_summary": DAILY_ENTITY_SUMMARY_SQL,
    "criticality_board": CRITICALITY_BOARD_SQL,
    "offline_alert": OFFLINE_ALERT_SQL,
    "daily_offline_alerts": DAILY_OFFLINE_ALERTS_SQL,
    "stream_offline_alerts": STREAM_OFFLINE_ALERTS_SQL,
    "bi_feed": BI_FEED_SQL,
    "serial_history": SERIAL_HISTORY_SQL,
    "import_audit": IMPORT_AUDIT_SQL,
    "recent_imports": RECENT_IMPORTS_SQL,
    "find_duplicates_history": FIND_DUPLICATES_HISTORY_SQL,
    "find_duplicates_state": FIND_DUPLICATES_STATE_SQL,
    "purge_expired_state": PURGE_EXPIRED_STATE_SQL,
    "purge_expired_history": PURGE_EXPIRED_HISTORY_SQL,
    "monthly_maintenance": MONTHLY_MAINTENANCE_SQL,
    "compact_state": COMPACT_STATE_SQL,
    "compact_history": COMPACT_HISTORY_SQL,
    "snapshot_duplicate_serials": SNAPSHOT_DUPLICATE_SERIALS_SQL,
    "outage_spans": OUTAGE_SPANS_SQL,
    "late_files": LATE_FILES_SQL,
}


def expected_sql() -> dict[str, str]:
    """Every expected-result statement, keyed by the job it states."""
    return dict(STATEMENTS)
