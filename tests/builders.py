"""Small hand-made snapshot lines and state rows for the tests.

The printers, customers and serials here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from fleetsync.schema import FILE_FIELDS, RAW_SCHEMA, TABLE_SCHEMA


def line(source_file: str, serial, entity="Clínica São José", check_in="2026-01-01 08:00:00",
         offline="3 days", n_fields=11, **extra):
    values = {
        "entity": entity, "make": "HP", "model": "M404", "serial_number": serial, "asset_id": "A1",
        "ip_address": "10.0.0.1", "mac_address": "aa:bb", "created": "2025-01-01",
        "check_in": check_in, "offline": offline, "link": "https://example.invalid/d",
    }
    values.update(extra)
    return (source_file, *[values[c] for c in FILE_FIELDS], n_fields)


def raw_lines(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def state_row(id_, serial, entity="Clínica São José", offline=5, imported_at=dt.datetime(2025, 12, 31, 6),
              check_in=dt.datetime(2025, 12, 20, 8)):
    return (id_, entity, "HP", "M404", serial, "A1", "10.0.0.1", "aa:bb", dt.datetime(2025, 1, 1),
            check_in, offline, "https://example.invalid/d", imported_at, "001.csv")


def state(spark, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMA)
