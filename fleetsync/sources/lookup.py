"""A stored copy of a table for lookups by serial, by customer or by days offline.

Rows are laid out in a grid: one side splits serials, one customers, one the
days offline. Each lookup knows its slice of the grid, so Spark leaves the other
folders unread, and inside the slice Parquet skips by the value itself.

Serials and customers compare ignoring case, accents and trailing spaces,
which Parquet can't do. So a small index holds every spelling that occurs; those
that equal the wanted text are looked up there and become a plain filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.functions.text import text_key
from fleetsync.schema import TABLE_COLUMNS, TABLE_SCHEMA
from fleetsync.sources.store import ROWS_PER_FILE

TEXTS = ("serial_number", "entity")
SLICES = "serial_slice int, entity_slice int, offline_slice int"


class LookupTable:
    """Rows below ``root``, appended to by :meth:`append` and searched by :meth:`find`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def create(self, rows: DataFrame, slices: int | None = None) -> LookupTable:
        """Lay out ``rows``; by default with as many slices a side as give files of a good size."""
        slices = slices or max(1, round((rows.count() / ROWS_PER_FILE) ** (1 / 3)))
        shares = [i / slices for i in range(1, slices)]
        bounds = rows.agg(F.percentile_approx("offline", shares or [0.5])).first()[0] if slices > 1 else []
        layout = self.spark.createDataFrame([(slices, sorted(set(bounds or [])))], "slices int, bounds array<int>")
        layout.coalesce(1).write.parquet(f"{self.root}/layout")
        return self.append(rows)

    def _layout(self) -> tuple[int, Sequence[int]]:
        return tuple(self.spark.read.parquet(f"{self.root}/layout").first())

    def append(self, rows: DataFrame) -> LookupTable:
        """Add rows. Spellings are indexed first, so a stop in between leaves no row that can't be found."""
        slices, bounds = self._layout()
        for name in TEXTS:
            spellings = rows.select(name).where(F.col(name).isNotNull()).distinct()
            spellings.write.mode("append").parquet(f"{self.root}/spellings/{name}")
        placed = rows.select(
            *TABLE_COLUMNS,
            _text_slice(F.col("serial_number"), slices).alias("serial_slice"),
            _text_slice(F.col("entity"), slices).alias("entity_slice"),
            F.coalesce(_number_slice(F.col("offline"), bounds), F.lit(-1)).alias("offline_slice"),
        )
        sides = [column.split()[0] for column in SLICES.split(", ")]
        # Dealt by ranges of the order in the files, so that a customer with many rows is shared by several tasks.
        order = [*sides, "serial_number", "id"]
        (
            placed.repartitionByRange(*order)
            .sortWithinPartitions(*order)
            .write.mode("append")
            .partitionBy(*sides)
            .option("maxRecordsPerFile", ROWS_PER_FILE)
            .option("parquet.bloom.filter.enabled#entity", "true")
            .parquet(f"{self.root}/rows")
        )
        return self

    def rows(self) -> DataFrame:
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLE_SCHEMA)
        return self.spark.read.schema(f"{schema}, {SLICES}").parquet(f"{self.root}/rows")

    def find(self, column: str, text: str | None) -> DataFrame:
        """Rows whose ``serial_number`` or ``entity`` equals ``text``, in whatever spelling; NULL equals nothing."""
        index = self.spark.read.schema(f"{column} string").parquet(f"{self.root}/spellings/{column}")
        same = [r[0] for r in index.where(text_key(column) == text_key(F.lit(text))).distinct().collect()]
        slices, _ = self._layout()
        # The slices of these few spellings, worked out here so that the scan gets them as plain numbers.
        found = self.spark.createDataFrame([(s,) for s in same], "s string").select(_text_slice(F.col("s"), slices)).distinct().collect()
        side = "serial_slice" if column == "serial_number" else "entity_slice"
        return self.rows().where(F.col(side).isin([r[0] for r in found]) & F.col(column).isin(same)).select(*TABLE_COLUMNS)

    def offline_above(self, days: int) -> DataFrame:
        """Rows offline strictly longer than ``days``."""
        _, bounds = self._layout()
        least = sum(bound <= days for bound in bounds)
        return self.rows().where((F.col("offline_slice") >= least) & (F.col("offline") > days)).select(*TABLE_COLUMNS)


def _text_slice(text: Column, slices: int) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(slices)).cast("int")


def _number_slice(number: Column, bounds: Sequence[int]) -> Column:
    """How many of the bounds are at or below the number; NULL for NULL."""
    steps = sum((F.when(number >= bound, 1).otherwise(0) for bound in bounds), F.lit(0))
    return F.when(number.isNotNull(), steps)
