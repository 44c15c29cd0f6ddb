"""Dense row ids that continue a stored last id, computed without a single-task window.

Rows are sorted within their partitions by the group that must number
first (for example the file's landing rank) and stored as Parquet below the
shared checkpoint folder together with their partition and position, which
stay the same however the files are read later or work is retried. Each (group,
partition) slice is a contiguous run of positions. Counting the
slices gives a small table (groups x partitions) whose running totals are
the offsets; joining them back numbers every row as
``start + offset + position in slice``. The result is dense, unique, ordered
by group, and its id set does not depend on how the data is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsync.session import broadcast_if_small, new_work_folder


def assign_ids(
    df: DataFrame,
    last_id: int,
    id_col: str = "id",
    group_col: str | None = None,
) -> DataFrame:
    """Number ``df``'s rows ``last_id + 1`` to ``last_id + n``.

    With ``group_col``, every row of a smaller group value gets a smaller id
    than every row of a larger one. ``id_col`` is placed first.
    """
    spark, path = df.sparkSession, new_work_folder(df.sparkSession, "ids")
    placed = df.drop(id_col).withColumn("_grp", F.col(group_col) if group_col else F.lit(0))
    if group_col:
        placed = placed.sortWithinPartitions("_grp")
    placed = placed.withColumns({"_pid": F.spark_partition_id(), "_mono": F.monotonically_increasing_id()})
    placed.write.option("compression", "zstd").parquet(path)
    tagged = spark.read.schema(placed.schema).parquet(path)
    slices = tagged.groupBy("_grp", "_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")
    )
    # Running totals over the groups (one row per file), then over the partitions of each group.
    before = Window.orderBy("_grp").rowsBetween(Window.unboundedPreceding, -1)
    groups = slices.groupBy("_grp").agg(F.sum("_n").alias("_all"))
    groups = groups.select("_grp", F.coalesce(F.sum("_all").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_grp").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.join(groups, "_grp").select(
        "_grp",
        "_pid",
        "_first",
        (F.col("_start") + F.coalesce(F.sum("_n").over(inside), F.lit(0))).alias("_offset"),
    )
    numbered = tagged.join(broadcast_if_small(offsets), ["_grp", "_pid"])
    new_id = F.lit(last_id) + F.col("_offset") + (F.col("_mono") - F.col("_first")) + F.lit(1)
    cols = [c for c in df.columns if c != id_col]
    return numbered.select(new_id.cast("long").alias(id_col), *cols)
