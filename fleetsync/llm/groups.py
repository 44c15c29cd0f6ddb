"""Connected groups of linked ids, in a few rounds of joins, and choosing documents by their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsync.session import broadcast_if_small

# Most ids that are sent to every task, some 30 MB; beyond them documents are shuffled to their ids.
IDS_SENT = 1_000_000


def connect(links: DataFrame, folder: str) -> DataFrame:
    """The group of every linked id: doc_id and component_id, the smallest id reachable.

    ``links`` has the columns ``a`` and ``b``. Each round points every id and
    its neighbours at the smallest id among them, first for its larger
    neighbours and then for its smaller ones, until all ids of a group point at
    one. The rounds grow with the logarithm of a group's size, and no round
    has more links than the last, whatever the shape. Each is stored in
    ``folder``, so a lost executor repeats one round at most.
    """
    spark = links.sparkSession
    links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct().write.parquet(f"{folder}/0")
    links = spark.read.parquet(f"{folder}/0")
    step = 0
    while True:
        # Larger neighbours, then smaller ones; in both, all meet at the smallest id around.
        both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
        step += 1
        small.where("u > v").distinct().write.parquet(f"{folder}/{step}")
        after = spark.read.parquet(f"{folder}/{step}")
        # Finished when every id points at one smaller id, and that one at none.
        pointing = after.groupBy("u").agg(F.count("*").alias("n"))
        loose = pointing.where("n > 1").select("u").union(after.select("v").distinct().join(pointing.select(F.col("u").alias("v")), "v"))
        links = after
        if loose.isEmpty():
            break
    roots = links.select(F.col("v").alias("doc_id"), F.col("v").alias("component_id")).distinct()
    return links.select(F.col("u").alias("doc_id"), F.col("v").alias("component_id")).union(roots)


def stored_ids(ids: DataFrame, folder: str) -> DataFrame:
    """The distinct ``doc_id`` of ``ids``, stored in ``folder``, to choose documents by in a join.

    They are counted first. Up to ``IDS_SENT`` go to every task, so that whole texts need not be shuffled.
    """
    ids.select("doc_id").distinct().write.parquet(folder)
    return broadcast_if_small(ids.sparkSession.read.parquet(folder), IDS_SENT)
