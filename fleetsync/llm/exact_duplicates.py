"""Exact duplicates by distributed radix partitioning from the first byte on.

Documents are split into groups by their next bytes, again and again. A
document leaves as soon as its group has no other member, or as soon as its
text has ended, when all left in its group are equal to it. Equality is seen
on the texts themselves; no digest decides it. The number of bytes per round
grows, so even very long texts take few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.llm.words import SPACES
from fleetsync.session import new_work_folder
from fleetsync.sources.tables import read_table

# Bytes compared in the first round, and how much more in each later one.
FIRST_BYTES, GROWTH = 32, 8

RESULT = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of equal documents: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal if they are the same once every run of white space is one
    space; NULL is empty. The row with the smallest id stays. Every row gives a
    row. Whole rows that repeat, id included, all count in ``group_size`` and are
    marked alike. A row without an id stays only if all its equals lack one too.
    """
    spark = docs.sparkSession
    work = new_work_folder(spark, "exact-duplicates")
    text = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), SPACES, " ").cast("binary")
    left = docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"), text.alias("rest"), F.lit(0).cast("long").alias("part"))
    left = left.withColumn("text_sha256", F.sha2("rest", 256))
    size, found, step = FIRST_BYTES, [], 0
    while True:
        split = left.select("doc_id", "row", "part", "text_sha256", F.substring("rest", 1, size).alias("digit"),
                            F.expr(f"substring(rest, {size + 1})").alias("rest"))
        # A group is named by its smallest row number, as ids may be missing or repeat.
        groups = split.groupBy("part", "digit").agg(F.min("row").alias("name"), F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        joined = split.join(groups, ["part", "digit"])
        done = (F.col("group_size") == 1) | (F.octet_length("digit") < size)
        after = joined.select("doc_id", "row", F.col("name").alias("part"), "keep_id", "group_size", "text_sha256", done.alias("done"),
                              F.when(~done, F.col("rest")).alias("rest"))
        after.write.partitionBy("done").parquet(f"{work}/{step}")
        after = spark.read.schema(after.schema).parquet(f"{work}/{step}")
        found.append(after.where("done"))
        left = after.where("not done").select("doc_id", "row", "rest", "part", "text_sha256")
        if left.isEmpty():
            break
        size, step = size * GROWTH, step + 1
    rows = found[0]
    for more in found[1:]:
        rows = rows.union(more)
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return rows.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among the folder's ``documents``."""
    return exact_duplicates(read_table(spark, folder, "documents"))
