"""Outages over time: how long they last, and which printers keep failing.

An outage is one serial and one last contact. The same contact is exported with
and without fractions of a second, so contacts compare in whole seconds.
Rows are first reduced per plain spelling, which Spark combines before the
shuffle, and then merged under the key that ignores case and accents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsync.functions.text import is_blank, text_key
from fleetsync.session import broadcast_if_small


def whole_second(column: str) -> Column:
    """A zone-less timestamp cut to its second."""
    return F.left(F.col(column).cast("string"), F.lit(19)).cast("timestamp_ntz")


def outage_durations(keyed: DataFrame, files: DataFrame) -> DataFrame:
    """Per customer and length in days: its outages, and the share that lasted at most so long.

    The customer is the one on the outage's latest report that names one.
    """
    exports = files.select("source_file", "exported_at")
    lines = keyed.where(F.col("check_in").isNotNull()).join(broadcast_if_small(exports), "source_file")
    spelled = lines.groupBy("serial_number", whole_second("check_in").alias("contact"), "entity").agg(
        F.min("exported_at").alias("first"), F.max("exported_at").alias("last")
    )
    named = F.when(F.col("entity") != "", F.struct((-F.unix_micros(F.col("last").cast("timestamp"))).alias("age"), F.col("entity")))
    outages = spelled.groupBy(text_key("serial_number").alias("_serial"), "contact").agg(
        F.datediff(F.max("last"), F.min("first")).alias("days"), F.min(named)["entity"].alias("entity")
    )
    counts = outages.groupBy("entity", "days").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.groupBy(text_key("entity").alias("_entity"), "days").agg(F.sum("n").alias("outages"))
    names = lines.groupBy("entity").agg(F.lit(1)).groupBy(text_key("entity").alias("_name")).agg(F.min("entity").alias("Cliente"))
    customer = Window.partitionBy("_entity")
    share = F.sum("outages").over(customer.orderBy("days")) / F.sum("outages").over(customer)
    rows = counts.withColumn("share_up_to", share)
    return rows.join(names, F.col("_entity") == F.col("_name"), "left").select("Cliente", "days", "outages", "share_up_to")


def recurrent_failures(history: DataFrame, keyed: DataFrame) -> DataFrame:
    """Printers with two or more outages over the history and all snapshot lines, most outages first."""
    rows = history.select("serial_number", "check_in").union(keyed.select("serial_number", "check_in"))
    rows = rows.where(F.col("check_in").isNotNull() & ~is_blank("serial_number"))
    spelled = rows.select("serial_number", whole_second("check_in").alias("contact")).distinct()
    outages = spelled.groupBy(text_key("serial_number").alias("_serial"), "contact").agg(F.min("serial_number").alias("serial"))
    printers = outages.groupBy("_serial").agg(
        F.min("serial").alias("serial"), F.count(F.lit(1)).alias("outages"),
        F.min("contact").alias("first_check_in"), F.max("contact").alias("last_check_in"),
    )
    return printers.where("outages > 1").drop("_serial").orderBy(F.desc("outages"))
