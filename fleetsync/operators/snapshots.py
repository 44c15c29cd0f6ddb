"""Reports over the delivered snapshot lines themselves, before any sync.

These answer questions about the feed: how many lines each file staged,
which lines were quarantined and why, how customer names and serials are
spelled, which serials repeat inside one file, what each day's alert report
showed, how long each outage lasted and which files arrived out of order.
Every grouping on a name or serial ignores case, accents and trailing
spaces and runs partial-then-final, so one customer holding a large share of
the lines is combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsync.functions.parse import parse_days, parse_timestamp
from fleetsync.functions.text import is_blank, text_key
from fleetsync.operators.grouping import group_text, offline_stats
from fleetsync.operators.reports import alert_columns
from fleetsync.operators.staging import valid_lines
from fleetsync.session import broadcast_if_small, checkpoint_dir


def staged_count(files: DataFrame, raw: DataFrame) -> DataFrame:
    """Lines loaded per delivered file, every line counted; a header-only file gives 0."""
    counts = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("_n"))
    return (
        files.select("source_file")
        .join(broadcast_if_small(counts), "source_file", "left")
        .select(
            "source_file",
            F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("LinhasCarregadasNaStaging"),
        )
    )


def quarantine_summary(rejected: DataFrame) -> DataFrame:
    """Quarantined lines per file and rejection reason."""
    return rejected.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("lines"))


def distinct_day_counts(raw: DataFrame) -> DataFrame:
    """Each distinct exported day-count text with the integer it parses to."""
    return raw.select("offline").distinct().select("offline", parse_days("offline").alias("days"))


def distinct_date_texts(raw: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Each distinct text found in ``created`` or ``check_in`` with its parsed timestamp."""
    values = raw.select(F.col("created").alias("value")).union(
        raw.select(F.col("check_in").alias("value"))
    )
    return values.distinct().select("value", parse_timestamp("value", formats).alias("parsed"))


def unparsed_values(raw: DataFrame) -> DataFrame:
    """Raw dates and day counts of keyed lines that the import reads as NULL: how many lines and files have each."""
    lines = valid_lines(raw).where(~is_blank("serial_number"))
    parsed = {"created": parse_timestamp("created"), "check_in": parse_timestamp("check_in"), "offline": parse_days("offline")}
    values = F.array(*(F.struct(F.lit(name).alias("field"), F.when(~is_blank(name) & value.isNull(), F.col(name)).alias("value")) for name, value in parsed.items()))
    found = lines.select("source_file", F.explode(values).alias("v")).select("source_file", "v.*").where("value is not null")
    per_file = found.groupBy("field", "value", "source_file").agg(F.count(F.lit(1)).alias("_n"))
    return per_file.groupBy("field", "value").agg(F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("files"))


def entity_spellings(clean: DataFrame) -> DataFrame:
    """One row per customer: its smallest spelling, how many spellings and lines it has."""
    named = clean.where(F.col("entity").isNotNull() & (F.col("entity") != ""))
    return group_text(
        named,
        "entity",
        "Cliente",
        partial=[F.count(F.lit(1)).alias("_lines")],
        final=[F.count(F.lit(1)).alias("spellings"), F.sum("_lines").alias("lines")],
    )


def serial_spellings(keyed: DataFrame) -> DataFrame:
    """Serials seen under two or more spellings, with the number of files they occur in.

    Spellings are compared once each; only lines of serials with several are
    looked at again for their files.
    """
    checkpoint_dir(keyed.sparkSession)
    same = Window.partitionBy(text_key("serial_number"))
    spellings = keyed.select("serial_number").distinct().withColumns(
        {"serial": F.min("serial_number").over(same), "spellings": F.count(F.lit(1)).over(same)}
    )
    several = spellings.where(F.col("spellings") >= 2).checkpoint()
    lines = keyed.select("serial_number", "source_file").join(broadcast_if_small(several), "serial_number")
    per_file = lines.select("serial", "spellings", "source_file").distinct()
    return per_file.groupBy("serial", "spellings").agg(F.count("source_file").alias("files"))


def duplicate_serials(keyed: DataFrame) -> DataFrame:
    """Serials on two or more keyed lines of one file: such a file cannot sync a stored serial."""
    out = group_text(
        keyed,
        "serial_number",
        "serial",
        partial=[F.count(F.lit(1)).alias("_n")],
        final=[F.sum("_n").alias("lines")],
        by=("source_file",),
    )
    return out.where(F.col("lines") >= 2).select("source_file", "serial", "lines")


def daily_entity_summary(keyed: DataFrame) -> DataFrame:
    """The per-customer summary of each file, straight from its keyed lines."""
    partial, final = offline_stats("offline")
    out = group_text(keyed, "entity", "Cliente", partial, final, by=("source_file",))
    return out.select(
        "source_file", "Cliente", "TotalImpressoras", "MinimoOffline", "MaximoOffline", "MediaOffline"
    )


def daily_offline_alerts(keyed: DataFrame, days: int = 7) -> DataFrame:
    """Each file's lines offline strictly longer than ``days``, as that day's alert report."""
    return keyed.where(F.col("offline") > F.lit(days)).select("source_file", *alert_columns())


def outage_spans(keyed: DataFrame, files: DataFrame) -> DataFrame:
    """Per outage (serial and check-in): first and last export reporting it, and its worst day count.

    A re-delivered file shares its export time with the original, so it is
    counted once in ``files``.
    """
    exports = files.select("source_file", "exported_at")
    lines = keyed.join(broadcast_if_small(exports), "source_file")
    first = lines.groupBy("serial_number", "check_in", "exported_at").agg(
        F.max("offline").alias("_max")
    )
    second = first.groupBy(text_key("serial_number").alias("_key"), "check_in", "exported_at").agg(
        F.min("serial_number").alias("_serial"), F.max("_max").alias("_max")
    )
    out = second.groupBy("_key", "check_in").agg(
        F.min("_serial").alias("serial"),
        F.min("exported_at").alias("first_export"),
        F.max("exported_at").alias("last_export"),
        F.count(F.lit(1)).alias("files"),
        F.max("_max").alias("max_offline"),
    )
    return out.select("serial", "check_in", "first_export", "last_export", "files", "max_offline")


def late_files(files: DataFrame) -> DataFrame:
    """Files overtaken by a file exported later that landed earlier.

    A file ``g`` overtakes ``f`` when ``g`` was exported after ``f`` and
    landed before it, so the spans between their two stamps overlap. Each file
    is expanded to the days of its span and joined on the day, so only files
    within a delivery delay of each other are ever paired.
    """
    exported, landed = F.to_date("exported_at"), F.to_date("landed_at")
    days = F.explode(F.sequence(F.least(exported, landed), F.greatest(exported, landed))).alias("_day")
    f = files.select(
        F.col("source_file"),
        F.col("exported_at"),
        F.col("landed_at"),
        days,
    )
    g = files.select(
        F.col("source_file").alias("_g"),
        F.col("exported_at").alias("_g_exported"),
        F.col("landed_at").alias("_g_landed"),
        days,
    )
    pairs = f.join(g, "_day").where(
        (F.col("_g_exported") > F.col("exported_at")) & (F.col("_g_landed") < F.col("landed_at"))
    )
    return pairs.groupBy("source_file", "exported_at", "landed_at").agg(
        F.count_distinct("_g").alias("overtaken_by")
    )


def entity_offline_quantiles(keyed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per customer, approximate median and 90th percentile of days offline.

    ``percentile_approx`` keeps a mergeable sketch per group, so a large
    customer is summarised map-side; with the default accuracy the rank error
    is at most n / 10,000.
    """
    valued = keyed.where(F.col("offline").isNotNull())
    out = valued.groupBy(text_key("entity").alias("_key")).agg(
        F.min("entity").alias("Cliente"),
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("offline", [0.5, 0.9], accuracy).alias("_q"),
    )
    return out.select(
        "Cliente",
        "lines",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
    )


def distinct_serials(keyed: DataFrame) -> DataFrame:
    """Per customer, how many distinct printers were ever reported offline, and in how many lines.

    Counted exactly: lines are first reduced to distinct (customer spelling,
    serial spelling) pairs map-side, then merged under the case- and
    accent-blind keys, so only one row per printer crosses the last shuffle.
    Hash sketches cannot be used here because they hash spellings, not the
    collated keys.
    """
    pairs = keyed.groupBy("entity", "serial_number").agg(F.count(F.lit(1)).alias("_lines"))
    keyed_pairs = pairs.groupBy(
        text_key("entity").alias("_ekey"), text_key("serial_number").alias("_skey")
    ).agg(F.min("entity").alias("_entity"), F.sum("_lines").alias("_lines"))
    out = keyed_pairs.groupBy("_ekey").agg(
        F.min("_entity").alias("Cliente"),
        F.count(F.lit(1)).alias("printers"),
        F.sum("_lines").alias("lines"),
    )
    return out.select("Cliente", "printers", "lines")


def entity_trend(closing: DataFrame, weeks: DataFrame) -> DataFrame:
    """Rows per customer in each week's closing table, and the change from the week before.

    ``closing`` holds the closing tables, each marked ``after`` the file that
    closed its week; ``weeks`` gives that file's ``week`` and the week's
    ``number`` from 0. Each count is entered twice, once for its own week and once
    as what the next week starts from, so no week is joined to another.
    """
    counts = closing.groupBy("after", "entity").agg(F.count(F.lit(1)).alias("n")).join(F.broadcast(weeks), "after")
    same = Window.partitionBy(text_key("entity"))
    names = counts.select("entity").distinct().withColumn("Cliente", F.min("entity").over(same))
    counts = counts.join(names, counts["entity"].eqNullSafe(names["entity"])).select("number", "Cliente", "n")
    entered = counts.withColumn("before", F.lit(0)).unionByName(
        counts.select(F.col("number") + 1, "Cliente", F.lit(0), "n").toDF("number", "Cliente", "n", "before")
    )
    trend = entered.groupBy("number", "Cliente").agg(F.sum("n").alias("printers"), F.sum("before").alias("before"))
    change = F.when(F.col("number") > 0, F.col("printers") - F.col("before"))
    return trend.join(F.broadcast(weeks), "number").select("week", "Cliente", "printers", change.alias("change"))
