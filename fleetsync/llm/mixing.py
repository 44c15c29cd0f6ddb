"""Mixing sources to target weights under a token budget.

Sources form a tree, for instance domain, language, source. The budget runs
down it: at each branch it is shared by weight, and a child that cannot use its
share leaves the rest to its siblings. Only what all siblings together cannot
use reaches the branches of an ancestor. Each leaf then reads its documents in
seeded random order, once per epoch, until its budget is spent.

Everything is built from column expressions, so it runs inside Spark's JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetsync.session import new_work_folder
from fleetsync.sources.tables import read_table

# Documents of a leaf whose running sum is taken together; a leaf has as many buckets as it needs.
BUCKET_DOCS = 4096

# The branch of languages that the mix does not list, and of texts without one.
OTHER = "other"

# Relative shares of text forms and languages in the training mix; sources of one branch weigh the same.
MIX = {
    "form": {"note": 0.2, "article": 0.5, "long read": 0.3},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15, OTHER: 0.05},
}


def word_count(text: str = "text") -> Column:
    """Words of a text, as a measure of its tokens that needs no tokenizer; a NULL text has none."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_form(words: Column) -> Column:
    """The kind of text by its length in words: a note, an article or a long read."""
    return F.when(words < 100, "note").when(words < 1000, "article").otherwise("long read")


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    known = weights.get(level)
    if not known:
        return F.lit(1.0)
    pairs = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    return F.coalesce(F.try_element_at(pairs, F.col(level)), F.lit(0.0)).cast("double")


def _share(nodes: DataFrame, parents: list[str], level: str) -> DataFrame:
    """Shares the ``budget`` of each parent among its children by weight, none getting more than its ``room``.

    With the children in order of room per weight, those before a point are full and the rest share by weight.
    """
    siblings = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(0))
    order = siblings.orderBy(F.col("room") / F.col("weight"), level)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    nodes = nodes.withColumns({
        "full_before": F.coalesce(F.sum("room").over(before), F.lit(0.0)),
        "weight_from": F.sum("weight").over(after),
    })
    full = F.col("full_before") + F.col("room") / F.col("weight") * F.col("weight_from") <= F.col("budget")
    nodes = nodes.withColumn("full", full)
    rest = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(siblings), F.lit(0.0))
    shared = F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings)
    given = F.when(F.col("full"), F.col("room")).otherwise(F.col("weight") * rest / shared)
    return nodes.withColumn("budget", given).drop("full_before", "weight_from", "full")


def budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: Column, epochs: int) -> DataFrame:
    """Token budget of every leaf, from rows of the levels and ``tokens``; adds ``budget``.

    A value that ``weights`` does not list for its level gets nothing; a level it does not
    name weighs all values alike. If the tree has too few tokens for ``total``, each leaf gets all it can use.
    """
    weighted = F.lit(1.0)
    for level in levels:
        weighted = weighted * F.signum(_weight(level, weights))
    leaves = leaves.withColumn("room", F.col("tokens") * F.lit(float(epochs))).where((weighted > 0) & (F.col("room") > 0))
    nodes = None
    for depth, level in enumerate(levels, 1):
        here = leaves.groupBy(*levels[:depth]).agg(F.sum("room").alias("room"), F.sum("tokens").alias("tokens"))
        here = here.withColumn("weight", _weight(level, weights))
        if nodes is None:
            here = here.withColumn("budget", total.cast("double"))
        else:
            here = here.join(nodes.select(*levels[:depth - 1], "budget"), levels[:depth - 1])
        nodes = _share(here, levels[:depth - 1], level)
    return nodes.select(*levels, "tokens", "budget")


def mix_sources(docs: DataFrame, levels: dict[str, Column], tokens: Column, weights: dict[str, dict[str, float]],
                share: float = 1.0, epochs: int = 1, seed: int = 7) -> DataFrame:
    """Selects documents so that the sources meet their target weights.

    ``levels`` gives the tree's branches from the top, ``tokens`` the size of a
    document, and ``share`` the budget as a part of all tokens. Documents that
    are read more than once return once per ``epoch`` (from 0). Returns the
    columns of ``docs`` with ``epoch`` and ``n_tokens``, which replace columns of these names.

    A leaf's last epoch ends where its budget does; the document there counts if
    at least half of it fits, so leaves meet their budgets on average. NULL and empty branch names are one branch. Documents without
    tokens use no budget and come along with the epochs they fall into. Rows
    that repeat an id count each; those without one have a place of their own.
    """
    spark = docs.sparkSession
    names = list(levels)
    row = F.struct(*(docs[c] for c in docs.columns if c not in ("epoch", "n_tokens")))
    number = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), number), 1)
    rows = docs.select(row.alias("row"), tokens.alias("n_tokens"), place.alias("place"), F.col("doc_id").alias("key"),
                       *(F.coalesce(column.cast("string"), F.lit("")).alias(name) for name, column in levels.items()))
    work = new_work_folder(spark, "mixing")
    rows.select(*names, "n_tokens", "place", "key").write.parquet(f"{work}/sizes")
    sizes = spark.read.parquet(f"{work}/sizes")

    leaves = sizes.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("n_docs"))
    leaves.write.parquet(f"{work}/leaves")
    leaves = spark.read.parquet(f"{work}/leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = budgets(leaves, names, weights, F.lit(total * share), epochs).join(leaves.select(*names, "n_docs"), names)
    plan = plan.withColumn("whole", F.floor(F.col("budget") / F.col("tokens") + 1e-9))
    plan = plan.withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("whole") * F.col("tokens")))
    plan.write.parquet(f"{work}/plan")
    plan = spark.read.parquet(f"{work}/plan")

    # Running sums in two steps: over the buckets of a leaf, then inside the one where its budget ends.
    bucket = F.floor(F.col("place") / F.lit(2.0 ** 63) * F.ceil(F.col("n_docs") / BUCKET_DOCS))
    placed = sizes.join(plan, names).withColumn("bucket", bucket)
    sums = placed.groupBy(*names, "bucket").agg(F.sum("n_tokens").alias("size"), F.first("rest").alias("rest"))
    running = Window.partitionBy(*names).orderBy("bucket")
    sums = sums.withColumn("before", F.sum("size").over(running) - F.col("size"))
    ends = sums.where((F.col("rest") > 0) & (F.col("before") <= F.col("rest")) & (F.col("before") + F.col("size") > F.col("rest"))).select(*names, "bucket", "before")
    inside = Window.partitionBy(*names, "bucket").orderBy("place", "key")
    last = placed.join(ends, [*names, "bucket"])
    middle = F.col("before") + F.sum("n_tokens").over(inside) - F.col("n_tokens") / 2
    last = last.withColumn("over", middle > F.col("rest"))
    stop = last.groupBy(*names).agg(F.coalesce(F.min(F.when(F.col("over"), F.col("place"))), F.max("place") + 1).alias("stop"))

    chosen = rows.join(plan.join(stop, names, "left").select(*names, "whole", "stop"), names)
    times = F.col("whole") + F.when(F.col("place") < F.col("stop"), 1).otherwise(0)
    chosen = chosen.withColumn("times", times.cast("int")).where("times > 0")
    return chosen.select("row.*", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch"), "n_tokens")


def mix_documents(docs: DataFrame, share: float, epochs: int) -> DataFrame:
    """Mixes documents by form, language and source to the weights of ``MIX``.

    Languages it does not list share the weight of ``OTHER``, however many they are.
    """
    words = word_count()
    lang = F.when(F.col("lang").isin(*MIX["lang"]), F.col("lang")).otherwise(OTHER)
    levels = {"form": text_form(words), "lang": lang, "source": F.col("source")}
    return mix_sources(docs, levels, words, MIX, share, epochs)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's ``documents`` mixed to ``MIX``, as many tokens as they have, in at most three epochs."""
    docs = read_table(spark, folder, "documents")
    return mix_documents(docs, share=1.0, epochs=3).select("doc_id", "lang", "source", "epoch", "n_tokens")
