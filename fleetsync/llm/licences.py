"""Licence texts and notices in documents, found by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, who holds the
copyright and a few spellings. Once those are normalised, equal texts have equal
digests, and a hash join with the digests of known texts finds them. Both a
whole document and each of its lines count as a text, so that a notice at the
end of a page is found as well as a licence file.

Everything is built from column expressions, so it runs inside Spark's JVM.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.llm.known_licences import known_texts
from fleetsync.sources.tables import read_table

# Spellings that mean the same in a licence; applied in this order to lower-case words without punctuation.
SPELLINGS = [
    (r"\blicence", "license"),
    (r"\b(?:this (?:work|file|software|text|document|page|program) is |all content is )?(?:released|licensed|distributed|available|published)(?: under)(?: the)?(?: terms of)?(?: the)? ", "licensed under "),
    (r"\bversion (?=\d)|\bv(?=\d)", ""),
    (r"\b(\d+) 0\b", "$1"),
    (r"\bhttps\b", "http"),
    (r"\b(?:sub license)", "sublicense"),
    (r"\bnon (?=infringement|commercial)", "non"),
    (r"\ball rights reserved ?", ""),
]

# Every known text has one of these, in any spelling. Other texts cannot equal one and need no digest.
MARKS = ["licen", "under", "redistribution", "permission"]

# The most known texts that are sent to every task.
MOST_KNOWN = 10_000


def canonical(text: Column) -> Column:
    """A text without copyright lines and punctuation, in lower case, with single spaces and one spelling."""
    form = F.lower(text)
    form = F.regexp_replace(form, r"(?m)^[^\p{L}\n]*(?:copyright|©|\(c\))[^\n]*(?:\d{4}|©|\(c\)|<year>)[^\n]*$", " ")
    form = F.trim(F.regexp_replace(form, r"[^\p{L}\p{N}]+", " "))
    for spelling, same in SPELLINGS:
        form = F.regexp_replace(form, spelling, same)
    return form


def marked(text: Column) -> Column:
    """Whether a text has one of the ``MARKS``."""
    form = F.lower(text)
    return reduce(or_, (F.contains(form, F.lit(mark)) for mark in MARKS))


def known_digests(spark: SparkSession, texts: list[tuple[str, str]]) -> DataFrame:
    """Digest and identifier of known licence texts, for joining; at most ``MOST_KNOWN`` of them."""
    if len(texts) > MOST_KNOWN:
        raise ValueError(f"more than {MOST_KNOWN} known texts")
    if not all(any(mark in text.lower() for mark in MARKS) for _, text in texts):
        raise ValueError(f"every known text must have one of {MARKS}")
    rows = F.explode(F.array(*(F.struct(F.lit(key).alias("licence"), F.lit(text).alias("text")) for key, text in texts)))
    known = spark.range(1).select(rows.alias("known")).select("known.*")
    return known.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "licence").groupBy("digest").agg(F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """Known licence texts in documents: doc_id, line, licence and digest.

    ``docs`` has ``doc_id`` and ``text``. ``line`` is 0 if the whole document is
    the licence, or else the number of the line that is one. Documents without a known text, such
    as empty and NULL ones, give no row; repeated rows give theirs each.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("string")
    lines = F.split(text, "\n")
    whole = F.array(text)
    # A text of one line is looked up once, as a whole.
    pieces = F.when(F.size(lines) > 1, F.concat(whole, lines)).otherwise(whole)
    rows = docs.where(marked(text)).select("doc_id", F.posexplode(pieces).alias("line", "piece")).where(marked(F.col("piece")))
    form = canonical(F.col("piece"))
    found = rows.select("doc_id", "line", F.sha2(form, 256).alias("digest"))
    return found.join(F.broadcast(known_digests(spark, texts or known_texts())), "digest").select("doc_id", "line", "licence", "digest")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence texts and notices in the folder's ``documents``."""
    return find_licences(read_table(spark, folder, "documents"))
