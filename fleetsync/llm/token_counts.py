"""Token counts with a cache: each distinct text is encoded once per tokenizer, ever.

The cache is a Parquet table of (text_digest, tokenizer_digest, n_tokens).
Texts are looked up by the SHA-256 digest of their normalised content, only
distinct texts that the cache lacks are encoded, and their counts are appended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetsync.llm.words import SPACES, encoder, text_bytes, tokenizer_path
from fleetsync.session import new_work_folder
from fleetsync.sources.tables import read_table

CACHE = "text_digest binary, tokenizer_digest string, n_tokens long"
TOKEN_LIMIT = 2048


def tokenizer_digest(path: str) -> str:
    """Identifies a tokenizer version by the content of its file."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def read_cache(spark: SparkSession, path: str, version: str) -> DataFrame:
    """Stored counts of one tokenizer version; none if the cache does not exist yet."""
    try:
        stored = spark.read.schema(CACHE).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE)
    # A job that was run twice at once may have stored a text twice, with the same count.
    return stored.where(F.col("tokenizer_digest") == version).groupBy("text_digest").agg(F.first("n_tokens").alias("n_tokens"))


def _count(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    encode = encoder(tokenizer)
    for batch in batches:
        counts = encode.count(text_bytes(batch.column(1)))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], ["text_digest", "n_tokens"])


def count_tokens(docs: DataFrame, cache: str, tokenizer: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Counts the tokens of every whole text; returns doc_id, n_bytes, n_tokens and over_limit.

    ``docs`` has ``doc_id`` and ``text``; every row gives one row, an empty or
    NULL text has 0 tokens. ``cache`` is the folder of stored counts, read first
    and appended to. For a tokenizer that drops white space, texts that differ in
    white space alone share a cache entry.
    """
    spark = docs.sparkSession
    version = tokenizer_digest(tokenizer)
    content = F.coalesce(F.col("text").cast("string"), F.lit(""))
    if encoder(tokenizer).by_word:
        normal = F.trim(F.regexp_replace(content, SPACES, " "))
    else:
        normal = content
    digest = F.unhex(F.sha2(normal.cast("binary"), 256))
    texts = docs.select(digest.alias("text_digest"), content.alias("text"))
    # Equal texts meet map-side, so a text with very many copies crosses the shuffle once per task.
    misses = texts.groupBy("text_digest").agg(F.first("text").alias("text")).join(read_cache(spark, cache, version), "text_digest", "left_anti")
    counted = misses.mapInArrow(lambda batches: _count(batches, tokenizer), "text_digest binary, n_tokens long")
    counted.select("text_digest", F.lit(version).alias("tokenizer_digest"), "n_tokens").write.mode("append").parquet(cache)
    rows = docs.select(F.col("doc_id"), F.octet_length(content).cast("long").alias("n_bytes"), digest.alias("text_digest"))
    counts = rows.join(read_cache(spark, cache, version), "text_digest")
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the folder's ``documents``, through a cache below the shared checkpoint folder."""
    cache = new_work_folder(spark, "token-counts")
    return count_tokens(read_table(spark, folder, "documents"), cache, tokenizer_path("word_bpe_49k.json"))
