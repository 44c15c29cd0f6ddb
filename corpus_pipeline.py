"""From raw documents to token files: the stages of a training corpus, each on what the last one kept.

The stages drop bad text, near-duplicates and documents that hold benchmark
items, mix the sources to their target weights, and write token files. Each
result is stored as Parquet below the shared checkpoint folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetsync.llm.benchmark_leaks import drop_leaks
from fleetsync.llm.mixing import mix_documents
from fleetsync.llm.near_duplicates import keep_one_of_each
from fleetsync.llm.quality import keep_good, train_quality, training_labels
from fleetsync.llm.token_files import encode_documents
from fleetsync.session import new_work_folder
from fleetsync.sources.tables import read_table

# Part of the remaining words that the mix may use; each document is used once at most.
MIX_SHARE = 0.8


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the folder's labels, accepts."""
    return keep_good(docs, train_quality(docs, training_labels(spark, sf_dir)))


def distinct_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_of_each(docs)


def unleaked_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without an item of the folder's benchmark."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents chosen so that forms, languages and sources meet their weights."""
    return mix_documents(docs, share=MIX_SHARE, epochs=1).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of all documents, and where each document lies in them."""
    return encode_documents(docs)


STAGES = [
    ("quality", good_text),
    ("near duplicates", distinct_text),
    ("benchmark leaks", unleaked_text),
    ("source mix", mixed_text),
    ("token files", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's ``documents``; returns the last one's result."""
    work = new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{work}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
