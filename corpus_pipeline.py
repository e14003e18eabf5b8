"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Each stage takes ``(spark, docs, tables_dir)``; its result is stored and read
again as the next one's documents, so a lost executor never repeats more than
one stage. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.llm import decontaminate, jobs, mixing, near_dedup, quality
from postpulse.sources.tables import load_table
from postpulse.storage import ensure_checkpoint_dir, run_folder


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    ensure_checkpoint_dir(spark)
    return quality.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    ensure_checkpoint_dir(spark)
    return near_dedup.keep_one_of_each(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents not contaminated by the benchmark."""
    return decontaminate.drop_contaminated(docs, load_table(spark, tables_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of sources takes them."""
    ensure_checkpoint_dir(spark)
    return mixing.mix_documents(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the documents, summed up per document."""
    return jobs.encode_and_check(docs)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", clean_documents),
    ("mixing", mixed_documents),
    ("token_files", encoded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``tables_dir``; returns the last one's result."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
