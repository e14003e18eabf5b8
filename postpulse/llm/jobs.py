"""Corpus jobs over a folder of named tables, each ``job(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import (
    decontaminate, filter_audit, html_text, mixing, near_dedup, phrases, quality, token_counts, token_files, url_filter,
    vector_dedup,
)
from postpulse.sources.tables import load_table
from postpulse.storage import ensure_checkpoint_dir, run_folder

WORD_TOKENIZER, END_ID = "word_bpe_49k.json", 2
PIECE_MODEL, TOKEN_LIMIT = "piece_bpe_32k.model", 4096


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return load_table(spark, tables_dir, name)


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings: ``vec_id``, ``n_links``, ``component_id``, ``kept``."""
    return vector_dedup.near_vectors(_table(spark, tables_dir, "embeddings"))


def mix_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a weighted mix of all sources takes of each document, in words."""
    return mixing.mix_sizes(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(_table(spark, tables_dir, "pages"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id``, ``quality`` and ``kept`` for every document."""
    scored = quality.with_quality(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return scored.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and whether that contaminates it."""
    hits = decontaminate.benchmark_hits(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", "n_items",
                       F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                       decontaminate.is_contaminated().alias("contaminated"))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as token files and reads them back: place, length and checksum of each one's ids."""
    return encode_and_check(_table(spark, tables_dir, "documents"), tokenizer_dir)


def encode_and_check(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token files of ``documents`` in a new folder, summed up per document as read back from them."""
    spark = documents.sparkSession
    path = run_folder(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    token_files.write_token_files(documents, path, tokenizer, END_ID)
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by their two-word shingles."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=2)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every document."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    counted = token_counts.prefix_token_counts(_table(spark, tables_dir, "documents"), model)
    n_tokens = token_counts.total_tokens(F.col("prefix_tokens"))
    return counted.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > TOKEN_LIMIT).alias("over_limit"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word sequences of each language that stand together far more often than their parts would by chance."""
    return phrases.top_phrases(_table(spark, tables_dir, "documents"))


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each language's documents, step by step in every order."""
    counts = filter_audit.failure_counts(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return filter_audit.audit_orders(counts)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, by rule or by the reputation of its host."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), _table(spark, tables_dir, "labels"))
