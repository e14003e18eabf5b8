"""Streaming jobs over a folder of tables: each reads its table as a stream,
runs until all available input is processed, and returns what its sink holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse import schemas
from postpulse.plans.common import Tables
from postpulse.storage import run_folder
from postpulse.streaming import jobs as SJ
from postpulse.streaming import sessions


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    root = run_folder(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_score_raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw posts scored as a stream, appended to a scored-post table."""
    sink, checkpoint = _paths(spark, "scored_stream")
    source = SJ.read_stream(spark, tables_dir, schemas.RAW_POST, "raw_posts.parquet*")
    SJ.score_raw_posts_stream(spark, source, Tables(spark, tables_dir).lexicon, sink, checkpoint)
    return SJ.read_batches(spark, sink)


def stream_clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines read as a stream into an appended clean-post table."""
    sink, checkpoint = _paths(spark, "clean_stream")
    source = SJ.read_stream(spark, tables_dir, SJ.POST_LINES, "post_lines.parquet*")
    SJ.clean_lines_stream(spark, source, sink, checkpoint)
    return spark.read.parquet(sink)


def stream_hashtag_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hashtag report kept current from a stream of scored posts."""
    report, checkpoint = _paths(spark, "report_stream")
    t = Tables(spark, tables_dir)
    source = SJ.read_stream(spark, tables_dir, schemas.SCORED_POST, "scored_posts.parquet*")
    SJ.hashtag_report_stream(spark, source, t.zone_regions, t.us_regions, report, checkpoint)
    return spark.read.parquet(report)


def stream_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English posts and distinct authors per creation hour, from a stream of raw posts."""
    sink, checkpoint = _paths(spark, "hourly_stream")
    source = SJ.read_stream(spark, tables_dir, schemas.RAW_POST, "raw_posts.parquet*")
    SJ.hourly_activity_stream(spark, source, sink, checkpoint)
    return SJ.hourly_activity(spark, sink)


def stream_author_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = sessions.GAP_MS) -> DataFrame:
    """Each author's posting sessions, from a stream of raw posts, to spot accounts that never pause."""
    folder, checkpoint = _paths(spark, "session_stream")
    source = SJ.read_stream(spark, tables_dir, schemas.RAW_POST, "raw_posts.parquet*")
    sessions.author_sessions_stream(spark, source, folder, checkpoint, gap_ms)
    return sessions.author_sessions(spark, folder, gap_ms)


STREAM_HOURLY_ACTIVITY_SQL = """
SELECT CAST(to_timestamp((TRY_CAST(timestamp_ms AS BIGINT) // 3600000) * 3600) AS TIMESTAMP) AS hour_start,
       count(*) AS n_posts, count(DISTINCT "user".id) AS n_users
FROM raw_posts WHERE lang = 'en' AND TRY_CAST(timestamp_ms AS BIGINT) IS NOT NULL
GROUP BY 1
"""

STREAM_AUTHOR_SESSIONS_SQL = """
WITH posts AS (SELECT DISTINCT "user".id AS uid, TRY_CAST(timestamp_ms AS BIGINT) AS ts, id FROM raw_posts
               WHERE "user".id IS NOT NULL AND TRY_CAST(timestamp_ms AS BIGINT) IS NOT NULL),
starts AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY uid ORDER BY ts, id) > 1800000, true) AS first FROM posts),
numbered AS (SELECT *, sum(CAST(first AS INTEGER)) OVER (PARTITION BY uid ORDER BY ts, id) AS session FROM starts)
SELECT uid, min(ts) AS start_ts, max(ts) AS end_ts, count(DISTINCT id) AS n_posts FROM numbered GROUP BY uid, session
"""
