"""Streaming jobs: the final result equals the batch job, and a stop and
restart with new files neither loses nor repeats rows."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.operators import archive as A
from postpulse.plans import scoring_jobs as J
from postpulse.plans import stream_jobs as SJ
from postpulse.streaming import jobs as S
from tests.oracle import assert_same


def same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _landing(spark, df, folder, parts):
    """Split ``df`` into ``parts`` files named part-<i>.parquet in ``folder``."""
    staged = str(folder) + "-staged"
    df.withColumn("_p", F.pmod(F.xxhash64(*df.columns[:1]), F.lit(parts))).write.partitionBy("_p").parquet(staged)
    os.makedirs(folder, exist_ok=True)
    files = []
    for i in range(parts):
        d = os.path.join(staged, f"_p={i}")
        for name in sorted(os.listdir(d)):
            if name.endswith(".parquet"):
                files.append(os.path.join(d, name))
    return files


def _arrive(files, folder):
    for i, path in enumerate(files):
        shutil.copy(path, os.path.join(folder, f"arrival-{len(os.listdir(folder))}-{i}.parquet"))


def test_score_stream_resumes_without_loss_or_repeat(spark, tables_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(tables_dir, "raw_posts.parquet"))
    lexicon = spark.read.parquet(os.path.join(tables_dir, "lexicon.parquet"))
    landing = str(tmp_path / "landing")
    files = _landing(spark, raw, landing, 4)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    _arrive(files[:2], landing)
    source = S.read_stream(spark, landing, schemas.RAW_POST, files_per_batch=1)
    S.score_raw_posts_stream(spark, source, lexicon, sink, ck)
    _arrive(files[2:], landing)
    S.score_raw_posts_stream(spark, source, lexicon, sink, ck)
    S.score_raw_posts_stream(spark, source, lexicon, sink, ck)
    same_rows(S.read_batches(spark, sink), J.score_raw_posts(spark, tables_dir))


def test_clean_stream_counts_repeated_lines_once(spark, tables_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(tables_dir, "post_lines.parquet"))
    landing = str(tmp_path / "landing")
    files = _landing(spark, lines, landing, 3)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    _arrive(files[:2], landing)
    source = S.read_stream(spark, landing, S.POST_LINES, files_per_batch=1)
    S.clean_lines_stream(spark, source, sink, ck)
    _arrive(files, landing)  # every file again, as if redelivered
    S.clean_lines_stream(spark, source, sink, ck)
    same_rows(spark.read.parquet(sink), A.clean_posts_from_lines(lines))


def test_report_stream_equals_batch_after_restart(spark, tables_dir, tmp_path):
    def t(name):
        return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    landing = str(tmp_path / "landing")
    files = _landing(spark, t("scored_posts"), landing, 4)
    report, ck = str(tmp_path / "report"), str(tmp_path / "ck")
    _arrive(files[:1], landing)
    source = S.read_stream(spark, landing, schemas.SCORED_POST, files_per_batch=1)
    S.hashtag_report_stream(spark, source, t("zone_regions"), t("us_regions"), report, ck)
    _arrive(files[1:], landing)
    S.hashtag_report_stream(spark, source, t("zone_regions"), t("us_regions"), report, ck)
    assert_same(spark.read.parquet(report), J.HASHTAG_SENTIMENT_SQL, tables_dir)


def test_hourly_activity_after_restart(spark, tables_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(tables_dir, "raw_posts.parquet"))
    landing = str(tmp_path / "landing")
    files = _landing(spark, raw, landing, 3)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    _arrive(files[:1], landing)
    source = S.read_stream(spark, landing, schemas.RAW_POST, files_per_batch=1)
    S.hourly_activity_stream(spark, source, sink, ck)
    _arrive(files[1:], landing)
    S.hourly_activity_stream(spark, source, sink, ck)
    assert_same(S.hourly_activity(spark, sink), SJ.STREAM_HOURLY_ACTIVITY_SQL, tables_dir)


def test_score_stream_from_json_files(spark, tables_dir, tmp_path):
    raw = spark.read.parquet(os.path.join(tables_dir, "raw_posts.parquet"))
    landing = str(tmp_path / "json")
    raw.repartition(3).write.option("compression", "bzip2").json(landing)
    lexicon = spark.read.parquet(os.path.join(tables_dir, "lexicon.parquet"))
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    source = S.read_json_stream(spark, landing, "*.json.bz2", files_per_batch=1)
    S.score_raw_posts_stream(spark, source, lexicon, sink, ck)
    same_rows(S.read_batches(spark, sink), J.score_raw_posts(spark, tables_dir))


def test_forced_ingest_uses_lines_skipped_before(spark, tmp_path):
    # Made-up lines of one hour, arriving in three batches.
    def batch(*numbers):
        rows = [("a.tar", "2017/11/03/14/05_s000.json.bz2", n, f"line {n}") for n in numbers]
        return spark.createDataFrame(rows, S.POST_LINES)
    store = str(tmp_path / "store")
    S.ingest_hours(spark, batch(1, 2, 3), store)
    S.ingest_hours(spark, batch(4, 5, 6), store)
    S.ingest_hours(spark, batch(4, 5, 6), store)
    assert spark.read.parquet(store).count() == 3
    S.ingest_hours(spark, batch(7, 8, 9), store, force=True)
    assert sorted(r.line_no for r in spark.read.parquet(store).collect()) == list(range(1, 10))
