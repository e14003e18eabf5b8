"""Duplicates, dedupe, id-keyed merge and author snapshot, checked by their laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from postpulse.operators import dedupe as D
from postpulse.operators import posts as P
from postpulse.operators import scoring as S
from postpulse.plans import history_jobs as J
from postpulse.storage import ensure_checkpoint_dir
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def _raw(spark, tables_dir):
    return spark.read.parquet(os.path.join(tables_dir, "raw_posts.parquet"))


def test_duplicate_posts_matches_sql(spark, tables_dir):
    assert_same(J.duplicate_posts(spark, tables_dir), J.DUPLICATE_POSTS_SQL, tables_dir)


def test_dedupe_keeps_one_most_advanced_input_row_per_id(spark, tables_dir):
    raw = _raw(spark, tables_dir)
    out = J.dedupe_raw_posts(spark, tables_dir)
    assert out.count() == raw.select("id").distinct().count() == out.select("id").distinct().count()
    assert out.exceptAll(raw).count() == 0
    best = raw.groupBy("id").agg(F.max(F.struct("user.statuses_count", "user.followers_count")).alias("b"))
    chosen = out.select("id", F.struct("user.statuses_count", "user.followers_count").alias("c"))
    assert chosen.join(best, "id").where(~F.col("c").eqNullSafe(F.col("b"))).count() == 0
    same = raw.groupBy("id").agg(F.countDistinct(F.struct(*[c for c in raw.columns if c != "id"])).alias("v")) \
        .where("v = 1").select("id")
    assert out.join(same, "id").exceptAll(raw.join(same, "id").dropDuplicates()).count() == 0


def test_merge_is_an_idempotent_upsert(spark, tables_dir, tmp_path):
    def t(name):
        return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    stored = t("scored_posts")
    update = S.score_posts(P.clean_posts(t("raw_posts")), t("lexicon"))
    path = str(tmp_path / "store")
    J.merge_into(spark, path, stored)
    ensure_checkpoint_dir(spark)
    once = J.merge_into(spark, path, update).drop("id_bucket").checkpoint()
    ids = stored.select("id").union(update.select("id")).distinct()
    assert once.count() == ids.count() == once.select("id").distinct().count()
    updated = once.join(update.select("id").distinct(), "id", "left_semi")
    assert updated.exceptAll(update).count() == 0
    kept = once.join(update.select("id").distinct(), "id", "left_anti")
    assert kept.exceptAll(stored).count() == 0
    rank = F.struct(F.col("user_status_count"), F.col("user_followers"))
    best = update.groupBy("id").agg(F.max(rank).alias("b"))
    assert updated.select("id", rank.alias("c")).join(best, "id").where(~F.col("c").eqNullSafe(F.col("b"))).count() == 0
    twice = J.merge_into(spark, path, update).drop("id_bucket")
    assert twice.count() == once.count()
    assert twice.join(update.select("id").distinct(), "id", "left_anti").exceptAll(kept).count() == 0


def test_snapshot_takes_fields_of_a_latest_row(spark, tables_dir):
    raw = _raw(spark, tables_dir)
    snap = J.latest_user_snapshot(spark, tables_dir)
    want = duck(tables_dir).sql("""
        SELECT "user".id AS uid, max(TRY_CAST(timestamp_ms AS BIGINT)) AS last_ts, count(*) AS n
        FROM raw_posts GROUP BY 1 HAVING max(TRY_CAST(timestamp_ms AS BIGINT)) IS NOT NULL""").fetchall()
    got = [(r.uid, r.last_ts, r.n_posts) for r in snap.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    latest = raw.select(F.col("user.id").alias("uid"), F.col("timestamp_ms").try_cast("bigint").alias("last_ts"),
                        "user.description", "user.followers_count", "user.friends_count",
                        "user.favourites_count", "user.statuses_count", "user.time_zone")
    assert snap.drop("n_posts").exceptAll(latest).count() == 0


def test_snapshot_upsert_of_two_batches_equals_one_pass(spark, tables_dir):
    raw = _raw(spark, tables_dir).withColumn("half", F.pmod(F.xxhash64("id", "text"), F.lit(2)))
    first = D.latest_user_snapshot(raw.where("half = 0").drop("half"), timed_only=False)
    second = D.latest_user_snapshot(raw.where("half = 1").drop("half"), timed_only=False)
    whole = D.latest_user_snapshot(raw.drop("half"))
    parts = first.withColumn("batch", F.lit(0)).unionByName(second.withColumn("batch", F.lit(1)))
    both = D.combine_snapshots(parts).where(F.col("last_ts").isNotNull())
    key = ["uid", "last_ts", "n_posts"]
    assert both.select(*key).exceptAll(whole.select(*key)).count() == 0
    assert whole.select(*key).exceptAll(both.select(*key)).count() == 0


def test_snapshot_table_upsert_by_batches(spark, tables_dir, tmp_path):
    raw = _raw(spark, tables_dir).withColumn("half", F.pmod(F.xxhash64("id", "text"), F.lit(2)))
    path = str(tmp_path / "snapshot")
    J.snapshot_into(spark, path, raw.where("half = 0").drop("half"), batch=0)
    J.snapshot_into(spark, path, raw.where("half = 1").drop("half"), batch=1)
    # The second batch arrives again and replaces itself.
    both = J.snapshot_into(spark, path, raw.where("half = 1").drop("half"), batch=1)
    whole = D.latest_user_snapshot(raw.drop("half"))
    key = ["uid", "last_ts", "n_posts"]
    assert both.select(*key).exceptAll(whole.select(*key)).count() == 0
    assert whole.select(*key).exceptAll(both.select(*key)).count() == 0


def test_small_update_over_a_table_with_repeated_ids(spark, tables_dir, tmp_path):
    def t(name):
        return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    stored, few = t("scored_posts"), t("raw_posts").limit(3)
    assert stored.count() > stored.select("id").distinct().count()
    ensure_checkpoint_dir(spark)
    few = few.checkpoint()
    merged = J.merge_posts_into(spark, str(tmp_path / "store"), stored, few, t("lexicon"))
    ids = stored.select("id").union(S.score_posts(P.clean_posts(few), t("lexicon")).select("id")).distinct()
    assert merged.count() == merged.select("id").distinct().count() == ids.count()
