"""Public mood, rating intervals and posting sessions. Rows built here are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from postpulse import schemas
from postpulse.operators import intervals, mood
from postpulse.plans import mood_jobs, stream_jobs
from postpulse.streaming import jobs, sessions
from tests.oracle import assert_same, duck

SCORED = "uid BIGINT, user_tz STRING, created_ts BIGINT, tweet_rating DOUBLE, hashtags ARRAY<STRING>"
MINUTE = 60_000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("plans, name", [(mood_jobs, "archive_public_mood"), (stream_jobs, "stream_author_sessions")])
def test_matches_expected_sql(spark, data_root, folder, plans, name):
    tables_dir = os.path.join(data_root, folder)
    assert assert_same(getattr(plans, name)(spark, tables_dir), getattr(plans, name.upper() + "_SQL"), tables_dir)


def test_deleted_and_copied_posts_are_marked(spark):
    rows = [(1, 1, "we all vote for change"), (2, 2, "We ALL vote for  change"), (3, 3, "we all vote for change"), (3, 4, "an own text of mine"),
            (4, 5, "so true"), (5, 6, "so true"), (6, None, "no author wrote these words"), (7, 7, "no author wrote these words"),
            (8, 8, "one says this twice"), (9, 8, "one says this twice"), (10, 9, None), (10, 10, None)]
    posts = spark.createDataFrame(rows, "id BIGINT, uid BIGINT, text STRING")
    marked = mood.mark_excluded(posts, spark.createDataFrame([(3,), (3,), (99,)], "id BIGINT"))
    got = sorted((r.id, r.uid or 0, r.excluded) for r in marked.collect())
    assert got == [(1, 1, "copied"), (2, 2, "copied"), (3, 3, "deleted"), (3, 4, "deleted"), (4, 5, None), (5, 6, None),
                   (6, 0, "no_author"), (7, 7, None), (8, 8, None), (9, 8, None), (10, 9, None), (10, 10, None)]


@pytest.fixture(scope="module")
def regions(spark):
    return spark.createDataFrame([("here", 1)], "tz STRING, region_id INT"), spark.createDataFrame([(1, "Here")], "id INT, name STRING")


@pytest.mark.parametrize("slice_authors", [10_000, 50])
def test_intervals_hold_the_stated_share_of_draws(spark, regions, slice_authors):
    draw = np.random.default_rng(1)
    authors = {uid: draw.normal(2, 1, size=1 + int(draw.pareto(1.2)) % 80) for uid in range(200)}
    rows = [(uid, "here", None, float(x), ["Tag"]) for uid, ratings in authors.items() for x in ratings]
    rows += [(1, "here", 0, 3.0, ["one", "one"]), (2, "here", 0, None, ["one"]), (2, "gone", 0, 1.0, ["one"]), (2, "here", 0, 1.0, None)]
    scored = spark.createDataFrame(rows, SCORED)
    got = {r.hashtag: r for r in intervals.hashtag_intervals(scored, *regions, slice_authors).collect()}
    assert tuple(got["one"]) == ("one", 1, 1, 3.0, 1, None, None) and len(got) == 2
    totals, posts = np.array([(x.sum(), len(x)) for x in authors.values()]).T
    picked = draw.integers(0, 200, size=(20_000, 200))
    means = totals[picked].sum(axis=1) / posts[picked].sum(axis=1)
    tag = got["tag"]
    assert tag.n_users == 200 and tag.month is None and tag.rating == pytest.approx(totals.sum() / posts.sum())
    assert 0.01 < (means < tag.low).mean() < 0.05 and 0.01 < (means > tag.high).mean() < 0.05


def test_interval_ratings_equal_the_report(spark, sf001):
    got = mood_jobs.hashtag_sentiment_intervals(spark, sf001)
    sql = mood_jobs.SJ.HASHTAG_SENTIMENT_SQL
    want = {row[:3]: row[3] for row in duck(sf001).sql(f"SELECT hashtag, month, region_id, rating FROM ({sql})").fetchall()}
    rows = got.collect()
    assert {(r.hashtag, r.month, r.region_id): pytest.approx(r.rating) for r in rows} == {k: v for k, v in want.items() if v is not None}
    assert all((r.low is None) == (r.n_users == 1) and (r.low is None or r.low <= r.high) for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, mood_jobs.hashtag_sentiment_intervals(spark, sf001).collect()))


def test_sessions_do_not_depend_on_arrival(spark, tmp_path):
    draw = random.Random(2)
    posts = [(draw.randrange(4), draw.randrange(3 * 1440) * MINUTE, draw.randrange(300)) for _ in range(400)]
    posts += [(9, minute * MINUTE, minute) for minute in range(0, 3000, 30)] + [(9, 3031 * MINUTE, 0), (9, 60 * MINUTE, 30)]
    want = []
    for uid in {p[0] for p in posts}:
        last = None
        for ts, post in sorted((ts, post) for u, ts, post in posts if u == uid):
            if last is None or ts - last > 30 * MINUTE:
                want.append([uid, ts, ts, set()])
            want[-1][2], last = ts, ts
            want[-1][3].add(post)
    draw.shuffle(posts)
    landing, folder, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    for part in range(3):  # the stream stops after each part and goes on with the next
        rows = [{"id": post, "timestamp_ms": str(ts), "user": {"id": uid}} for uid, ts, post in posts[part::3] + posts[:20]]
        rows += [{"id": 1, "timestamp_ms": "soon", "user": {"id": 1}}, {"id": 1, "timestamp_ms": "1", "user": None}]
        spark.createDataFrame(rows, schemas.RAW_POST).coalesce(2).write.mode("append").parquet(landing)
        source = jobs.read_stream(spark, landing, schemas.RAW_POST, files_per_batch=1)
        sessions.author_sessions_stream(spark, source, folder, checkpoint)
    got = sorted(tuple(r) for r in sessions.author_sessions(spark, folder).collect())
    assert got == sorted((uid, start, end, len(ids)) for uid, start, end, ids in want)
