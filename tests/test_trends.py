"""Trending hashtags and copied texts against expected-result SQL and small made-up rows."""

from __future__ import annotations

import os

import pytest

from postpulse.operators import trends
from postpulse.plans import trend_jobs as J
from tests.oracle import assert_same

DAY = 86_400_000


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["trending_hashtags", "copied_posts"])
def test_matches_expected_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    assert_same(getattr(J, name)(spark, tables_dir), getattr(J, name.upper() + "_SQL"), tables_dir)


def test_a_busy_account_makes_no_trend(spark):
    # Made-up posts: one author repeats "ad" daily, three authors take up "news" on the ninth day.
    rows = [(1, d * DAY, ["ad"]) for d in range(9) for _ in range(5)] + [(u, 8 * DAY, ["News", "news"]) for u in (1, 2, 3)]
    rows += [(9, None, ["news"]), (9, 8 * DAY, None)]
    scored = spark.createDataFrame(rows, "uid BIGINT, created_ts BIGINT, hashtags ARRAY<STRING>")
    last = trends.trending_hashtags(scored).where("day = '1970-01-09'").orderBy("rank").collect()
    assert [(r.hashtag, r.n_users, r.n_before) for r in last] == [("news", 3, 0), ("ad", 1, 7)]
    assert last[0].score == 3.0 and last[1].score == 0.5


def test_copies_differ_in_links_mentions_case_and_space_only(spark):
    # Made-up posts.
    rows = [(1, 1, 5, "Vote NOW for  change https://a.b/c"), (2, 2, None, "@you vote now\nfor change"), (2, 2, None, "vote now for change"),
            (3, 3, 1, "vote now for change!"), (4, 4, 1, "so true"), (5, 5, 1, "so true"), (6, 6, 1, None),
            (7, 7, 1, "one author says this"), (8, 7, 2, "one author says this"), (9, None, 2, "one author says this")]
    posts = spark.createDataFrame(rows, "id BIGINT, uid BIGINT, created_ts BIGINT, text STRING")
    assert [tuple(r) for r in trends.copied_posts(posts).collect()] == [("vote now for change", 2, 2, 5, 5)]
