"""Estimates against exact answers, within the stated error bounds."""

from __future__ import annotations

import os

import pytest

from postpulse.plans import estimate_jobs as J
from tests.oracle import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_users_within_error_bounds(spark, tables_dir):
    got = {(r.hashtag, r.month): r.n_users_est
           for r in J.approx_distinct_users_by_hashtag(spark, tables_dir).collect()}
    exact = {(h, m): n for h, m, n in duck(tables_dir).sql(J.EXACT_DISTINCT_USERS_BY_HASHTAG_SQL).fetchall()}
    assert got.keys() == exact.keys()
    close = 0
    for key, n in exact.items():
        err = abs(got[key] - n)
        if n <= 100:
            assert err <= 2, (key, got[key], n)
        assert err <= 0.10 * n, (key, got[key], n)
        close += err <= 0.05 * n
    assert close >= 0.95 * len(exact)


def test_quantiles_are_the_exact_ranked_values(spark, tables_dir):
    assert_same(J.approx_rating_quantiles(spark, tables_dir), J.EXACT_RATING_QUANTILES_SQL, tables_dir)


def test_top_hashtags(spark, tables_dir):
    assert_same(J.approx_top_hashtags(spark, tables_dir), J.APPROX_TOP_HASHTAGS_SQL, tables_dir)


def test_exact_method_counts_exactly(spark, tables_dir):
    from postpulse.operators import estimates as E
    scored = spark.read.parquet(os.path.join(tables_dir, "scored_posts.parquet"))
    assert_same(E.distinct_users_by_hashtag(scored, method="exact"), J.EXACT_DISTINCT_USERS_BY_HASHTAG_SQL,
                tables_dir)
