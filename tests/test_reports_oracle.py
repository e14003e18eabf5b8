"""Scoring and report jobs against expected-result SQL, on the regular and the odd tables."""

from __future__ import annotations

import os

import pytest

from postpulse.plans import scoring_jobs as J
from tests.oracle import assert_same

UNORDERED = [
    ("clean_posts", J.CLEAN_POSTS_SQL),
    ("tokenize_posts", J.TOKENIZE_POSTS_SQL),
    ("score_raw_posts", J.SCORE_RAW_POSTS_SQL),
    ("invalid_id_posts", J.INVALID_ID_POSTS_SQL),
    ("lexicon_word_hits", J.LEXICON_WORD_HITS_SQL),
    ("suggest_word_ratings", J.SUGGEST_WORD_RATINGS_SQL),
    ("unmatchable_lexicon_entries", J.UNMATCHABLE_LEXICON_ENTRIES_SQL),
    ("hashtag_sentiment", J.HASHTAG_SENTIMENT_SQL),
    ("topic_sentiment", J.TOPIC_SENTIMENT_SQL),
    ("hashtag_year_month_sentiment", J.HASHTAG_YEAR_MONTH_SENTIMENT_SQL),
    ("timezone_counts", J.TIMEZONE_COUNTS_SQL),
    ("user_profiles", J.USER_PROFILES_SQL),
    ("unmapped_timezones", J.UNMAPPED_TIMEZONES_SQL),
    ("region_month_sentiment", J.REGION_MONTH_SENTIMENT_SQL),
    ("untagged_sentiment", J.UNTAGGED_SENTIMENT_SQL),
    ("hashtag_rating_trend", J.HASHTAG_RATING_TREND_SQL),
    ("user_month_activity", J.USER_MONTH_ACTIVITY_SQL),
    ("hashtag_cooccurrence", J.HASHTAG_COOCCURRENCE_SQL),
    ("language_counts", J.LANGUAGE_COUNTS_SQL),
    ("lexicon_polarity_totals", J.LEXICON_POLARITY_TOTALS_SQL),
    ("zone_map_gaps", J.ZONE_MAP_GAPS_SQL),
    ("user_region_conflicts", J.USER_REGION_CONFLICTS_SQL),
    ("user_rating_stats", J.USER_RATING_STATS_SQL),
    ("author_top_hashtags", J.AUTHOR_TOP_HASHTAGS_SQL),
    ("raw_posts_hashtag_report", J.RAW_POSTS_HASHTAG_REPORT_SQL),
    ("raw_posts_user_profiles", J.RAW_POSTS_USER_PROFILES_SQL),
    ("row_loss_report", J.ROW_LOSS_REPORT_SQL),
]

ORDERED = [
    ("search_hashtag", J.SEARCH_HASHTAG_SQL),
    ("hashtag_counts", J.HASHTAG_COUNTS_SQL),
    ("user_counts", J.USER_COUNTS_SQL),
    ("top_unrated_tokens", J.TOP_UNRATED_TOKENS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name,sql", UNORDERED, ids=[n for n, _ in UNORDERED])
def test_matches_expected_sql(spark, tables_dir, name, sql):
    assert_same(getattr(J, name)(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("name,sql", ORDERED, ids=[n for n, _ in ORDERED])
def test_matches_expected_sql_in_order(spark, tables_dir, name, sql):
    assert_same(getattr(J, name)(spark, tables_dir), sql, tables_dir, ordered=True)


def test_row_loss_stages_shrink(spark, tables_dir):
    rows = J.row_loss_report(spark, tables_dir).orderBy("stage_no").collect()
    assert [r.stage for r in rows] == ["raw", "english", "scored", "valid_id", "mapped_zone",
                                      "named_region", "tagged"]
    counts = [r.n_rows for r in rows]
    assert counts == sorted(counts, reverse=True)
    assert counts[3] == J.score_raw_posts(spark, tables_dir).count()
