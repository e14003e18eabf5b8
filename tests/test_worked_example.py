"""A worked example small enough to check by hand, edge cases, and plan shapes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.calendar import day_bucket
from postpulse.functions.text import word_tokens
from postpulse.operators import posts as P
from postpulse.operators import reports as R
from postpulse.operators import scoring as S

B = 900000000000000000
NOV = 1512086399999  # last millisecond of November 2017, UTC
DEC = NOV + 1

# Made-up posts: (id, uid, followers, tz, created, bio, text, tags).
POSTS = [
    (B + 1, 1, 10, "EST", NOV, "great", "Good, GOOD bad!", ["Bitcoin", "bitcoin"]),
    (B + 2, 1, 20, "PST", DEC, "table", "awful", ["Bitcoin"]),
    (B + 3, 2, 5, "EST", NOV, None, "#superb", ["BITCOIN", "news"]),
    (B + 4, 2, 7, "EST", DEC, None, "good bad", None),
    (B + 5, 3, 1, "London", DEC, "meh", "not good", ["news"]),
    (B + 6, 4, 1, None, DEC, None, "fine", None),
    (B + 7, 5, 1, "EST", DEC, "great", "good\nbad", ["news"]),
    (B + 8, 5, 1, "EST", DEC, "great", "good…", ["news"]),
    (42, 6, 1, "EST", DEC, None, "good", ["news"]),
]
# Made-up ratings.
LEXICON = [("superb", 5), ("great", 4), ("good", 2), ("fine", 1), ("meh", -1), ("bad", -2),
           ("awful", -4), ("hate", -5), ("not good", -2)]
ZONES = [("EST", 1), ("America/Chicago", 2), ("Arizona", 3), ("PST", 4), ("America/Anchorage", 5),
         ("Hawaii", 6), ("Eastern Time (US & Canada)", 1)]
REGIONS = [(1, "Eastern"), (2, "Central"), (3, "Mountain"), (4, "Pacific"), (5, "Alaska"), (6, "Hawaii")]


@pytest.fixture(scope="module")
def frames(spark):
    clean = spark.createDataFrame(
        [(i, u, f, 0, 0, 0, tz, ts, bio, text, tags) for i, u, f, tz, ts, bio, text, tags in POSTS],
        schemas.CLEAN_POST)
    lexicon = spark.createDataFrame(LEXICON, schemas.LEXICON)
    zones = spark.createDataFrame(ZONES, schemas.ZONE_MAP)
    regions = spark.createDataFrame(REGIONS, schemas.REGIONS)
    return clean, lexicon, zones, regions


def test_scores(frames):
    clean, lexicon, _, _ = frames
    got = {r.id - B: (r.tweet_rating, r.user_desc_rating) for r in S.score_posts(clean, lexicon).collect()}
    assert got == {1: (pytest.approx(2 / 3), 4.0), 2: (-4.0, None), 3: (5.0, None), 4: (0.0, None),
                   5: (2.0, -1.0), 6: (1.0, None)}


def test_search_is_case_sensitive(frames):
    clean, lexicon, zones, regions = frames
    report = R.hashtag_sentiment(S.score_posts(clean, lexicon), zones, regions)
    assert R.search_hashtag(report, "Bitcoin").count() == 0
    assert [r.month for r in R.search_hashtag(report, "bitcoin").collect()] == [11, 12]


def test_tokens(spark):
    df = spark.createDataFrame([("can't stand",), ("http://t.co/x",), ("!!!",), (None,), ("Can't stand\nit!",),
                                ("good…",)], "s string")
    got = [r[0] for r in df.select(word_tokens(F.col("s"))).collect()]
    assert got == [["cant", "stand"], ["httptcox"], [], None, ["cant", "standit"], ["good…"]]


def test_resolved_text_and_tags(spark):
    ext = {"full_text": "full", "entities": {"hashtags": [{"text": "Ext"}]}}
    top = {"hashtags": [{"text": "Top"}, {"text": "Top"}]}
    user = {"id": 1, "description": None, "followers_count": 1, "friends_count": 1, "favourites_count": 1,
            "statuses_count": 1, "time_zone": "EST"}
    rows = [(1, "en", "5", "true", "cut…", top, ext, user), (2, "en", "x", "false", "plain", top, ext, user),
            (3, "en", None, None, "plain", {"hashtags": []}, ext, user),
            (4, "en", "7", "true", "cut…", top, None, user), (5, "EN", "7", None, "t", top, None, user),
            (6, None, "7", None, "t", top, None, user)]
    raw = P.clean_posts(_raw(spark, rows))
    got = {r.id: (r.text, r.hashtags, r.created_ts) for r in raw.collect()}
    assert got == {1: ("full", ["Ext"], 5), 2: ("plain", ["Top", "Top"], None), 3: ("plain", None, None),
                   4: (None, None, 7)}


def _raw(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_POST)


def test_id_digits_filter(spark):
    lexicon = spark.createDataFrame([("good", 2)], schemas.LEXICON)
    clean = spark.createDataFrame([(10 ** 16 + 1, 1, 0, 0, 0, 0, None, None, None, "good", None),
                                   (10 ** 17 + 1, 1, 0, 0, 0, 0, None, None, None, "good", None),
                                   (10 ** 18 + 1, 1, 0, 0, 0, 0, None, None, None, "good", None),
                                   (-(10 ** 17 + 1), 1, 0, 0, 0, 0, None, None, None, "good", None)],
                                  schemas.CLEAN_POST)
    assert [r.id for r in S.score_posts(clean, lexicon).collect()] == [10 ** 17 + 1]


def test_day_buckets(spark):
    df = spark.createDataFrame([(d,) for d in (1, 2, 3, 29, 30, 31)], "d int")
    assert [r[0] for r in df.select(day_bucket(F.col("d"))).collect()] == [0, 0, 1, 9, 10, 10]


def test_polarity_totals_of_nothing(spark):
    empty = spark.createDataFrame([], "tweet_rating double")
    assert tuple(R.polarity_totals(empty, "tweet_rating").first()) == (0, 0.0, 0.0)


def _plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_clean_posts_plan_has_no_exchange(spark, frames, capsys):
    raw = _raw(spark, [])
    assert "Exchange" not in _plan(P.clean_posts(raw), capsys)


def test_lookups_are_broadcast_and_no_python(spark, frames, capsys):
    clean, lexicon, zones, regions = frames
    plan = _plan(R.hashtag_sentiment(S.score_posts(clean, lexicon), zones, regions), capsys)
    assert plan.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_lookup_beyond_the_size_bound_is_joined_by_shuffle(spark, data_root, capsys):
    import os
    tables_dir = os.path.join(data_root, "sf0.01")
    raw = spark.read.parquet(os.path.join(tables_dir, "raw_posts.parquet"))
    lexicon = spark.read.parquet(os.path.join(tables_dir, "lexicon.parquet"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = S.score_posts(P.clean_posts(raw), lexicon, max_lookup_rows=10)
        shuffled.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        broadcast = S.score_posts(P.clean_posts(raw), lexicon)
        assert shuffled.exceptAll(broadcast).count() == 0 and broadcast.exceptAll(shuffled).count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_untagged_posts_as_a_null_hashtag_group(frames):
    clean, lexicon, zones, regions = frames
    scored = S.score_posts(clean, lexicon)
    report = {(r.hashtag, r.month, r.region_id): (r.rating, r["count"])
              for r in R.hashtag_sentiment(scored, zones, regions, include_untagged=True).collect()}
    assert report[(None, 12, 1)] == (0.0, 1)
    assert len(report) == 4
