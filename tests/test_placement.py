"""Regions inferred for posts without a time zone, on blanked posts of the tables and on rows made up for the test."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postpulse.plans import topic_jobs as J

POSTS = "id long, uid long, user_tz string, hashtags array<string>, created_ts long, tweet_rating double"


@pytest.fixture(scope="module")
def lookups(spark, sf001):
    return [spark.read.parquet(os.path.join(sf001, f"{name}.parquet")) for name in ("zone_regions", "us_regions")]


def test_blanked_posts_are_placed_as_well_as_by_the_author_alone(spark, sf001, lookups):
    posts = spark.read.parquet(os.path.join(sf001, "scored_posts.parquet")).dropDuplicates(["id"])
    truth = {r.id: (r.uid, r.region_id) for r in J.placement.labelled_posts(posts, *lookups).where("labelled").collect()}
    hidden = F.pmod(F.hash("id", F.lit(5)), F.lit(4)) == 0
    blanked = posts.withColumn("user_tz", F.when(~hidden, F.col("user_tz")))
    got = J.place_all_posts(spark, blanked, *lookups).collect()
    assert len(got) == posts.count()
    assert all(r.probability == 1 and r.region_id == truth[r.id][1] for r in got if r.labelled)
    by_author, overall = defaultdict(Counter), Counter()
    for r in got:
        if r.labelled:
            by_author[r.uid][r.region_id] += 1
            overall[r.region_id] += 1
    checked = [r for r in got if not r.labelled and r.id in truth]
    right = sum(r.region_id == truth[r.id][1] for r in checked) / len(checked)
    plain = sum((by_author[r.uid] or overall).most_common(1)[0][0] == truth[r.id][1] for r in checked) / len(checked)
    assert len(checked) > 300 and right >= plain - 0.01
    assert abs(sum(r.probability for r in checked) / len(checked) - right) < 0.05
    assert all(0 < r.probability <= 1 for r in got)


def test_hashtags_place_authors_without_zones(spark, lookups):
    zones = {r.region_id: r.tz for r in lookups[0].collect()}
    posts = [(i, i, zones[1 + i % 2], ["Surf" if i % 2 else "snow"], 0, 1.0) for i in range(400)]
    posts += [(1000, 1000, None, ["SURF"], None, None), (1001, 1001, "", ["snow", None], 0, 1.0), (1002, 1002, None, None, 0, 1.0)] * 2
    got = [(r.id, r.region_id) for r in J.place_all_posts(spark, spark.createDataFrame(posts, POSTS), *lookups).where("not labelled").collect()]
    assert len(got) == 6 and {(1000, 2), (1001, 1)} < set(got)


def test_no_labelled_posts(spark, lookups):
    assert J.place_all_posts(spark, spark.createDataFrame([], POSTS), *lookups).count() == 0
    row = J.place_all_posts(spark, spark.createDataFrame([(1, 1, None, None, 0, 1.0)], POSTS), *lookups).first()
    assert 0 < row.probability <= 1
