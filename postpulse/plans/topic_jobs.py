"""Topics of hashtags, lexicon words that posts misspell, and regions of posts without a time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import posts as P
from postpulse.operators import placement, spelling, topics
from postpulse.plans.common import Tables, store


def hashtag_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic of every hashtag, from the posts that tags share; each topic's monthly sentiment per region is stored."""
    t = Tables(spark, tables_dir)
    found = store(spark, topics.hashtag_topics(t.scored_posts), "hashtag_topics")
    store(spark, topics.sentiment_by_topic(t.scored_posts, found, t.zone_regions, t.us_regions), "topic_sentiment")
    return found


def misspelt_lexicon_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misspelt and stretched lexicon words in the texts of clean posts, with the ratings that scoring misses."""
    t = Tables(spark, tables_dir)
    return spelling.misspelt_words(P.clean_posts(t.raw_posts), t.lexicon)


def infer_post_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A region for every post, inferred where the author set no time zone. The accuracy on held-out posts and the
    monthly sentiment per region with the inferred posts are stored."""
    t = Tables(spark, tables_dir)
    return place_all_posts(spark, t.scored_posts, t.zone_regions, t.us_regions)


def place_all_posts(spark: SparkSession, posts: DataFrame, zone_regions: DataFrame, us_regions: DataFrame) -> DataFrame:
    """The result of :func:`infer_post_regions` for any scored posts."""
    regions = [*sorted(r.id for r in us_regions.select("id").distinct().collect()), None]
    known = placement.labelled_posts(posts, zone_regions, us_regions)
    accuracy = store(spark, placement.held_out_accuracy(known.where("labelled"), regions), "region_accuracy")
    placed = store(spark, placement.infer_regions(known, accuracy, regions), "placed_posts")
    store(spark, placement.sentiment_with_inferred(placed), "region_sentiment")
    return placed.select("id", "uid", "labelled", "region_id", "probability")
