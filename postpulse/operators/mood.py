"""Public mood: mean sentiment in which every author weighs the same, without deleted or copied posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.calendar import utc_month
from postpulse.operators.reports import place_posts
from postpulse.operators.trends import text_form


def mark_excluded(posts: DataFrame, deleted: DataFrame) -> DataFrame:
    """``posts`` with ``excluded``: why a post says nothing about public mood, or null where it counts.

    Reasons in order: 'deleted' (its id is among ``deleted``), 'no_author', and
    'copied' (two or more authors of the posts left so far wrote the same text).
    Copies are told by the least and greatest author of a digest, which are
    known before the shuffle, so a text that very many posts share stays cheap.
    """
    gone = deleted.select(F.col("id").alias("deleted_id")).distinct()
    reason = F.when(F.col("deleted_id").isNotNull(), "deleted").when(F.col("uid").isNull(), "no_author")
    marked = (posts.join(gone, F.col("id") == F.col("deleted_id"), "left").withColumn("reason", reason)
              .withColumn("form", F.when(F.col("reason").isNull(), F.sha2(text_form(F.col("text")), 256))))
    copied = (marked.where("form is not null").groupBy(F.col("form").alias("copied_form"))
              .agg(F.min("uid").alias("least"), F.max("uid").alias("most")).where("least < most").select("copied_form"))
    # Posts without a form get a key of their own, so that they spread over all tasks.
    key = F.coalesce("form", F.col("id").cast("string"))
    return (marked.join(copied, key == F.col("copied_form"), "left")
            .select(*posts.columns, F.coalesce("reason", F.when(F.col("copied_form").isNotNull(), "copied")).alias("excluded")))


def public_mood(scored: DataFrame, zone_regions: DataFrame, us_regions: DataFrame) -> DataFrame:
    """Per UTC month and region the mean over authors of each author's mean rating, with authors and posts."""
    place = ["month", "region_id", "region_name"]
    placed = place_posts(scored, zone_regions, us_regions).withColumn("month", utc_month(F.col("created_ts")))
    authors = placed.groupBy(*place, "uid").agg(F.avg("tweet_rating").alias("mean"), F.count("*").alias("posts"))
    return authors.groupBy(*place).agg(F.avg("mean").alias("rating"), F.count("*").alias("n_users"), F.sum("posts").alias("n_posts"))
