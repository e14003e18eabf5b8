"""How posts spread: hashtags that many authors take up at once, and texts that several authors copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.calendar import utc_date
from postpulse.functions.tags import lower_tags


def trending_hashtags(scored: DataFrame, k: int = 10, days_before: int = 7) -> DataFrame:
    """The ``k`` hashtags of each UTC day whose use grew most over the ``days_before`` days before it.

    A day's use of a tag is its number of distinct authors, so one busy account
    makes no trend. Adding ``days_before`` to the earlier use keeps rare new tags
    from ranking above widely used ones. Posts without a time are left out.
    """
    used = scored.select(utc_date(F.col("created_ts")).alias("day"), "uid",
                         F.explode(lower_tags(F.col("hashtags"))).alias("hashtag"))
    daily = (used.where(F.col("day").isNotNull() & F.col("hashtag").isNotNull())
             .groupBy("day", "hashtag").agg(F.count_distinct("uid").alias("n_users")))
    before = Window.partitionBy("hashtag").orderBy(F.unix_date("day")).rangeBetween(-days_before, -1)
    grown = daily.withColumn("n_before", F.coalesce(F.sum("n_users").over(before), F.lit(0)))
    scores = grown.withColumn("score", days_before * F.col("n_users") / (F.col("n_before") + days_before))
    best = Window.partitionBy("day").orderBy(F.desc("score"), "hashtag")
    return (scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("day", "rank", "hashtag", "n_users", "n_before", "score"))


def text_form(text: Column, least_words: int = 4) -> Column:
    """The text lower-cased, without links and mentions, and with single spaces; null below ``least_words`` words,
    since such texts are too common to tell copies from chance."""
    words = F.filter(F.split(F.lower(text), r"[ \t\n\x0B\f\r]+"),
                     lambda w: ~(w.startswith("http://") | w.startswith("https://") | w.startswith("@") | (w == "")))
    return F.when(F.size(words) >= least_words, F.array_join(words, " "))


def copied_posts(posts: DataFrame, least_words: int = 4) -> DataFrame:
    """Texts that at least two authors posted alike (see :func:`text_form`), with how many did and when."""
    forms = posts.select("id", "uid", "created_ts", text_form(F.col("text"), least_words).alias("text")).where("text is not null")
    return (forms.groupBy("text")
            .agg(F.count_distinct("uid").alias("n_users"), F.count_distinct("id").alias("n_posts"),
                 F.min("created_ts").alias("first_ts"), F.max("created_ts").alias("last_ts"))
            .where(F.col("n_users") >= 2))
