"""Estimated distinct counts, quantiles and top hashtags.

Each estimate is a mergeable aggregate, so partial results are combined inside
every map task and only small sketches cross the network, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.functions.calendar import utc_month
from postpulse.operators.reports import place_posts, tag_occurrences

# Relative standard deviation of the distinct-count sketch; 1% keeps counts of
# a hundred within one or two of the truth and large counts within a few percent.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def distinct_users_by_hashtag(scored: DataFrame, rsd: float = DISTINCT_RSD, method: str = "exact") -> DataFrame:
    """Distinct authors per lower-cased hashtag and UTC month.

    ``method='exact'`` counts in two phases (distinct (tag, month, author)
    triples, then counts). ``method='sketch'`` estimates by HyperLogLog++; each
    group and task shuffles a full-size sketch, which pays only where most tags
    have many thousands of authors.
    """
    occ = tag_occurrences(scored.withColumn("month", utc_month(F.col("created_ts"))), "uid", "month")
    if method == "exact":
        return (occ.select("hashtag", "month", "uid").distinct()
                .groupBy("hashtag", "month").agg(F.count("uid").alias("n_users_est")))
    if method != "sketch":
        raise ValueError(f"unknown method: {method!r}")
    return (occ.groupBy("hashtag", "month")
            .agg(F.approx_count_distinct("uid", rsd).alias("n_users_est")))


def rating_quantiles(scored: DataFrame, zone_regions: DataFrame, us_regions: DataFrame,
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median and 90th percentile of post ratings per UTC month and
    region, over placed posts with a rating; each is a rating that occurs."""
    placed = place_posts(scored.where(F.col("tweet_rating").isNotNull()), zone_regions, us_regions)
    q = F.percentile_approx("tweet_rating", [0.5, 0.9], accuracy)
    return (placed.groupBy(utc_month(F.col("created_ts")).alias("month"), "region_id")
            .agg(F.count("*").alias("n"), q.alias("q"))
            .select("month", "region_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def top_hashtags(scored: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most used lower-cased hashtags per UTC month with their counts,
    ties broken by tag. The rank filter lets Spark keep only each partition's
    top ``k`` per month before the shuffle, so no month's tags meet in one task."""
    occ = tag_occurrences(scored.withColumn("month", utc_month(F.col("created_ts"))), "month")
    counts = occ.groupBy("month", "hashtag").agg(F.count("*").alias("count_est"))
    w = Window.partitionBy("month").orderBy(F.desc("count_est"), F.asc("hashtag"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("month", "rank", "hashtag", "count_est"))
