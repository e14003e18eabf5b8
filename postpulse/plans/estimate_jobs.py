"""Estimate jobs over stored scored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import estimates as E
from postpulse.plans.common import Tables


def approx_distinct_users_by_hashtag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per hashtag and month."""
    return E.distinct_users_by_hashtag(Tables(spark, tables_dir).scored_posts)


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of post sentiment per region and month."""
    t = Tables(spark, tables_dir)
    return E.rating_quantiles(t.scored_posts, t.zone_regions, t.us_regions)


def approx_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most used hashtags per month."""
    return E.top_hashtags(Tables(spark, tables_dir).scored_posts)


_MONTH = "CAST(month(epoch_ms(created_ts)) AS INTEGER)"

# Exact values the estimates approximate: distinct authors, and the ratings at
# ranks ceil(0.5 n) and ceil(0.9 n).
EXACT_DISTINCT_USERS_BY_HASHTAG_SQL = f"""
SELECT lower(replace(tag, 'İ', 'i̇')) AS hashtag, month, count(DISTINCT uid) AS n_users_est
FROM (SELECT uid, {_MONTH} AS month, unnest(hashtags) AS tag FROM scored_posts) GROUP BY ALL
"""

EXACT_RATING_QUANTILES_SQL = f"""
SELECT month, region_id, count(*) AS n,
       list_sort(list(tweet_rating))[CAST(ceil(0.5 * count(*)) AS BIGINT)] AS p50,
       list_sort(list(tweet_rating))[CAST(ceil(0.9 * count(*)) AS BIGINT)] AS p90
FROM (SELECT {_MONTH} AS month, z.region_id, tweet_rating
      FROM scored_posts s JOIN zone_regions z ON s.user_tz = z.tz JOIN us_regions r ON r.id = z.region_id
      WHERE tweet_rating IS NOT NULL)
GROUP BY ALL
"""

APPROX_TOP_HASHTAGS_SQL = f"""
WITH c AS (SELECT month, hashtag, count(*) AS count_est
           FROM (SELECT {_MONTH} AS month, lower(replace(tag, 'İ', 'i̇')) AS hashtag
                 FROM (SELECT created_ts, unnest(hashtags) AS tag FROM scored_posts))
           GROUP BY month, hashtag),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY count_est DESC, hashtag) AS rank FROM c)
SELECT month, CAST(rank AS INTEGER) AS rank, hashtag, count_est FROM r WHERE rank <= 20
"""
