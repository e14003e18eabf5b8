"""Jobs on how posts spread: trending hashtags and copied texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import posts as P
from postpulse.operators import trends
from postpulse.plans.common import Tables


def trending_hashtags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each day's ``k`` hashtags used by far more authors than in the week before."""
    return trends.trending_hashtags(Tables(spark, tables_dir).scored_posts, k)


def copied_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English texts that several authors posted word for word, so campaigns are not taken for public mood."""
    return trends.copied_posts(P.clean_posts(Tables(spark, tables_dir).raw_posts))


TRENDING_HASHTAGS_SQL = """
WITH used AS (SELECT DATE '1970-01-01' + CAST(floor(created_ts / 86400000) AS INTEGER) AS day, uid,
                     unnest(hashtags) AS tag
              FROM scored_posts WHERE created_ts IS NOT NULL),
daily AS (SELECT day, lower(replace(tag, 'İ', 'i̇')) AS hashtag, count(DISTINCT uid) AS n_users
          FROM used WHERE tag IS NOT NULL GROUP BY ALL),
grown AS (SELECT d.day, d.hashtag, d.n_users, CAST(coalesce(sum(b.n_users), 0) AS BIGINT) AS n_before
          FROM daily d LEFT JOIN daily b ON b.hashtag = d.hashtag AND b.day BETWEEN d.day - 7 AND d.day - 1
          GROUP BY ALL)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY 7 * n_users / (n_before + 7) DESC, hashtag) AS INTEGER) AS rank,
       hashtag, n_users, n_before, 7 * n_users / (n_before + 7) AS score
FROM grown QUALIFY rank <= 10
"""

# The words of ``text`` by which copied texts are told.
TEXT_FORM_WORDS_SQL = """list_filter(regexp_split_to_array(lower(replace(text, 'İ', 'i̇')), '[ \\t\\n\\x0B\\f\\r]+'),
                                  lambda w: w <> '' AND NOT regexp_matches(w, '^(https?://|@)'))"""

COPIED_POSTS_SQL = f"""
WITH words AS (SELECT id, uid, created_ts, {TEXT_FORM_WORDS_SQL} AS words
               FROM ({P.CLEAN_POSTS_FROM_RAW_SQL}))
SELECT array_to_string(words, ' ') AS text, count(DISTINCT uid) AS n_users, count(DISTINCT id) AS n_posts,
       min(created_ts) AS first_ts, max(created_ts) AS last_ts
FROM words WHERE len(words) >= 4 GROUP BY 1 HAVING count(DISTINCT uid) >= 2
"""
