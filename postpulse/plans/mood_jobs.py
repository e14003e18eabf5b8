"""Jobs on how far sentiment can be trusted: public mood from archive lines, and intervals for hashtag ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import archive as A
from postpulse.operators import intervals
from postpulse.operators import mood
from postpulse.operators import scoring as S
from postpulse.plans import scoring_jobs as SJ
from postpulse.plans.common import Tables, store
from postpulse.plans.trend_jobs import TEXT_FORM_WORDS_SQL
from postpulse.plans.withdraw_jobs import WITHDRAW_DELETED_POSTS_SQL
from postpulse.storage import ensure_checkpoint_dir


def mood_from_lines(spark: SparkSession, lines: DataFrame, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Each region's monthly public mood from any archive lines, and the posts that each exclusion removed.

    Clean posts, scored posts and both reports are stored. The lexicon and
    regions are those of ``tables_dir``.
    """
    t = Tables(spark, tables_dir)
    clean = store(spark, A.clean_posts_from_lines(lines), "clean_posts")
    marked = store(spark, mood.mark_excluded(clean, A.deleted_ids(lines)), "marked_posts")
    removed = store(spark, marked.where("excluded is not null").groupBy("excluded").count(), "excluded_posts")
    scored = store(spark, S.score_posts(marked.where("excluded is null").drop("excluded"), t.lexicon), "scored_posts")
    return store(spark, mood.public_mood(scored, t.zone_regions, t.us_regions), "public_mood"), removed


def archive_public_mood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each region's monthly mood, in which every author weighs the same and deleted or copied posts do not count."""
    return mood_from_lines(spark, Tables(spark, tables_dir).post_lines, tables_dir)[0]


def hashtag_sentiment_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hashtag report's ratings with their 95% intervals, had other authors been met."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, tables_dir)
    return intervals.hashtag_intervals(t.scored_posts, t.zone_regions, t.us_regions)


_COUNTED_SQL = f"""
WITH present AS (SELECT row_number() OVER () AS row_no, * FROM ({WITHDRAW_DELETED_POSTS_SQL}) WHERE uid IS NOT NULL),
forms AS (SELECT row_no, uid, array_to_string(words, ' ') AS form
          FROM (SELECT row_no, uid, {TEXT_FORM_WORDS_SQL} AS words FROM present) WHERE len(words) >= 4),
copied AS (SELECT form FROM forms GROUP BY form HAVING count(DISTINCT uid) >= 2)
SELECT * EXCLUDE (row_no) FROM present WHERE row_no NOT IN (SELECT row_no FROM forms JOIN copied USING (form))
"""

ARCHIVE_PUBLIC_MOOD_SQL = f"""
WITH authors AS (SELECT {SJ._month_sql('created_ts')} AS month, region_id, region_name, uid, avg(tweet_rating) AS mean, count(*) AS posts
                 FROM {SJ._PLACED_SQL.replace('scored_posts', f'({S.scored_posts_sql(_COUNTED_SQL)})')} GROUP BY ALL)
SELECT month, region_id, region_name, avg(mean) AS rating, count(*) AS n_users, CAST(sum(posts) AS BIGINT) AS n_posts
FROM authors GROUP BY ALL
"""
