"""Jobs from raw posts and stored scored posts to scored posts and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.calendar import utc_month
from postpulse.functions.fields import valid_id
from postpulse.functions.lookup import broadcast_if_bounded
from postpulse.operators import posts as P
from postpulse.operators import profiles as U
from postpulse.operators import reports as R
from postpulse.operators import scoring as S
from postpulse.plans.common import Tables, store
from postpulse.schemas import CLEAN_COLUMNS, SCORED_COLUMNS
from postpulse.sources.sinks import delimited_line, write_delimited, write_text_lines
from postpulse.sources.text import read_features, read_report
from postpulse.storage import run_folder


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", utc_month(F.col("created_ts")))


def clean_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean English posts from parsed raw posts, stored partitioned by UTC month."""
    t = Tables(spark, tables_dir)
    stored = store(spark, _with_month(P.clean_posts(t.raw_posts)), "clean_posts", ["month"])
    return stored.select(*CLEAN_COLUMNS)


def tokenize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text and bio word tokens of each clean post, as the lexicon scorer sees them."""
    return S.tokenize_posts(P.clean_posts(Tables(spark, tables_dir).raw_posts))


def score_raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw posts to scored posts: clean English posts, lexicon ratings of text and
    bio, 18-digit ids; stored partitioned by UTC month."""
    t = Tables(spark, tables_dir)
    scored = S.score_posts(P.clean_posts(t.raw_posts), t.lexicon)
    return store(spark, _with_month(scored), "scored_posts", ["month"]).select(*SCORED_COLUMNS)


def export_scored_posts_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored posts written as ``;``-separated text lines, the format report
    scripts load; returns ``(id, line)``, one row per post even where a label holds a line break."""
    scored = Tables(spark, tables_dir).scored_posts.select(*SCORED_COLUMNS)
    path = run_folder(spark, "scored_text")
    lines = scored.select("id", delimited_line(scored, ";").alias("line"))
    write_text_lines(lines.select("line"), path)
    return lines


def invalid_id_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean English posts whose id is not exactly 18 digits, which scoring drops."""
    clean = P.clean_posts(Tables(spark, tables_dir).raw_posts)
    return (clean.where(~valid_id(F.col("id")))
            .select("id", "uid", F.length(F.abs(F.col("id")).cast("string")).alias("n_digits"), "created_ts"))


def lexicon_word_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lexicon words drive text scores: matching occurrences and posts per word."""
    t = Tables(spark, tables_dir)
    return S.word_hits(P.clean_posts(t.raw_posts), t.lexicon)


def top_unrated_tokens(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The most frequent text tokens the lexicon does not rate."""
    t = Tables(spark, tables_dir)
    return S.unrated_tokens(P.clean_posts(t.raw_posts), t.lexicon, k)


def suggest_word_ratings(spark: SparkSession, tables_dir: str, min_posts: int = 10) -> DataFrame:
    """Ratings for words the lexicon lacks, from the sentiment of the clean posts that use them."""
    t = Tables(spark, tables_dir)
    return S.suggested_ratings(P.clean_posts(t.raw_posts), t.lexicon, min_posts)


def unmatchable_lexicon_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon entries that can never match a token."""
    return S.unmatchable_entries(Tables(spark, tables_dir).lexicon)


def hashtag_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag x month x region sentiment report from scored posts, stored with its schema."""
    t = Tables(spark, tables_dir)
    return store(spark, R.hashtag_sentiment(t.scored_posts, t.zone_regions, t.us_regions), "hashtag_report")


def hashtag_year_month_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag sentiment per UTC year, month and region."""
    t = Tables(spark, tables_dir)
    return R.hashtag_year_month_sentiment(t.scored_posts, t.zone_regions, t.us_regions)


def topic_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly regional sentiment of the fixed topic list, one stored report per topic."""
    t = Tables(spark, tables_dir)
    return store(spark, R.topic_sentiment(t.scored_posts, t.zone_regions, t.us_regions),
                 "topic_reports", ["topic"]).select("topic", "month", "region_id", "region_name", "rating", "count")


def search_hashtag(spark: SparkSession, tables_dir: str, hashtag: str = "bitcoin") -> DataFrame:
    """Look one hashtag up in the stored hashtag report."""
    return R.search_hashtag(hashtag_sentiment(spark, tables_dir), hashtag)


def search_stored_report(spark: SparkSession, report_path: str, hashtag: str = "bitcoin") -> DataFrame:
    """Look one hashtag up in a hashtag report stored earlier at ``report_path``."""
    return R.search_hashtag(read_report(spark, report_path), hashtag)


def hashtag_counts(spark: SparkSession, tables_dir: str, above: int = 100) -> DataFrame:
    """Hashtags used more than ``above`` times, most frequent first."""
    return R.hashtag_counts(Tables(spark, tables_dir).scored_posts, above)


def timezone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored posts per raw time-zone label."""
    return R.timezone_counts(Tables(spark, tables_dir).scored_posts)


def user_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored posts per author, most active first."""
    return R.user_counts(Tables(spark, tables_dir).scored_posts)


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-author feature rows, stored as CSV with a header for the models."""
    t = Tables(spark, tables_dir)
    profiles = U.user_profiles(t.scored_posts, t.zone_regions)
    path = run_folder(spark, "user_profiles")
    write_delimited(profiles, path, ",", header=True)
    return read_features(spark, path, mode="FAILFAST")


def unmapped_timezones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-zone labels of scored posts that cannot be placed in a US region."""
    t = Tables(spark, tables_dir)
    return R.unmapped_timezones(t.scored_posts, t.zone_regions, t.us_regions)


def region_month_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment per month and region over all placed posts."""
    t = Tables(spark, tables_dir)
    return R.region_month_sentiment(t.scored_posts, t.zone_regions, t.us_regions)


def untagged_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment per month and region of placed posts without hashtags."""
    t = Tables(spark, tables_dir)
    return R.region_month_sentiment(t.scored_posts, t.zone_regions, t.us_regions, untagged_only=True)


def hashtag_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-to-month rating change of each hashtag in each region."""
    t = Tables(spark, tables_dir)
    return R.hashtag_rating_trend(R.hashtag_sentiment(t.scored_posts, t.zone_regions, t.us_regions))


def user_month_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, distinct hashtags and mean sentiment per author and month."""
    return R.user_month_activity(Tables(spark, tables_dir).scored_posts)


def hashtag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts holding each pair of different hashtags."""
    return R.hashtag_cooccurrence(Tables(spark, tables_dir).scored_posts)


def language_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw posts and authors per language and month."""
    return R.language_counts(Tables(spark, tables_dir).raw_posts)


def lexicon_polarity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sums of negative and non-negative text ratings of scored posts."""
    return R.polarity_totals(Tables(spark, tables_dir).scored_posts, "tweet_rating")


def zone_map_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone map entries without a region, and regions without a zone label."""
    t = Tables(spark, tables_dir)
    return R.zone_map_gaps(t.zone_regions, t.us_regions)


def user_region_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors placed in more than one region."""
    t = Tables(spark, tables_dir)
    return U.user_region_conflicts(t.scored_posts, t.zone_regions)


def author_top_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each author's three most used hashtags and the share of their posts carrying each."""
    return U.author_top_hashtags(Tables(spark, tables_dir).scored_posts)


def user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample deviation of authors' mean text rating over all profiles."""
    t = Tables(spark, tables_dir)
    return U.user_rating_stats(U.user_profiles(t.scored_posts, t.zone_regions))


def raw_posts_hashtag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw posts to the hashtag report in one job, storing scored posts by month
    and then the report."""
    t = Tables(spark, tables_dir)
    scored = score_raw_posts(spark, tables_dir)
    return store(spark, R.hashtag_sentiment(scored, t.zone_regions, t.us_regions), "hashtag_report")


def raw_posts_user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw posts to per-author profiles: score, place by time zone, aggregate; stored."""
    t = Tables(spark, tables_dir)
    scored = S.score_posts(P.clean_posts(t.raw_posts), t.lexicon)
    return store(spark, U.user_profiles(scored, t.zone_regions), "user_profiles")


def row_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows kept by each stage of the raw-to-report chain.

    Stages 3-7 come from one pass over the posts that have a text match, with
    conditional counts; the id filter is applied as a stage, not up front.
    """
    t = Tables(spark, tables_dir)
    raw = t.raw_posts
    first = raw.agg(F.count("*").alias("raw"), F.count(F.when(F.col("lang") == "en", 1)).alias("english"))
    scored = S.score_posts(P.clean_posts(raw), t.lexicon, id_digits=None)
    zones = R.region_lookup(t.zone_regions).withColumnRenamed("region_id", "zone_region")
    regions = t.us_regions.select(F.col("id").alias("zone_region"), F.lit(True).alias("named"))
    flags = (scored.join(broadcast_if_bounded(zones), "user_tz", "left")
             .join(broadcast_if_bounded(regions), "zone_region", "left")
             .select(valid_id(F.col("id")).alias("ok_id"), F.col("zone_region").isNotNull().alias("zoned"),
                     F.col("named").isNotNull().alias("named"),
                     (F.coalesce(F.size("hashtags"), F.lit(0)) > 0).alias("tagged")))
    c1 = F.col("ok_id")
    c2 = c1 & F.col("zoned")
    c3 = c2 & F.col("named")
    c4 = c3 & F.col("tagged")
    rest = flags.agg(F.count("*").alias("scored"), F.count(F.when(c1, 1)).alias("valid_id"),
                     F.count(F.when(c2, 1)).alias("mapped_zone"), F.count(F.when(c3, 1)).alias("named_region"),
                     F.count(F.when(c4, 1)).alias("tagged"))
    return _stage_rows(first, ["raw", "english"], 1).unionByName(
        _stage_rows(rest, ["scored", "valid_id", "mapped_zone", "named_region", "tagged"], 3))


def _stage_rows(counts: DataFrame, stages: list[str], first_no: int) -> DataFrame:
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(first_no + i).alias("stage_no"), F.lit(s).alias("stage"), F.col(s).cast("long").alias("n_rows"))
        for i, s in enumerate(stages)])))


# Expected-result SQL (DuckDB, tables registered as views under their names) stating
# what each job returns. Lower-casing rewrites U+0130 first, because DuckDB maps
# it to a plain 'i' while Spark, like Python, gives 'i' + U+0307.

def _lower_sql(expr: str) -> str:
    return f"lower(replace({expr}, 'İ', 'i̇'))"


def _month_sql(expr: str) -> str:
    return f"CAST(month(epoch_ms({expr})) AS INTEGER)"


_PLACED_SQL = """(SELECT s.*, z.region_id, r.name AS region_name
   FROM scored_posts s JOIN zone_regions z ON s.user_tz = z.tz JOIN us_regions r ON r.id = z.region_id)"""

CLEAN_POSTS_SQL = P.CLEAN_POSTS_FROM_RAW_SQL

SCORE_RAW_POSTS_SQL = S.scored_posts_sql(P.CLEAN_POSTS_FROM_RAW_SQL)

TOKENIZE_POSTS_SQL = f"""
SELECT id, {S.DUCKDB_TOKENS.format(col='text')} AS text_tokens,
       {S.DUCKDB_TOKENS.format(col='user_desc')} AS bio_tokens
FROM ({P.CLEAN_POSTS_FROM_RAW_SQL})
"""

INVALID_ID_POSTS_SQL = f"""
SELECT id, uid, CAST(length(CAST(abs(id) AS VARCHAR)) AS INTEGER) AS n_digits, created_ts
FROM ({P.CLEAN_POSTS_FROM_RAW_SQL})
WHERE NOT (CAST(id AS VARCHAR) SIMILAR TO '[0-9]{{18}}')
"""

LEXICON_WORD_HITS_SQL = f"""
WITH posts AS (SELECT row_number() OVER () AS row_key, text FROM ({P.CLEAN_POSTS_FROM_RAW_SQL})),
tok AS (SELECT row_key, unnest({S.DUCKDB_TOKENS.format(col='text')}) AS token FROM posts)
SELECT word, rating, count(*) AS n_hits, count(DISTINCT row_key) AS n_posts
FROM tok JOIN lexicon ON tok.token = lexicon.word GROUP BY word, rating
"""

TOP_UNRATED_TOKENS_SQL = f"""
WITH tok AS (SELECT unnest({S.DUCKDB_TOKENS.format(col='text')}) AS token FROM ({P.CLEAN_POSTS_FROM_RAW_SQL})),
c AS (SELECT token, count(*) AS n FROM tok
      WHERE token NOT IN (SELECT word FROM lexicon) AND regexp_matches(token, '\\p{{L}}')
      GROUP BY token)
SELECT CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER) AS rank, token, n
FROM c ORDER BY n DESC, token LIMIT 100
"""

SUGGEST_WORD_RATINGS_SQL = f"""
WITH posts AS (SELECT row_number() OVER () AS row_key, text FROM ({P.CLEAN_POSTS_FROM_RAW_SQL})),
tok AS (SELECT row_key, unnest({S.DUCKDB_TOKENS.format(col='text')}) AS token FROM posts),
rated AS (SELECT row_key, avg(rating) AS post_rating FROM tok JOIN lexicon ON token = word GROUP BY row_key)
SELECT token, count(*) AS n_posts, avg(post_rating) AS rating
FROM (SELECT DISTINCT row_key, token FROM tok) JOIN rated USING (row_key)
WHERE token NOT IN (SELECT word FROM lexicon) AND regexp_matches(token, '\\p{{L}}')
GROUP BY token HAVING count(*) >= 10
"""

UNMATCHABLE_LEXICON_ENTRIES_SQL = """
SELECT word, rating,
       CASE WHEN word = '' THEN 'empty' WHEN contains(word, ' ') THEN 'space'
            WHEN regexp_matches(word, '[[:punct:][:cntrl:]]') THEN 'punctuation'
            WHEN lower(replace(word, 'İ', 'i̇')) <> word THEN 'upper_case' END AS reason
FROM lexicon
WHERE word = '' OR contains(word, ' ') OR regexp_matches(word, '[[:punct:][:cntrl:]]')
   OR lower(replace(word, 'İ', 'i̇')) <> word
"""

HASHTAG_SENTIMENT_SQL = f"""
SELECT {_lower_sql('tag')} AS hashtag, month, region_id, region_name,
       avg(tweet_rating) AS rating, count(*) AS count
FROM (SELECT unnest(hashtags) AS tag, {_month_sql('created_ts')} AS month, region_id, region_name, tweet_rating
      FROM {_PLACED_SQL})
GROUP BY ALL
"""

TOPIC_SENTIMENT_SQL = f"""
SELECT topic, month, region_id, region_name, avg(tweet_rating) AS rating, count(*) AS count
FROM (SELECT {_lower_sql("trim(tag, ' ')")} AS topic, month, region_id, region_name, tweet_rating
      FROM (SELECT unnest(hashtags) AS tag, {_month_sql('created_ts')} AS month, region_id, region_name,
                   tweet_rating FROM {_PLACED_SQL}))
WHERE topic IN ('bitcoin', 'etherium', 'maga', 'netneutrality', 'trump')
GROUP BY ALL
"""

SEARCH_HASHTAG_SQL = f"""
SELECT hashtag, month, region_name, rating, count FROM ({HASHTAG_SENTIMENT_SQL})
WHERE hashtag = 'bitcoin' ORDER BY month NULLS FIRST, region_name
"""

HASHTAG_COUNTS_SQL = f"""
SELECT {_lower_sql('tag')} AS hashtag, count(*) AS count
FROM (SELECT unnest(hashtags) AS tag FROM scored_posts)
GROUP BY 1 HAVING count(*) > 100 ORDER BY count DESC, hashtag
"""

TIMEZONE_COUNTS_SQL = "SELECT user_tz AS tz, count(*) AS cnt FROM scored_posts GROUP BY user_tz"

USER_COUNTS_SQL = "SELECT uid, count(*) AS count FROM scored_posts GROUP BY uid ORDER BY count DESC, uid"

USER_PROFILES_SQL = """
SELECT uid, avg(user_followers) AS followers, avg(user_friends) AS friends,
       avg(user_favorited) AS favorited, avg(user_status_count) AS status_count,
       min(region_id) AS region_id, avg(tweet_rating) AS tweet_rating,
       avg(user_desc_rating) AS user_desc_rating, count(*) AS count
FROM scored_posts s JOIN zone_regions z ON s.user_tz = z.tz
GROUP BY uid
"""

UNMAPPED_TIMEZONES_SQL = """
SELECT tz, reason, count(*) AS n_posts, count(DISTINCT uid) AS n_users
FROM (SELECT s.user_tz AS tz, s.uid,
             CASE WHEN s.user_tz IS NULL THEN 'null' WHEN z.tz IS NULL THEN 'no_zone'
                  WHEN r.id IS NULL THEN 'no_region' END AS reason
      FROM scored_posts s LEFT JOIN zone_regions z ON s.user_tz = z.tz
      LEFT JOIN us_regions r ON r.id = z.region_id)
WHERE reason IS NOT NULL GROUP BY tz, reason
"""

REGION_MONTH_SENTIMENT_SQL = f"""
SELECT {_month_sql('created_ts')} AS month, region_id, region_name, avg(tweet_rating) AS rating, count(*) AS count
FROM {_PLACED_SQL} GROUP BY ALL
"""

UNTAGGED_SENTIMENT_SQL = f"""
SELECT {_month_sql('created_ts')} AS month, region_id, region_name, avg(tweet_rating) AS rating, count(*) AS count
FROM {_PLACED_SQL} WHERE hashtags IS NULL OR len(hashtags) = 0 GROUP BY ALL
"""

HASHTAG_RATING_TREND_SQL = f"""
SELECT hashtag, region_id, month, rating,
       lag(month) OVER w AS prev_month, lag(rating) OVER w AS prev_rating,
       rating - lag(rating) OVER w AS change
FROM ({HASHTAG_SENTIMENT_SQL}) WHERE month IS NOT NULL
WINDOW w AS (PARTITION BY hashtag, region_id ORDER BY month)
"""

USER_MONTH_ACTIVITY_SQL = f"""
WITH p AS (SELECT uid, {_month_sql('created_ts')} AS month, tweet_rating, hashtags FROM scored_posts),
t AS (SELECT uid, month, count(DISTINCT {_lower_sql('tag')}) AS n_tags
      FROM (SELECT uid, month, unnest(hashtags) AS tag FROM p) WHERE tag IS NOT NULL GROUP BY ALL),
s AS (SELECT uid, month, count(*) AS n_posts, avg(tweet_rating) AS rating FROM p GROUP BY ALL)
SELECT s.uid, s.month, s.n_posts, coalesce(t.n_tags, 0) AS n_tags, s.rating
FROM s LEFT JOIN t ON s.uid = t.uid AND s.month IS NOT DISTINCT FROM t.month
"""

HASHTAG_COOCCURRENCE_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS k, hashtags FROM scored_posts),
t AS (SELECT DISTINCT k, {_lower_sql('tag')} AS tag FROM (SELECT k, unnest(hashtags) AS tag FROM p)
      WHERE tag IS NOT NULL)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_posts
FROM t a JOIN t b ON a.k = b.k AND a.tag < b.tag GROUP BY ALL
"""

LANGUAGE_COUNTS_SQL = f"""
SELECT lang, {_month_sql('TRY_CAST(timestamp_ms AS BIGINT)')} AS month, count(*) AS n_posts,
       count(DISTINCT "user".id) AS n_users
FROM raw_posts GROUP BY ALL
"""

LEXICON_POLARITY_TOTALS_SQL = """
SELECT count(tweet_rating) AS n,
       coalesce(sum(tweet_rating) FILTER (WHERE tweet_rating < 0), 0.0) AS total_neg,
       coalesce(sum(tweet_rating) FILTER (WHERE tweet_rating >= 0), 0.0) AS total_pos
FROM scored_posts
"""

ZONE_MAP_GAPS_SQL = """
SELECT 'zone_without_region' AS kind, tz, region_id, CAST(NULL AS VARCHAR) AS name
FROM zone_regions WHERE region_id NOT IN (SELECT id FROM us_regions)
UNION ALL
SELECT 'region_without_zone', NULL, id, name FROM us_regions
WHERE id NOT IN (SELECT region_id FROM zone_regions)
"""

USER_REGION_CONFLICTS_SQL = """
WITH c AS (SELECT uid, region_id, count(*) AS n FROM scored_posts s JOIN zone_regions z ON s.user_tz = z.tz
           GROUP BY ALL)
SELECT uid, count(*) AS n_regions, min(region_id) AS min_region,
       arg_max(region_id, n * 1000000 - region_id) AS top_region, max(n) / sum(n) AS top_share
FROM c GROUP BY uid HAVING count(*) >= 2
"""

USER_RATING_STATS_SQL = f"""
SELECT count(tweet_rating) AS n_users, avg(tweet_rating) AS mean_rating, stddev_samp(tweet_rating) AS std_rating
FROM ({USER_PROFILES_SQL})
"""

RAW_POSTS_HASHTAG_REPORT_SQL = HASHTAG_SENTIMENT_SQL.replace(
    "FROM scored_posts s", f"FROM ({SCORE_RAW_POSTS_SQL}) s")

RAW_POSTS_USER_PROFILES_SQL = USER_PROFILES_SQL.replace(
    "FROM scored_posts s", f"FROM ({SCORE_RAW_POSTS_SQL}) s")

ROW_LOSS_REPORT_SQL = f"""
WITH s AS ({S.scored_posts_sql(P.CLEAN_POSTS_FROM_RAW_SQL, id_digits=None)}),
f AS (SELECT CAST(s.id AS VARCHAR) SIMILAR TO '[0-9]{{18}}' AS ok_id, z.region_id IS NOT NULL AS zoned,
             r.id IS NOT NULL AS named, coalesce(len(hashtags), 0) > 0 AS tagged
      FROM s LEFT JOIN zone_regions z ON s.user_tz = z.tz LEFT JOIN us_regions r ON r.id = z.region_id),
c AS (SELECT (SELECT count(*) FROM raw_posts) AS raw,
             (SELECT count(*) FROM raw_posts WHERE lang = 'en') AS english,
             count(*) AS scored, count(*) FILTER (WHERE ok_id) AS valid_id,
             count(*) FILTER (WHERE ok_id AND zoned) AS mapped_zone,
             count(*) FILTER (WHERE ok_id AND zoned AND named) AS named_region,
             count(*) FILTER (WHERE ok_id AND zoned AND named AND tagged) AS tagged FROM f)
SELECT * FROM (VALUES (1, 'raw'), (2, 'english'), (3, 'scored'), (4, 'valid_id'), (5, 'mapped_zone'),
                      (6, 'named_region'), (7, 'tagged')) AS v(stage_no, stage)
CROSS JOIN LATERAL (SELECT CASE v.stage WHEN 'raw' THEN raw WHEN 'english' THEN english WHEN 'scored' THEN scored
                               WHEN 'valid_id' THEN valid_id WHEN 'mapped_zone' THEN mapped_zone
                               WHEN 'named_region' THEN named_region ELSE tagged END AS n_rows FROM c)
"""

HASHTAG_YEAR_MONTH_SENTIMENT_SQL = f"""
SELECT {_lower_sql('tag')} AS hashtag, year, month, region_id, region_name,
       avg(tweet_rating) AS rating, count(*) AS count
FROM (SELECT unnest(hashtags) AS tag, CAST(year(epoch_ms(created_ts)) AS INTEGER) AS year,
             {_month_sql('created_ts')} AS month, region_id, region_name, tweet_rating
      FROM {_PLACED_SQL})
GROUP BY ALL
"""

AUTHOR_TOP_HASHTAGS_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS k, uid, hashtags FROM scored_posts),
t AS (SELECT DISTINCT k, uid, {_lower_sql('tag')} AS hashtag
      FROM (SELECT k, uid, unnest(hashtags) AS tag FROM p) WHERE tag IS NOT NULL),
c AS (SELECT uid, hashtag, count(*) AS n_posts FROM t GROUP BY uid, hashtag),
r AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY n_posts DESC, hashtag) AS rank FROM c),
a AS (SELECT uid, count(*) AS n FROM scored_posts GROUP BY uid)
SELECT r.uid, CAST(rank AS INTEGER) AS rank, hashtag, n_posts, n_posts / a.n AS share
FROM r JOIN a USING (uid) WHERE rank <= 3
"""
