"""Clean English posts from raw posts: one ``where`` and one ``select``, no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.tags import nonempty


def resolved_text(truncated: Column | None = None) -> Column:
    """Full text: from ``extended_tweet`` when ``truncated`` is the text 'true',
    otherwise (false or missing) the top-level text. A truncated post without an
    extended body gives null."""
    truncated = F.col("truncated") if truncated is None else truncated
    return F.when(truncated == "true", F.col("extended_tweet.full_text")).otherwise(F.col("text"))


def resolved_tags(truncated: Column | None = None) -> Column:
    """Tag texts from the same body as :func:`resolved_text`, keeping case, order
    and repeats; an empty or missing list gives null."""
    truncated = F.col("truncated") if truncated is None else truncated
    tags = F.when(truncated == "true", F.col("extended_tweet.entities.hashtags.text")) \
        .otherwise(F.col("entities.hashtags.text"))
    return nonempty(tags)


def created_ms(timestamp_ms: Column | None = None) -> Column:
    """Creation time as epoch milliseconds; null when missing or not an integer."""
    timestamp_ms = F.col("timestamp_ms") if timestamp_ms is None else timestamp_ms
    return timestamp_ms.try_cast("bigint")


def english_posts(raw: DataFrame, lang: str = "en") -> DataFrame:
    """Rows whose language code is exactly ``lang`` (case-sensitive; null dropped)."""
    return raw.where(F.col("lang") == F.lit(lang))


def clean_posts(raw: DataFrame, lang: str = "en", keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean posts: author fields lifted out of ``user``, creation time typed,
    text and tags resolved. Repeated rows stay repeated. ``keep`` names extra
    columns carried in front."""
    return english_posts(raw, lang).select(
        *keep,
        F.col("id"),
        F.col("user.id").alias("uid"),
        F.col("user.followers_count").alias("user_followers"),
        F.col("user.friends_count").alias("user_friends"),
        F.col("user.favourites_count").alias("user_favorited"),
        F.col("user.statuses_count").alias("user_status_count"),
        F.col("user.time_zone").alias("user_tz"),
        created_ms().alias("created_ts"),
        F.col("user.description").alias("user_desc"),
        resolved_text().alias("text"),
        resolved_tags().alias("hashtags"),
    )


CLEAN_POSTS_FROM_RAW_SQL = """
SELECT id, "user".id AS uid, "user".followers_count AS user_followers,
       "user".friends_count AS user_friends, "user".favourites_count AS user_favorited,
       "user".statuses_count AS user_status_count, "user".time_zone AS user_tz,
       TRY_CAST(timestamp_ms AS BIGINT) AS created_ts, "user".description AS user_desc,
       CASE WHEN truncated = 'true' THEN extended_tweet.full_text ELSE text END AS text,
       CASE WHEN len(CASE WHEN truncated = 'true' THEN extended_tweet.entities.hashtags
                          ELSE entities.hashtags END) > 0
            THEN list_transform(CASE WHEN truncated = 'true' THEN extended_tweet.entities.hashtags
                                     ELSE entities.hashtags END, lambda h: h.text) END AS hashtags
FROM raw_posts WHERE lang = 'en'
"""
