"""Lexicon scoring: the mean rating of the words of a post's text and bio.

Plan: text and bio tokens are labelled and exploded once, joined with the
lexicon (broadcast after a size check; a lexicon beyond the bound is joined by
shuffle instead), and averaged per post row. Every token
of a post sits in the same input partition, so the partial aggregate before the
only shuffle already collapses each post to one row; no join back to the posts
is needed, and repeated rows stay separate because each row carries its own key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions.fields import valid_id
from postpulse.functions.lookup import DEFAULT_BROADCAST_ROWS, broadcast_if_bounded
from postpulse.functions.text import word_tokens
from postpulse.schemas import SCORED_COLUMNS

_CARRIED = ["id", "uid", "user_followers", "user_friends", "user_favorited",
            "user_status_count", "user_tz", "created_ts", "hashtags"]


def tokenize_posts(posts: DataFrame) -> DataFrame:
    """``(id, text_tokens, bio_tokens)`` per post row, tokens in order with repeats."""
    return posts.select("id", word_tokens(F.col("text")).alias("text_tokens"),
                        word_tokens(F.col("user_desc")).alias("bio_tokens"))


def row_key(key: list[str] | None = None) -> F.Column:
    """What tells input rows apart, taken before any explode so that every token
    of a row shares it: the columns ``key``, or without them the row's place.

    A row's place only stays the same in a repeated task when the rows come
    straight from a table scan. Rows that went through a shuffle can arrive in
    another order, so they need ``key``."""
    own = F.struct(*key) if key else F.monotonically_increasing_id()
    return own.alias("row_key")


def match_tokens(posts: DataFrame, lexicon: DataFrame, carried: list[str],
                 max_lookup_rows: int | None = None, key: list[str] | None = None) -> DataFrame:
    """One row per lexicon match of a text or bio token: ``row_key``, the carried
    columns, ``in_text`` and ``rating``. ``row_key`` tells post rows apart (see :func:`row_key`)."""
    words = lexicon.select(F.col("word").alias("token"), "rating")
    words = broadcast_if_bounded(words, max_lookup_rows or DEFAULT_BROADCAST_ROWS)
    empty = F.array().cast(T.ArrayType(T.StringType()))
    text = F.coalesce(word_tokens(F.col("text")), empty)
    bio = F.coalesce(word_tokens(F.col("user_desc")), empty)
    keyed = posts.select(row_key(key), *carried, text.alias("text_tokens"), bio.alias("bio_tokens"))
    # Text tokens come first in the concatenation, so a token's position tells
    # which field it came from; no per-element lambda is needed.
    exploded = keyed.select("row_key", *carried, F.size("text_tokens").alias("n_text"),
                            F.posexplode(F.concat("text_tokens", "bio_tokens")).alias("pos", "token"))
    labelled = exploded.select("row_key", *carried, (F.col("pos") < F.col("n_text")).alias("in_text"), "token")
    return labelled.join(words, "token")


def score_posts(posts: DataFrame, lexicon: DataFrame, id_digits: int | None = 18,
                max_lookup_rows: int | None = None, key: list[str] | None = None) -> DataFrame:
    """Scored posts from clean posts, read from a table or told apart by the columns ``key``.

    ``tweet_rating`` is the mean lexicon rating over text tokens equal to a
    lexicon word, each occurrence counting; posts without a match are dropped.
    ``user_desc_rating`` is the same over bio tokens, null when none match.
    Only ids of exactly ``id_digits`` digits are kept (``None`` keeps all).
    """
    if id_digits is not None:
        posts = posts.where(valid_id(F.col("id"), id_digits))
    matched = match_tokens(posts, lexicon, _CARRIED, max_lookup_rows, key)
    scored = matched.groupBy("row_key", *_CARRIED).agg(
        F.avg(F.when(F.col("in_text"), F.col("rating"))).alias("tweet_rating"),
        F.avg(F.when(~F.col("in_text"), F.col("rating"))).alias("user_desc_rating"),
    )
    return scored.where(F.col("tweet_rating").isNotNull()).select(*SCORED_COLUMNS)


def word_hits(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per lexicon word that matched at least one text token: ``n_hits``
    (matching occurrences) and ``n_posts`` (post rows with at least one)."""
    words = broadcast_if_bounded(lexicon.select(F.col("word").alias("token"), "rating"))
    exploded = posts.select(row_key(), "text") \
        .select("row_key", F.explode(word_tokens(F.col("text"))).alias("token"))
    per_post = exploded.join(words, "token").groupBy("token", "rating", "row_key").count()
    return (per_post.groupBy("token", "rating")
            .agg(F.sum("count").alias("n_hits"), F.count("*").alias("n_posts"))
            .select(F.col("token").alias("word"), "rating", "n_hits", "n_posts"))


def unrated_tokens(posts: DataFrame, lexicon: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent text tokens that no lexicon word equals and that
    hold at least one letter, ranked by count then token."""
    words = broadcast_if_bounded(lexicon.select(F.col("word").alias("token")))
    tokens = posts.select(F.explode(word_tokens(F.col("text"))).alias("token")) \
        .where(F.col("token").rlike(r"\p{L}"))
    counts = tokens.join(words, "token", "left_anti").groupBy("token").agg(F.count("*").alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("token")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("n"), F.asc("token"))).alias("rank"),
                      "token", "n")


def suggested_ratings(posts: DataFrame, lexicon: DataFrame, min_posts: int = 10) -> DataFrame:
    """Ratings for words the lexicon lacks: the mean rating of the posts using them.

    Posts count where the lexicon rates at least one text token. A word needs a
    letter and ``min_posts`` such posts, each counting once however often it
    holds the word. The posts must come straight from a table (see :func:`row_key`).
    """
    words = broadcast_if_bounded(lexicon.select(F.col("word").alias("token"), "rating"))
    tokens = posts.select(row_key(), "text").select("row_key", F.explode(word_tokens(F.col("text"))).alias("token"))
    unrated = F.when(F.col("rating").isNull() & F.col("token").rlike(r"\p{L}"), F.col("token"))
    per_post = (tokens.join(words, "token", "left").groupBy("row_key")
                .agg(F.avg("rating").alias("post_rating"), F.collect_set(unrated).alias("unrated")))
    return (per_post.where(F.col("post_rating").isNotNull())
            .select("post_rating", F.explode("unrated").alias("token"))
            .groupBy("token").agg(F.count("*").alias("n_posts"), F.avg("post_rating").alias("rating"))
            .where(F.col("n_posts") >= min_posts))


def unmatchable_entries(lexicon: DataFrame) -> DataFrame:
    """Lexicon entries that tokenising can never produce, with the first reason:
    'empty', 'space', 'punctuation' (ASCII punctuation or control) or 'upper_case'."""
    w = F.col("word")
    reason = (F.when(w == "", "empty")
              .when(w.contains(" "), "space")
              .when(w.rlike(r"[\p{Punct}\p{Cntrl}]"), "punctuation")
              .when(F.lower(w) != w, "upper_case"))
    return lexicon.select("word", "rating", reason.alias("reason")).where(F.col("reason").isNotNull())


# Tokens in SQL: DuckDB's lower() maps U+0130 to a plain 'i', so it is first
# rewritten to its full lower-case form 'i' + U+0307, as Spark and Python do.
DUCKDB_TOKENS = ("list_filter(string_split(regexp_replace(lower(replace({col}, 'İ', 'i̇')), "
                 "'[[:punct:][:cntrl:]]', '', 'g'), ' '), lambda t: t <> '')")


def scored_posts_sql(clean_posts_sql: str, id_digits: int | None = 18) -> str:
    """DuckDB SQL scoring the rows of ``clean_posts_sql`` like :func:`score_posts`."""
    keep = f"WHERE CAST(id AS VARCHAR) SIMILAR TO '[0-9]{{{id_digits}}}'" if id_digits else ""
    return f"""
WITH posts AS (SELECT row_number() OVER () AS row_key, * FROM ({clean_posts_sql})
               {keep}),
tok AS (SELECT row_key, true AS in_text, unnest({DUCKDB_TOKENS.format(col='text')}) AS token FROM posts
        UNION ALL
        SELECT row_key, false, unnest({DUCKDB_TOKENS.format(col='user_desc')}) FROM posts),
r AS (SELECT row_key, avg(CASE WHEN in_text THEN rating END) AS tweet_rating,
             avg(CASE WHEN NOT in_text THEN rating END) AS user_desc_rating
      FROM tok JOIN lexicon ON tok.token = lexicon.word GROUP BY row_key)
SELECT id, uid, user_followers, user_friends, user_favorited, user_status_count, user_tz,
       created_ts, tweet_rating, user_desc_rating, hashtags
FROM posts JOIN r USING (row_key) WHERE tweet_rating IS NOT NULL
"""
