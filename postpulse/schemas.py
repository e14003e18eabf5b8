"""Schemas of the post tables as they move through the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

HASHTAG_LIST = T.ArrayType(T.StructType([T.StructField("text", T.StringType())]))

# A post as delivered by the stream: the fields the jobs use, typed once.
RAW_POST = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("timestamp_ms", T.StringType()),
    T.StructField("truncated", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("entities", T.StructType([T.StructField("hashtags", HASHTAG_LIST)])),
    T.StructField("extended_tweet", T.StructType([
        T.StructField("full_text", T.StringType()),
        T.StructField("entities", T.StructType([T.StructField("hashtags", HASHTAG_LIST)])),
    ])),
    T.StructField("user", T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("description", T.StringType()),
        T.StructField("followers_count", T.IntegerType()),
        T.StructField("friends_count", T.IntegerType()),
        T.StructField("favourites_count", T.IntegerType()),
        T.StructField("statuses_count", T.IntegerType()),
        T.StructField("time_zone", T.StringType()),
    ])),
])

CLEAN_POST = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("uid", T.LongType()),
    T.StructField("user_followers", T.IntegerType()),
    T.StructField("user_friends", T.IntegerType()),
    T.StructField("user_favorited", T.IntegerType()),
    T.StructField("user_status_count", T.IntegerType()),
    T.StructField("user_tz", T.StringType()),
    T.StructField("created_ts", T.LongType()),
    T.StructField("user_desc", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
])

SCORED_POST = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("uid", T.LongType()),
    T.StructField("user_followers", T.IntegerType()),
    T.StructField("user_friends", T.IntegerType()),
    T.StructField("user_favorited", T.IntegerType()),
    T.StructField("user_status_count", T.IntegerType()),
    T.StructField("user_tz", T.StringType()),
    T.StructField("created_ts", T.LongType()),
    T.StructField("tweet_rating", T.DoubleType()),
    T.StructField("user_desc_rating", T.DoubleType()),
    T.StructField("hashtags", T.ArrayType(T.StringType())),
])

CLEAN_COLUMNS = CLEAN_POST.fieldNames()
SCORED_COLUMNS = SCORED_POST.fieldNames()

LEXICON = "word STRING, rating INT"
VALENCES = "word STRING, valence DOUBLE"
REGIONS = "id INT, name STRING"
ZONE_MAP = "tz STRING, region_id INT"

USER_PROFILE = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("followers", T.DoubleType()),
    T.StructField("friends", T.DoubleType()),
    T.StructField("favorited", T.DoubleType()),
    T.StructField("status_count", T.DoubleType()),
    T.StructField("region_id", T.IntegerType()),
    T.StructField("tweet_rating", T.DoubleType()),
    T.StructField("user_desc_rating", T.DoubleType()),
    T.StructField("count", T.LongType()),
])
