"""Repeated deliveries: finding them, collapsing them and merging by key.

Every choice of "the best row per key" is an aggregate (``max_by``) rather than
a window, so Spark reduces each key within every map task before the shuffle
and a key holding a large share of the rows never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_posts(raw: DataFrame) -> DataFrame:
    """Ids on two or more rows: rows per id and distinct versions among them
    (every column compared, nested fields and list order included, null equal
    to null). Ids are counted first, so only repeated posts are compared whole."""
    others = [c for c in raw.columns if c != "id"]
    repeated = raw.groupBy("id").count().where(F.col("count") >= 2).select("id")
    return (raw.join(repeated, "id", "left_semi").groupBy("id")
            .agg(F.count("*").alias("n_rows"), F.countDistinct(F.struct(*others)).alias("n_versions")))


def most_advanced(raw: DataFrame) -> DataFrame:
    """One raw row per distinct id: the one with the greatest user.statuses_count,
    then user.followers_count (nulls lowest)."""
    rank = F.struct(F.col("user.statuses_count"), F.col("user.followers_count"))
    return (raw.groupBy("id").agg(F.max_by(F.struct(*raw.columns), rank).alias("r"))
            .select("r.*"))


def merge_by_id(stored: DataFrame, update: DataFrame) -> DataFrame:
    """Upsert ``update`` into ``stored`` by ``id``: an id in the update takes its
    update row with the greatest user_status_count, then user_followers (nulls
    lowest); an id only in ``stored`` keeps a stored row."""
    cols = stored.columns
    both = (stored.select(F.lit(0).alias("side"), *cols)
            .unionByName(update.select(F.lit(1).alias("side"), *cols)))
    rank = F.struct("side", "user_status_count", "user_followers")
    return both.groupBy("id").agg(F.max_by(F.struct(*cols), rank).alias("r")).select("r.*")


def latest_user_snapshot(raw: DataFrame, timed_only: bool = True) -> DataFrame:
    """One row per author with a timed row: the author fields of a row at the
    latest time, and all of the author's rows counted. With ``timed_only=False``
    authors without a timed row stay too (null ``last_ts``), which a stored
    snapshot needs so that later batches add to their counts."""
    ts = F.col("timestamp_ms").try_cast("bigint")
    fields = F.struct(F.col("user.description").alias("description"),
                      F.col("user.followers_count").alias("followers_count"),
                      F.col("user.friends_count").alias("friends_count"),
                      F.col("user.favourites_count").alias("favourites_count"),
                      F.col("user.statuses_count").alias("statuses_count"),
                      F.col("user.time_zone").alias("time_zone"))
    rows = raw.select(F.col("user.id").alias("uid"), ts.alias("ts"), fields.alias("f"))
    snap = rows.groupBy("uid").agg(F.max("ts").alias("last_ts"), F.max_by("f", "ts").alias("f"),
                                   F.count("*").alias("n_posts"))
    if timed_only:
        snap = snap.where(F.col("last_ts").isNotNull())
    return snap.select("uid", "last_ts", "f.*", "n_posts")


def combine_snapshots(parts: DataFrame) -> DataFrame:
    """One snapshot from those of disjoint batches of rows (``timed_only=False``),
    numbered by ``batch``: fields from the latest ``last_ts`` (the later batch on
    a tie), post counts added."""
    cols = [c for c in parts.columns if c not in ("uid", "n_posts", "batch")]
    agg = parts.groupBy("uid").agg(
        F.max_by(F.struct(*cols), F.struct("last_ts", "batch")).alias("f"), F.sum("n_posts").alias("n_posts"))
    return agg.select("uid", "f.*", "n_posts")
