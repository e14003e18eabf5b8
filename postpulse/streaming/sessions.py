"""Posting sessions of every author, kept current as posts arrive in any order.

A folder holds two tables. ``posts`` has the author, time and id of every post,
one part per batch and day. ``runs`` has each author's sessions within one UTC
day; a batch rewrites only the days that its posts fall on, so a late post may
lengthen, start or join sessions however late it comes. Between batches nothing
is kept in memory, and a batch taken again after a stop replaces itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions.calendar import MS_PER_DAY
from postpulse.functions.lookup import broadcast_if_bounded
from postpulse.operators.posts import created_ms
from postpulse.sources.sinks import write_parquet

GAP_MS = 30 * 60 * 1000
POSTS = "uid BIGINT, ts BIGINT, id BIGINT, batch BIGINT, day BIGINT"
RUNS = "uid BIGINT, start_ts BIGINT, end_ts BIGINT, n_posts BIGINT, day BIGINT"


def _with_session(spans: DataFrame, keys: list[str], gap_ms: int) -> DataFrame:
    """Adds ``session``, the start of the session that each span (``start_ts`` to ``end_ts``) belongs to."""
    in_order = Window.partitionBy(*keys).orderBy("start_ts")
    pause = F.try_subtract("start_ts", F.lag("end_ts").over(in_order))
    first = F.when(F.coalesce(pause > gap_ms, F.lit(True)), F.col("start_ts"))
    return spans.withColumn("first", first).withColumn("session", F.last("first", ignorenulls=True).over(in_order)).drop("first")


def day_runs(posts: DataFrame, gap_ms: int = GAP_MS) -> DataFrame:
    """Each author's sessions within each day, with their distinct posts.

    Posts of one slot as long as the gap always belong together, so an author
    who never pauses is put in order by slots, not by posts.
    """
    slot = ["uid", "day", "slot"]
    slotted = posts.withColumn("slot", F.floor(F.col("ts") / gap_ms))
    spans = slotted.groupBy(*slot).agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"))
    return (slotted.join(_with_session(spans, ["uid", "day"], gap_ms).select(*slot, "session"), slot)
            .groupBy("uid", "day", "session").agg(F.max("ts").alias("end_ts"), F.count_distinct("id").alias("n_posts"))
            .select("uid", F.col("session").alias("start_ts"), "end_ts", "n_posts", "day"))


def author_sessions_stream(spark: SparkSession, source: DataFrame, folder: str, checkpoint: str,
                           gap_ms: int = GAP_MS, wait: bool = True) -> StreamingQuery:
    """Take arriving raw posts into the session tables in ``folder``; posts without author or time are left out."""
    timed = source.select(F.col("user.id").alias("uid"), created_ms().alias("ts"), "id").where("uid is not null and ts is not null")

    def take(batch: DataFrame, batch_id: int) -> None:
        posts = batch.distinct().withColumn("day", F.floor(F.col("ts") / MS_PER_DAY))
        write_parquet(posts, f"{folder}/posts/batch={batch_id}", ["day"])
        stored = spark.read.schema(POSTS).parquet(f"{folder}/posts")
        days = broadcast_if_bounded(stored.where(F.col("batch") == batch_id).select("day").distinct())
        write_parquet(day_runs(stored.join(days, "day", "left_semi"), gap_ms).repartition("day", F.pmod("uid", F.lit(16))),
                      f"{folder}/runs", ["day"], dynamic=True)

    query = (timed.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    if wait:
        query.awaitTermination()
    return query


def author_sessions(spark: SparkSession, folder: str, gap_ms: int = GAP_MS) -> DataFrame:
    """``uid``, ``start_ts``, ``end_ts`` and ``n_posts`` of every session, joined over midnight.

    Only sessions that span several days have their posts counted again, since
    one id may have been delivered with times on two of them.
    """
    runs = _with_session(spark.read.schema(RUNS).parquet(f"{folder}/runs"), ["uid"], gap_ms)
    sessions = runs.groupBy("uid", "session").agg(F.max("end_ts").alias("end_ts"), F.sum("n_posts").alias("n_posts"), F.count("*").alias("runs"))
    parts = runs.withColumn("runs", F.count("*").over(Window.partitionBy("uid", "session"))).where("runs > 1")
    posts = spark.read.schema(POSTS).parquet(f"{folder}/posts")
    inside = F.col("ts").between(F.col("start_ts"), F.col("end_ts"))
    again = (posts.join(parts.select("uid", "day", "session", "start_ts", "end_ts"), ["uid", "day"]).where(inside)
             .groupBy("uid", "session").agg(F.count_distinct("id").alias("counted")))
    return (sessions.join(again, ["uid", "session"], "left")
            .select("uid", F.col("session").alias("start_ts"), "end_ts", F.coalesce("counted", "n_posts").alias("n_posts")))
