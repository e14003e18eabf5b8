"""Topics: groups of hashtags that people use together.

Posts are reduced to a graph of hashtags, weighted by the posts that two share,
and the graph is divided so that its modularity is high: far more shared posts lie
inside topics than if tags met by chance. Topics start as single tags. In each
round every topic picks the neighbour it gains most from joining, and pairs that
pick each other merge. Single tags then move to where they fit better, one per
topic and round at most, so that each move gains what it promises. Every step is a
join over the graph's edges, and ties go by name, so neither the order of rows nor
their partitioning matters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.calendar import utc_month
from postpulse.functions.lookup import broadcast_if_bounded
from postpulse.functions.tags import lower_tags
from postpulse.operators.reports import place_posts
from postpulse.sources.sinks import write_parquet
from postpulse.storage import run_folder

# Moves go on while a round of them improves the modularity by this much.
LEAST_GAIN = 0.0001


def distinct_tags(tags: Column) -> Column:
    """The distinct lower-cased tags of a post in order; null tags are left out, a null list is empty."""
    return F.array_sort(F.array_distinct(F.filter(F.coalesce(lower_tags(tags), F.array()), lambda t: t.isNotNull())))


def shared_posts(posts: DataFrame) -> DataFrame:
    """``(a, b, weight)``: for two tags a < b, the distinct post ids with a row that holds both."""
    first = posts.select("id", distinct_tags(F.col("hashtags")).alias("tags")).where(F.size("tags") > 1)
    pairs = (first.select("id", "tags", F.posexplode("tags").alias("at", "a"))
             .select("id", "a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("b")))
    return pairs.distinct().groupBy("a", "b").agg(F.count("*").alias("weight"))


def tag_posts(posts: DataFrame) -> DataFrame:
    """``(hashtag, n_posts)``: distinct post ids with each lower-cased tag."""
    return (posts.select("id", F.explode(distinct_tags(F.col("hashtags"))).alias("hashtag")).distinct()
            .groupBy("hashtag").agg(F.count("*").alias("n_posts")))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to a table of its own and read again, which forgets how it came about, so that plans stay short."""
    path = run_folder(df.sparkSession, "topic_rounds")
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _merges(graph: DataFrame, total: float) -> DataFrame:
    """Pairs of topics ``(low, high, d)`` that gain most from each other; ``d`` is what their edges weigh together."""
    gain = F.col("w") / total - F.col("da") * F.col("db") / (total * total)
    pair = F.struct(gain.alias("gain"), F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"),
                    (F.col("da") + F.col("db")).alias("d"))
    best = graph.select("a", pair.alias("pair")).where("pair.gain > 1e-12").groupBy("a").agg(F.max("pair").alias("pair"))
    return best.groupBy("pair.low", "pair.high").agg(F.first("pair.d").alias("d"), F.count("*").alias("n")).where("n = 2").drop("n")


def _merged(graph: DataFrame, merges: DataFrame) -> DataFrame:
    """The graph with both topics of each merge under the lower name and with their weights added up."""
    named = merges.select(F.col("d"), F.explode(F.array("low", "high")).alias("old"), F.col("low").alias("new"))
    for end in ("a", "b"):
        graph = (graph.join(named.select(F.col("old").alias(end), "new", "d"), end, "left")
                 .withColumns({end: F.coalesce("new", end), f"d{end}": F.coalesce("d", f"d{end}")}).drop("new", "d"))
    return graph.where("a != b").groupBy("a", "b", "da", "db").agg(F.sum("w").alias("w"))


def _moves(edges: DataFrame, topics: DataFrame, total: float) -> DataFrame:
    """Tags ``(a, goes)`` that gain by moving to another topic, each the best move of both topics it touches."""
    placed = topics.withColumnRenamed("tag", "a")
    weights = placed.groupBy("topic").agg(F.sum("d").alias("topic_d"))
    links = (edges.select("a", F.col("b").alias("tag"), "w").join(topics.select("tag", "topic"), "tag")
             .groupBy("a", "topic").agg(F.sum("w").alias("w")).join(weights, "topic"))
    own = (placed.join(weights, "topic").join(links.select("a", "topic", F.col("w").alias("own_w")), ["a", "topic"], "left")
           .select("a", "d", F.col("topic").alias("leaves"),
                   (F.coalesce("own_w", F.lit(0)) - F.col("d") * (F.col("topic_d") - F.col("d")) / total).alias("stays")))
    gains = (links.join(own, "a").where("topic != leaves")
             .select("a", "leaves", F.col("topic").alias("goes"),
                     (F.col("w") - F.col("d") * F.col("topic_d") / total - F.col("stays")).alias("gain"))
             .where(F.col("gain") > 1e-9 * total))
    move = F.struct("gain", "a", "goes", "leaves").alias("move")
    best = gains.select(move, F.explode(F.array("leaves", "goes")).alias("topic")).groupBy("topic").agg(F.max("move").alias("move"))
    return best.groupBy("move").count().where("count = 2").select("move.a", "move.goes", "move.gain")


def divide(shared: DataFrame) -> DataFrame:
    """``(tag, topic)`` for every tag in ``shared`` (see :func:`shared_posts`); a topic is named by one of its tags.

    Each round is stored, so that none is worked out again; their number grows
    with the logarithm of the number of tags, and only totals reach the driver.
    """
    both = shared.select("a", "b", F.col("weight").cast("double").alias("w"))
    edges = _stored(both.union(both.select("b", "a", "w")))
    total = edges.agg(F.sum("w")).first()[0]
    topics = _stored(edges.groupBy(F.col("a").alias("tag")).agg(F.sum("w").alias("d")).withColumn("topic", F.col("tag")))
    if not total:
        return topics.select("tag", "topic")
    graph = (edges.join(topics.select(F.col("tag").alias("a"), F.col("d").alias("da")), "a")
             .join(topics.select(F.col("tag").alias("b"), F.col("d").alias("db")), "b").select("a", "b", "da", "db", "w"))
    while not (merges := _stored(_merges(graph, total))).isEmpty():
        renamed = merges.select(F.col("high").alias("topic"), "low")
        topics = _stored(topics.join(renamed, "topic", "left").select("tag", "d", F.coalesce("low", "topic").alias("topic")))
        graph = _stored(_merged(graph, merges))
    improved = 1.0
    while improved >= LEAST_GAIN:
        moves = _stored(_moves(edges, topics, total))
        improved = 2 * (moves.agg(F.sum("gain")).first()[0] or 0) / total
        topics = _stored(topics.join(moves.select(F.col("a").alias("tag"), "goes"), "tag", "left")
                         .select("tag", "d", F.coalesce("goes", "topic").alias("topic")))
    return topics.select("tag", "topic")


def hashtag_topics(posts: DataFrame) -> DataFrame:
    """``(hashtag, topic, n_posts)`` for every lower-cased tag: its topic is named after the topic's most used tag.
    A tag never used with another is a topic of its own."""
    counted = tag_posts(posts)
    groups = (counted.join(divide(shared_posts(posts)).withColumnRenamed("tag", "hashtag"), "hashtag", "left")
              .select("hashtag", "n_posts", F.coalesce("topic", "hashtag").alias("group"), F.col("topic").isNull().alias("alone")))
    # The most posts first, then the least name.
    name = F.min(F.struct(-F.col("n_posts"), "hashtag")).getField("hashtag").alias("topic")
    names = groups.groupBy("group", "alone").agg(name)
    return groups.join(names, ["group", "alone"]).select("hashtag", "topic", "n_posts")


def sentiment_by_topic(posts: DataFrame, topics: DataFrame, zone_regions: DataFrame, us_regions: DataFrame) -> DataFrame:
    """Mean rating and number of posts per topic, UTC month and region. A post counts once for each topic of its tags."""
    placed = place_posts(posts, zone_regions, us_regions).withColumn("post", F.monotonically_increasing_id())
    tagged = placed.select("post", utc_month(F.col("created_ts")).alias("month"), "region_id", "region_name", "tweet_rating",
                           F.explode(distinct_tags(F.col("hashtags"))).alias("hashtag"))
    per_post = (tagged.join(broadcast_if_bounded(topics.select("hashtag", "topic")), "hashtag")
                .select("post", "topic", "month", "region_id", "region_name", "tweet_rating").distinct())
    return (per_post.groupBy("topic", "month", "region_id", "region_name")
            .agg(F.avg("tweet_rating").alias("rating"), F.count("*").alias("n_posts")))
