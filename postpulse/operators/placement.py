"""Regions for posts whose author set no time zone.

Posts with a zone vote for their region, or for elsewhere. A post without one is
placed by the votes of its author's other posts, filled up with the shares of all
posts, and by how much more often than usual its hashtags are used in each region.
Only the author and the set of hashtags matter, so each such pair is judged once.
How often the most likely region is right is measured on a tenth of the posts with
a zone, placed as if they had none, and gives the probabilities their values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.calendar import utc_month
from postpulse.functions.lookup import broadcast_if_bounded
from postpulse.operators.reports import region_lookup
from postpulse.operators.topics import distinct_tags

# Votes that the shares of all posts count for beside an author's own and beside a hashtag's.
AUTHOR_PRIOR, TAG_PRIOR = 1.0, 50.0
HELD_OUT_OF = 10
STEPS = 20


def labelled_posts(posts: DataFrame, zone_regions: DataFrame, us_regions: DataFrame) -> DataFrame:
    """All columns of ``posts``, ``labelled`` (whether the author set a zone), the zone's ``region_id``, null for
    elsewhere, and the post's distinct ``tags``."""
    regions = broadcast_if_bounded(region_lookup(zone_regions, us_regions).select("user_tz", "region_id"))
    return (posts.join(regions, "user_tz", "left").withColumn("labelled", F.coalesce(F.col("user_tz") != "", F.lit(False)))
            .withColumn("region_id", F.when(F.col("labelled"), F.col("region_id")))
            .withColumn("tags", distinct_tags(F.col("hashtags"))))


class Votes:
    """The votes of labelled posts: per author, per hashtag and overall, in the order of ``regions`` (None: elsewhere)."""

    def __init__(self, labelled: DataFrame, regions: list[int | None]):
        self.regions = regions
        votes = F.array(*[F.count_if(F.col("region_id").eqNullSafe(F.lit(r).cast("int"))) for r in regions])
        counts = labelled.agg(votes).first()[0]
        self.shares = [(n + 1) / (sum(counts) + len(regions)) for n in counts]
        self.authors = labelled.groupBy("uid").agg(votes.alias("own"))
        self.tags = labelled.select("region_id", F.explode("tags").alias("tag")).groupBy("tag").agg(votes.alias("uses"))


def _sum(columns: list[Column]) -> Column:
    total = columns[0]
    for column in columns[1:]:
        total = total + column
    return total


def likeliest_regions(posts: DataFrame, votes: Votes) -> DataFrame:
    """``(uid, tags, guess, chance)`` for each author and set of hashtags in ``posts``: the likeliest region and its
    share of the evidence."""
    places = range(len(votes.regions))
    pairs = posts.select("uid", "tags").distinct()
    n_uses = _sum([F.col("uses")[i] for i in places])
    lift = [F.log((F.col("uses")[i] / votes.shares[i] + TAG_PRIOR) / (n_uses + TAG_PRIOR)) for i in places]
    by_tags = (pairs.select("uid", "tags", F.explode("tags").alias("tag")).join(votes.tags, "tag")
               .groupBy("uid", "tags").agg(F.array(*[F.avg(x) for x in lift]).alias("lift")))
    known = pairs.join(by_tags, ["uid", "tags"], "left").join(votes.authors, "uid", "left")
    weights = [(F.coalesce(F.col("own")[i], F.lit(0)) + AUTHOR_PRIOR * votes.shares[i]) * F.exp(F.coalesce(F.col("lift")[i], F.lit(0.0)))
               for i in places]
    # Equal chances go to the region listed first.
    ranked = F.array_max(F.array(*[F.struct(F.col("weights")[i].alias("weight"), F.lit(-i).alias("order"),
                                            F.lit(r).cast("int").alias("region")) for i, r in enumerate(votes.regions)]))
    return (known.select("uid", "tags", F.array(*weights).alias("weights")).withColumn("best", ranked)
            .select("uid", "tags", F.col("best.region").alias("guess"),
                    (F.col("best.weight") / _sum([F.col("weights")[i] for i in places])).alias("chance")))


def held_out_accuracy(labelled: DataFrame, regions: list[int | None]) -> DataFrame:
    """``(step, n, n_right)``: for a tenth of the labelled posts, placed by all others, how many were placed rightly
    for each step of ``chance``. Deliveries of one post are held out together."""
    held = F.pmod(F.xxhash64("id"), F.lit(HELD_OUT_OF)) == 0
    guesses = likeliest_regions(labelled.where(held), Votes(labelled.where(~held), regions))
    return (labelled.where(held).join(guesses, ["uid", "tags"]).groupBy(F.floor(F.col("chance") * STEPS).alias("step"))
            .agg(F.count("*").alias("n"), F.count_if(F.col("guess").eqNullSafe(F.col("region_id"))).alias("n_right")))


def infer_regions(posts: DataFrame, accuracy: DataFrame, regions: list[int | None]) -> DataFrame:
    """All columns of ``posts`` (see :func:`labelled_posts`) with the likeliest ``region_id`` where none is labelled,
    and its ``probability``: how often such a guess was right by ``accuracy``. Labelled posts stay as they are."""
    right = {r.step: (r.n_right, r.n) for r in accuracy.collect()}  # one row per step
    measured = F.col("chance")
    for step, (n_right, n) in right.items():
        measured = F.when(F.floor(F.col("chance") * STEPS) == step, (n_right + F.col("chance")) / (n + 1)).otherwise(measured)
    guesses = likeliest_regions(posts.where("not labelled"), Votes(posts.where("labelled"), regions))
    placed = posts.where("not labelled").join(guesses, ["uid", "tags"]).withColumns({"region_id": F.col("guess"), "probability": measured})
    return posts.where("labelled").withColumn("probability", F.lit(1.0)).unionByName(placed.drop("guess", "chance"))


def sentiment_with_inferred(placed: DataFrame) -> DataFrame:
    """Mean rating, posts and inferred posts per UTC month and region."""
    return (placed.where("region_id is not null").groupBy(utc_month(F.col("created_ts")).alias("month"), "region_id")
            .agg(F.avg("tweet_rating").alias("rating"), F.count("*").alias("n_posts"), F.count_if(~F.col("labelled")).alias("n_inferred")))
