"""How far the mean ratings of the hashtag report can be trusted, given that a few authors write many of the posts.

Authors are drawn again with all their posts. Only each author's total per
group takes part, so a busy author is one entry. A group of very many authors is
drawn in slices, whose sums of each draw are then added up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions.calendar import utc_month
from postpulse.functions.lookup import broadcast_if_bounded
from postpulse.operators.reports import place_posts, tag_occurrences

DRAWS = 1000
SLICE_AUTHORS = 10_000
BOUNDS = (0.025, 0.975)
GROUP = ["hashtag", "month", "region_id"]


def draw_sums(totals: np.ndarray, posts: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Sums of ``totals`` and ``posts`` over authors drawn with replacement, as many as ``sizes`` says for each draw."""
    step = max(1, 1_000_000 // len(totals))
    parts = []
    for i in range(0, len(sizes), step):
        size = sizes[i:i + step]
        picked, draw = rng.integers(0, len(totals), size.sum()), np.repeat(np.arange(len(size)), size)
        parts.append([np.bincount(draw, weights=values[picked], minlength=len(size)) for values in (totals, posts)])
    return tuple(np.concatenate(sums) for sums in zip(*parts))


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _whole_bounds(authors: pd.Series, seed: pd.Series) -> pd.Series:
    """Lower and upper bound of a group's mean; null for a single author."""
    def bounds(entries, start):
        if len(entries) < 2:
            return None
        totals, posts = np.array([(e["total"], e["posts"]) for e in entries], dtype=float).T
        drawn, counts = draw_sums(totals, posts, np.full(DRAWS, len(totals)), np.random.default_rng(start % 2**63))
        return np.quantile(drawn / counts, BOUNDS)
    return pd.Series([bounds(*row) for row in zip(authors, seed)])


@F.pandas_udf(T.ArrayType(T.ArrayType(T.DoubleType())))
def _slice_sums(authors: pd.Series, seed: pd.Series) -> pd.Series:
    """The sums of each draw over one slice, which holds a Poisson number of the drawn authors."""
    def sums(entries, start):
        totals, posts = np.array([(e["total"], e["posts"]) for e in entries], dtype=float).T
        rng = np.random.default_rng(start % 2**63)
        return list(np.column_stack(draw_sums(totals, posts, rng.poisson(len(totals), DRAWS), rng)))
    return pd.Series([sums(*row) for row in zip(authors, seed)])


def _same_group(prefixed: str) -> Column:
    return F.struct(*GROUP) == F.col(prefixed)


def hashtag_intervals(scored: DataFrame, zone_regions: DataFrame, us_regions: DataFrame,
                      slice_authors: int = SLICE_AUTHORS) -> DataFrame:
    """``rating``, ``n_users``, ``low`` and ``high`` per lower-cased hashtag, UTC month and region.

    2.5% of the means over authors drawn again lie below ``low`` and 2.5% above
    ``high``; both are null for a single author. Unrated posts are left out. The
    draws are seeded by the group, so a second run gives the same bounds.
    """
    placed = place_posts(scored.where("tweet_rating is not null"), zone_regions, us_regions)
    occurrences = tag_occurrences(placed.withColumn("month", utc_month(F.col("created_ts"))), "month", "region_id", "uid", "tweet_rating")
    authors = (occurrences.groupBy(*GROUP, "uid")
               .agg(F.sum("tweet_rating").alias("total"), F.count("*").alias("posts")).checkpoint())
    large = (authors.groupBy(*GROUP).agg(F.count("*").alias("n")).where(F.col("n") > slice_authors)
             .select(F.struct(*GROUP).alias("large"), F.ceil(F.col("n") / slice_authors).alias("slices")))
    sliced = (authors.join(broadcast_if_bounded(large), _same_group("large"), "left")
              .withColumn("slice", F.when(F.col("slices").isNotNull(), F.pmod(F.xxhash64("uid"), "slices"))))
    entries = F.array_sort(F.collect_list(F.struct("uid", "total", "posts")))
    groups = (sliced.groupBy(*GROUP, "slice")
              .agg(F.sum("total").alias("total"), F.sum("posts").alias("posts"), F.count("*").alias("n_users"), entries.alias("authors"))
              .withColumn("seed", F.xxhash64(*GROUP, "slice")))
    whole = (groups.where("slice is null").withColumn("bounds", _whole_bounds("authors", "seed"))
             .select(*GROUP, (F.col("total") / F.col("posts")).alias("rating"), "n_users", "bounds"))
    draws = (groups.where("slice is not null").withColumn("sums", _slice_sums("authors", "seed"))
             .select(*GROUP, "total", "posts", "n_users", F.posexplode("sums").alias("draw", "sums"))
             .groupBy(*GROUP, "draw").agg(F.sum("total").alias("total"), F.sum("posts").alias("posts"), F.sum("n_users").alias("n_users"),
                                          (F.sum(F.col("sums")[0]) / F.sum(F.col("sums")[1])).alias("mean")))
    added = draws.groupBy(*GROUP).agg(F.max(F.col("total") / F.col("posts")).alias("rating"), F.max("n_users").alias("n_users"),
                                      F.percentile("mean", F.array(*map(F.lit, BOUNDS))).alias("bounds"))
    return whole.union(added).select(*GROUP, "rating", "n_users", F.col("bounds")[0].alias("low"), F.col("bounds")[1].alias("high"))
