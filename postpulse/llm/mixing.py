"""Mixing sources of documents to target sizes, counted in words.

Every source gets a target in words. Whole passes over a source fill what they
can; the rest is filled by a subset-sum fit over the source's length histogram:
long lengths are thinned evenly, and a bounded knapsack closes the last words
exactly where a combination exists. The chosen number of documents of each
length is then drawn by a seeded hash, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postpulse.functions.lookup import broadcast_if_bounded
from postpulse.llm.words import word_count

WEIGHTS = (5, 2, 1)
# Words left open by the even thinning for the knapsack to close.
KNAPSACK_WORDS = 4096
# A length shared by more documents than this is drawn in slices of about this size.
SLICE_ROWS = 10_000


def _draw(seed: int) -> Column:
    """A document's place in the seeded draw, in [0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 11)
    return bits / F.lit(float(1 << 53))


def measure(documents: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words (null text: 0), the seeded ``draw`` of each row, and its ``place``.

    Rows equal in id and text have one draw; their places in the table tell them apart.
    """
    return documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), _draw(seed).alias("draw"),
                            F.monotonically_increasing_id().alias("place"))


def source_targets(lengths: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = 1.5,
                   most_passes: float = 2.0) -> DataFrame:
    """``source``, ``source_size`` and ``target`` in words for every source.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``total_share`` of all words. No target exceeds ``most_passes`` times its
    source; what that cuts off is shared again by weight among the others. The
    sources that reach their limit are those with the smallest limit for their
    weight, so one ordered pass over the sources finds the common level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    weight = F.array(*map(F.lit, weights))[(F.row_number().over(by_name) - 1) % len(weights)]
    sized = (lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
             .withColumn("weight", weight.cast("double"))
             .withColumn("limit", F.col("source_size") * F.lit(float(most_passes))))
    level = ((F.sum("source_size").over(whole) * F.lit(float(total_share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (sized.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))).over(whole))
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target")))


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words come near ``budget``, never above it.

    ``sizes`` are distinct and positive; ``counts`` says how many documents have
    each. Sizes are thinned evenly from the longest down until
    ``KNAPSACK_WORDS`` remain; a bounded knapsack over the documents still left
    fills the rest. Reachable sums are the set bits of one integer per size.
    """
    taken = np.zeros(len(sizes), dtype=np.int64)
    total = int(sizes @ counts)
    if total == 0 or budget <= 0:
        return taken
    order = np.argsort(-sizes)
    share = max(0, budget - KNAPSACK_WORDS) / total
    passed = filled = 0
    for i in order:
        passed += int(sizes[i] * counts[i])
        taken[i] = min(int(counts[i]), max(0, int(share * passed - filled) // int(sizes[i])))
        filled += int(taken[i] * sizes[i])
    room = budget - filled
    mask, reachable, stages = (1 << (room + 1)) - 1, 1, []
    for i in order:
        size, left = int(sizes[i]), min(int(counts[i] - taken[i]), room // int(sizes[i]))
        if left:
            stages.append((i, size, left, reachable))
            step = 1
            while left:  # 1, 2, 4, ... copies reach every number of copies up to the count
                step = min(step, left)
                reachable |= (reachable << (step * size)) & mask
                left -= step
                step *= 2
    reached = reachable.bit_length() - 1
    for i, size, left, earlier in reversed(stages):
        copies = next(k for k in range(left + 1) if k * size <= reached and earlier >> (reached - k * size) & 1)
        taken[i] += copies
        reached -= copies * size
    return taken


def _fit_source(histogram: pd.DataFrame) -> pd.DataFrame:
    """Whole passes and the number of extra documents for each length of one source."""
    target, total = float(histogram["target"].iloc[0]), int(histogram["source_size"].iloc[0])
    passes = int(target // total) if total else 0
    extra = np.zeros(len(histogram), dtype=np.int64)
    some = (histogram["size"] > 0).to_numpy()
    extra[some] = fit_budget(histogram["size"].to_numpy()[some], histogram["docs"].to_numpy()[some],
                             round(target) - passes * total)
    return histogram.assign(passes=passes, extra=extra)


def _last_drawn(measured: DataFrame, fitted: DataFrame) -> DataFrame:
    """``cut``: the draw and place of the last document taken, for each length of which only some are.

    A length that many documents share is ranked in slices of the draw: slices
    before the last one need only their counts, so no group is ranked whole.
    """
    some = fitted.where("extra > 0 and extra < docs").select(
        F.col("source").alias("s"), F.col("size").alias("z"), "extra", F.ceil(F.col("docs") / SLICE_ROWS).alias("slices"))
    drawn = (measured.join(broadcast_if_bounded(some), F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
             .select("source", "size", "draw", "place", "extra", F.floor(F.col("draw") * F.col("slices")).alias("slice")))
    earlier = Window.partitionBy("source", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (drawn.groupBy("source", "size", "slice").agg(F.count("*").alias("docs"), F.first("extra").alias("extra"))
              .withColumn("wanted", F.col("extra") - F.coalesce(F.sum("docs").over(earlier), F.lit(0)))
              .where("wanted > 0 and wanted <= docs")
              .select(F.col("source").alias("s"), F.col("size").alias("z"), F.col("slice").alias("last"), "wanted"))
    ranked = drawn.join(slices, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))
                        & (F.col("slice") == F.col("last")))
    rank = F.row_number().over(Window.partitionBy("source", "size", "slice").orderBy("draw", "place"))
    return (ranked.withColumn("rank", rank).where("rank = wanted")
            .select(F.col("source").alias("cut_source"), F.col("size").alias("cut_size"), F.struct("draw", "place").alias("cut")))


def plan_mix(measured: DataFrame, weights: tuple[int, ...] = WEIGHTS, total_share: float = 1.5) -> DataFrame:
    """One row per source and length: its target, whole ``passes``, and the ``cut`` of the draw below which
    documents are taken once more.

    Its size follows the number of distinct lengths, not of documents.
    """
    lengths = measured.groupBy("source", "size").agg(F.count("*").alias("docs"))
    targets = source_targets(lengths, weights, total_share).withColumnRenamed("source", "target_source")
    histogram = (lengths.join(targets, F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source"))
    schema = "source string, size long, docs long, source_size long, target double, passes int, extra long"
    fitted = histogram.groupBy("source").applyInPandas(_fit_source, schema).checkpoint()
    cuts = _last_drawn(measured, fitted)
    every = F.struct(F.when(F.col("extra") > 0, F.lit(1.0)).otherwise(F.lit(-1.0)).alias("draw"), F.lit(0).cast("long").alias("place"))
    return (fitted.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")) & (F.col("size") == F.col("cut_size")), "left")
            .select(F.col("source").alias("plan_source"), F.col("size").alias("plan_size"), "source_size", "target",
                    "passes", F.coalesce("cut", every).alias("cut")))


def _copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with their source's figures and ``copies``: how often the mix takes the document."""
    return (rows.join(broadcast_if_bounded(plan), F.col("source").eqNullSafe(F.col("plan_source"))
                      & (F.col("size") == F.col("plan_size")))
            .withColumn("copies", F.col("passes") + (F.struct("draw", "place") <= F.col("cut")).cast("int")))


def mix_sizes(documents: DataFrame, seed: int = 0) -> DataFrame:
    """What the mix takes of each document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``copies`` and ``taken`` (words, repeats counted).

    Null texts have size 0. Of rows equal in id and text as many are taken as the
    fit asks for. A source without words has target 0.
    """
    measured = measure(documents, seed).checkpoint()
    return (_copies(measured, plan_mix(measured))
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))


def mix_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, columns unchanged."""
    plan = plan_mix(measure(documents, seed).checkpoint())
    rows = documents.select(F.struct(*documents.columns).alias("row"), "source",
                            word_count(F.col("text")).alias("size"), _draw(seed).alias("draw"),
                            F.monotonically_increasing_id().alias("place"))
    return (_copies(rows, plan).where("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*"))
