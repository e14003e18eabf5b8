"""How text filters interact: what each one removes in every order of applying them.

A document is described by the set of filters that it fails, so the documents
shrink to one count per set and part of the corpus. Applying filters in some
order is a path through the subsets of filters, from none applied to all. Each
edge, a subset and the filter applied next, removes the same documents on every
path that takes it. Counting the ways to reach a subset (forward) and to finish
from it (backward) gives the number of orders that take an edge, which weighs its
removals for the Shapley share; each order's steps are read from the same edges.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.words import UPPER

FILTERS = "ABCDE"
MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
_WHITE_SPACE = " \t\n\x0b\f\r"
_LAST_ID = 2**63 - 1


def text_failures(text: Column) -> Column:
    """Which of the first four filters ``text`` fails, one bit each: A fewer than 200 words, B fewer than half
    of its words distinct, C over 3 % capitals, D any of ``#$%&*|``. Null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.trim(text, F.lit(_WHITE_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    n_words, n_capitals = F.size(words), F.length(text) - F.length(F.translate(text, UPPER, ""))
    fails = [n_words < 200, 100 * F.size(F.array_distinct(words)) < 50 * n_words,
             100 * n_capitals > 3 * F.length(text), text.rlike(r"[#$%&*|]")]
    bits = [F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)]
    return bits[0] + bits[1] + bits[2] + bits[3]


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, failed, n, good, toxic)``: documents per language and set of filters that they fail.

    The fifth filter, E, is failed by every text that a smaller ``doc_id`` has
    too, in any language. Rows without an id come after all others; rows equal in
    id and text are one another's equals, so that none of them is a copy. A
    document is good or toxic if any of its labels says so. Texts are compared by
    SHA-256, and copies are counted before they meet, so a text that a third of
    the documents share costs no more than any other.
    """
    judged = labels.groupBy("doc_id").agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
                                          F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    texts = documents.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_failures(F.col("text")).alias("failed"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    alike = ["digest", "part", "failed", "good", "toxic"]
    rows = (texts.join(judged, "doc_id", "left")
            .select(F.coalesce("doc_id", F.lit(_LAST_ID)).alias("id"), "digest", "part", "failed",
                    *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
            .groupBy("id", *alike).agg(F.count("*").alias("n")))
    groups = rows.groupBy(*alike).agg(F.sum("n").alias("n"), F.min(F.struct("id", "n")).alias("least"))
    originals = F.when(F.col("least.id") == F.min("least.id").over(Window.partitionBy("digest")), F.col("least.n"))
    split = groups.withColumn("originals", F.coalesce(originals, F.lit(0)))
    copy = 1 << FILTERS.index("E")
    both = F.array(F.struct("failed", F.col("originals").alias("n")),
                   F.struct((F.col("failed") + copy).alias("failed"), (F.col("n") - F.col("originals")).alias("n")))
    return (split.select("part", "good", "toxic", F.inline(both)).groupBy("part", "failed")
            .agg(F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("toxic")))


def count_paths(n_filters: int) -> tuple[list[int], list[int]]:
    """For every subset of filters, the orders that lead to it and those that lead on from it to all filters."""
    full = (1 << n_filters) - 1
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for subset in range(full + 1):
        for f in range(n_filters):
            if not subset >> f & 1:
                reaching[subset | 1 << f] += reaching[subset]
    for subset in range(full - 1, -1, -1):
        leaving[subset] = sum(leaving[subset | 1 << f] for f in range(n_filters) if not subset >> f & 1)
    return reaching, leaving


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of every order, from ``(part, failed, n, good, toxic)``.

    ``failed`` has bit i set for documents that fail ``filters[i]``. Returns, per
    part, order and step: documents ``kept`` after it, ``removed`` by it,
    ``redundant`` (failing its filter but gone before), ``unique_fails`` (failing
    no other filter), ``good_lost``, ``toxic_lost`` and the filter's ``shapley``
    share: what it removes, summed over all orders. No documents give no rows.
    """
    spark = counts.sparkSession
    reaching, leaving = count_paths(len(filters))
    edges = [(applied, f, reaching[applied] * leaving[applied | 1 << f])
             for applied in range(1 << len(filters)) for f in range(len(filters)) if not applied >> f & 1]
    effects = [(failed, applied, f, paths, not failed & (applied | 1 << f), bool(failed >> f & 1 and not failed & applied),
                bool(failed >> f & 1 and failed & applied), failed == 1 << f)
               for failed in range(1 << len(filters)) for applied, f, paths in edges]
    effects = spark.createDataFrame(effects, "failed int, applied int, filter int, paths long, keeps boolean, "
                                             "removes boolean, repeats boolean, alone boolean")
    steps = [("".join(filters[f] for f in order), i + 1, sum(1 << f for f in order[:i]), f)
             for order in permutations(range(len(filters))) for i, f in enumerate(order)]
    steps = spark.createDataFrame(steps, "filter_order string, step int, applied int, filter int")

    def total(of: str, when: str) -> Column:
        return F.sum(F.when(F.col(when), F.col(of)).otherwise(0))

    # Both tables depend on the number of filters alone.
    per_edge = (counts.join(F.broadcast(effects), "failed").groupBy("part", "applied", "filter", "paths").agg(
        total("n", "keeps").alias("kept"), total("n", "removes").alias("removed"),
        total("n", "repeats").alias("redundant"), total("n", "alone").alias("unique_fails"),
        total("good", "removes").alias("good_lost"), total("toxic", "removes").alias("toxic_lost")))
    share = F.sum(F.col("paths") * F.col("removed")).over(Window.partitionBy("part", "filter"))
    return (per_edge.withColumn("shapley", share).join(F.broadcast(steps), ["applied", "filter"])
            .select("part", "filter_order", "step", *MEASURES, "shapley"))
