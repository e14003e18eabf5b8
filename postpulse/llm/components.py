"""Connected components of a large graph."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links as at most one per node, to the smallest node it reaches by them.

    A task that finds many links within a dense group hands on no more than this.
    """
    nodes, places = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = np.split(places, 2)
    least = np.arange(len(nodes))
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        least = least[least]
        if (least == before).all():
            moved = least < np.arange(len(nodes))
            return nodes[moved], nodes[least[moved]]


def _point_at_least(directed: DataFrame) -> DataFrame:
    """Link everything that ``node`` points at, and ``node``, to the smallest of them."""
    least = directed.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = directed.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.union(least.select("node", F.col("least").alias("other"))).where("node > other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, from links ``(a, b)``.

    Nodes that are the smallest of their component, and nodes without links, are
    left out. Each round links every node's neighbours to the smallest of them,
    first over all neighbours, then over the smaller ones, so paths shrink
    quickly and the number of links never grows. Rounds go on until nothing
    changes. The minimum is taken before the shuffle, so a node with very many
    links costs no more memory, and each round is checkpointed.
    """
    pairs = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).where("node > other")
    pairs, before = pairs.distinct().checkpoint(), None
    while True:
        print_of = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if print_of == before:
            return pairs.select("node", F.col("other").alias("component"))
        before = print_of
        both = pairs.union(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        pairs = _point_at_least(_point_at_least(both)).checkpoint()
