"""Joining with small lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups up to this many rows are broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_bounded(lookup: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast only after proving it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger table is returned
    unmarked, so Spark plans a shuffled join (with adaptive skew handling)
    instead of copying a growing table to every executor.
    """
    n = lookup.limit(max_rows + 1).count()
    return F.broadcast(lookup) if n <= max_rows else lookup
