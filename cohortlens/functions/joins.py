"""Joins of a large table to a per-group table, broadcast only behind a size check.

Joining customer rows to a table with one row per segment (statistics,
models, class counts) on the segment key would, as a shuffle join, send a
whole segment to one task.  The small side is materialised, its rows are
counted, and it is broadcast when the count is within a bound; beyond the
bound the join falls back to a shuffle join, where adaptive execution can
still split skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.sources.storage import shared_root

# Largest number of rows broadcast from a per-group table.
BROADCAST_MAX_ROWS = 100_000


def join_small(
    big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """big joined to small on `on`; small is broadcast when it has at most max_rows rows."""
    shared_root(small.sparkSession)
    small = small.checkpoint()
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)
