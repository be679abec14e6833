"""Joins of the large rating facts to the small title dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The title catalogue is fixed (about 20,000 lines) and does not grow with the
# rating data; above this many rows the join falls back to a shuffle join,
# where adaptive execution splits the skewed partitions of popular movies.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_bounded(dimension: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dimension`` for broadcast only after counting it under ``max_rows``."""
    if dimension.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dimension)
    return dimension


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join facts to a dimension, broadcasting it when its size is proven small."""
    return facts.join(broadcast_if_bounded(dimension, max_rows), on, how)
