"""Join helpers that keep broadcasts behind an explicit size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast.  Callers project the side to
# a few narrow columns first, so this bounds the broadcast to tens of megabytes.
DEFAULT_BROADCAST_ROWS = 200_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows.  Reads no more than
    ``limit + 1`` rows, so the check stays cheap on large inputs."""
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking its row count; larger inputs
    are returned unchanged and join by shuffle (with adaptive skew handling)."""
    if row_count_at_most(df, max_rows):
        return F.broadcast(df)
    return df
