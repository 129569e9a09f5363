"""Joins against small sides, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast.  A landing
# manifest has one row per file; even a lake of a million files stays well
# under this, at roughly 100 bytes per key.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast if it has at most ``max_rows`` rows.

    The count runs on the small side only.  Beyond the bound the frame is
    returned unmarked and Spark plans a shuffle join instead (adaptive
    execution may still broadcast it from runtime statistics).
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small
