"""Broadcast a join side only when its size is proven small.

Stored side lists are counted (cheaply, with a limit) before they are
broadcast.  Sides derived from large inputs, whose size is only known once
they are computed, are joined without a hint: adaptive query execution
measures the finished stage and switches to a broadcast join when it is small,
which avoids computing the side twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Side lists (stop words, league members, declared families, cluster centres)
# are broadcast up to this many rows; anything larger takes a shuffle join.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_known(df: DataFrame, known_rows: int, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` for a side whose row count is bounded by construction.

    Use for derived sides such as per-partition offsets or a draw table whose
    size is a parameter; no counting pass is needed.
    """
    return F.broadcast(df) if known_rows <= max_rows else df


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap when the
    side turns out to be large; the planner then picks a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
