"""Joins against dimension-sized tables with an explicit, checked broadcast.

A dimension is materialised once (a reliable checkpoint in the shared work
folder, which also cuts its lineage) and counted. Only when its row count is
within ``max_rows`` is it broadcast, so the large side is never shuffled for
the join; beyond that bound the join falls back to a shuffle join and the
large side is partitioned by the join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a dimension that may be broadcast; a dimension row here is a few
# short strings and a key, so this bounds each broadcast to tens of MiB.
BROADCAST_ROWS = 500_000


def sized_side(df: DataFrame, max_rows: int = BROADCAST_ROWS, materialize: bool = True) -> DataFrame:
    """``df`` broadcast only if it has at most ``max_rows`` rows.

    With ``materialize`` the side is first checkpointed, so it is computed
    once for both the count and the join; a side that is already a stored
    table is counted directly. A session without a checkpoint folder counts
    the side as it stands (it is then computed twice, still correctly).
    """
    can_store = materialize and df.sparkSession.sparkContext.getCheckpointDir() is not None
    stored = df.checkpoint(eager=True) if can_store else df
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def broadcast_if_at_most(df: DataFrame, rows: int, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast a side whose row count is already known (for example from its write)."""
    return F.broadcast(df) if rows <= max_rows else df
