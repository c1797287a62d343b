"""Join helpers: broadcast only sides whose measured size is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir

# Rows allowed in a broadcast side. Dimension tables (markets, contracts,
# categories, per-market picks) stay far below this; anything larger falls
# back to a shuffled join, where AQE can still split skewed keys.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT, materialize: bool = False) -> DataFrame:
    """``broadcast(df)`` when it has at most ``limit`` rows, else ``df``.

    The check counts at most ``limit + 1`` rows, so it stays cheap even
    when the side turns out to be large. With ``materialize`` the side is
    first checkpointed to the shared folder: a side that an aggregation
    over a large table derives is then computed once, and the check and the
    join both read the stored rows instead of each re-running it.
    """
    if materialize:
        shared_dir(df.sparkSession)
        df = df.checkpoint()
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
