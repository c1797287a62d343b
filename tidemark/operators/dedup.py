"""Deterministic deduplication: keep the first row per key by an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The first row of each key group by ``order`` (columns or sort exprs).

    ``row_number() = 1`` plans as a two-stage WindowGroupLimit, so each map
    task already drops the non-first rows before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_n_per_key(df: DataFrame, keys: list[str], order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each key group by ``order``, ranked 1..n."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("long")).where(F.col(rank_col) <= n)
