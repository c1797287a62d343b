"""Values that hold until the next one: as-of joins and gap-free time grids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hold_until_next(rows: DataFrame, keys: list[str], time: str, end: Column, step: str) -> DataFrame:
    """Repeat every row at each ``step`` from its ``time`` until the key's next row, the last one until ``end``.

    ``step`` is an interval such as '15 minutes'; times and ``end`` (exclusive)
    must lie on its grid. The result has each row's own time as ``since``. Each row
    makes its own stretch, so a long history spreads over tasks.
    """
    following = F.lead(time).over(Window.partitionBy(*keys).orderBy(time))
    until = F.least(F.coalesce(following, end), end)
    held = rows.withColumn("_until", until).where(F.col(time) < F.col("_until")).withColumn("since", F.col(time))
    gap = F.expr(f"INTERVAL {step}")
    return held.withColumn(time, F.explode(F.sequence(F.col(time), F.col("_until") - gap, gap))).drop("_until")


def latest_state(points: DataFrame, states: DataFrame, keys: list[str], time: str, order: list[str],
                 slice_seconds: int = 3600) -> DataFrame:
    """Add ``state`` to every row of ``points``: the key's latest row of ``states`` that is no later than the point.

    Both tables have the ``keys`` and a timestamp ``time``; of states at one time, the
    last by ``order`` holds. ``state`` is NULL before the first one. Points and
    states are merged in slices of time, and what held at the end of a slice is
    carried to the next ones, so a key with most of the rows never meets in one task.
    """
    values = [c for c in states.columns if c not in [*keys, time, *order]]
    s = states.select(*keys, F.col(time).alias("_at"), F.struct(time, *order, *values).alias("_state"))
    p = points.select(*keys, F.col(time).alias("_at"), F.struct(*points.columns).alias("_row"))
    merged = s.unionByName(p, allowMissingColumns=True)
    merged = merged.withColumn("_slice", F.floor(F.unix_seconds("_at") / slice_seconds))
    ends = merged.groupBy(*keys, "_slice").agg(F.max("_state").alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*keys, "_slice", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    # At one time, states come before points.
    so_far = Window.partitionBy(*keys, "_slice").orderBy("_at", F.col("_row").isNotNull(), "_state") \
        .rowsBetween(Window.unboundedPreceding, 0)
    found = merged.withColumn("_within", F.last("_state", ignorenulls=True).over(so_far)).where(F.col("_row").isNotNull())
    found = found.join(carried, [*keys, "_slice"], "left")
    return found.select("_row.*", F.coalesce("_within", "_carried").alias("state"))
