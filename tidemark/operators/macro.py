"""Macro series operators: category closure, typed observations, vintages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import file_safe_key, finite_number
from tidemark.operators.dedup import first_per_key
from tidemark.session import shared_dir


def reachable_categories(categories: DataFrame, root: int = 22) -> DataFrame:
    """Categories reachable from ``root`` by parent-to-child edges, with depth.

    A breadth-first walk: each level joins the frontier to the edges and
    keeps only categories not seen before (``left_anti``), so every category
    counts once and cycles end. ``depth`` is the fewest edges from the root.
    Each level is checkpointed to the shared folder, and the set seen so far
    is the flat union of those levels: without the cut, every level's plan
    would nest all earlier ones.
    """
    spark = categories.sparkSession
    shared_dir(spark)
    edges = categories.select(F.col("parent_id").alias("parent"), F.col("category_id").alias("child")) \
        .where(F.col("parent").isNotNull()).distinct().cache()
    frontier = spark.createDataFrame([(int(root), 0)], "category_id bigint, depth bigint")
    levels = [frontier]
    level = 0
    while True:
        level += 1
        # Everything found so far is a flat union of checkpointed levels.
        seen = reduce(DataFrame.unionByName, levels).select("category_id")
        step = (frontier.join(edges, frontier["category_id"] == edges["parent"])
                .select(F.col("child").alias("category_id")).distinct()
                .join(seen, "category_id", "left_anti")
                .withColumn("depth", F.lit(level).cast("long")))
        step = step.checkpoint()
        if step.isEmpty():
            break
        levels.append(step)
        frontier = step
    edges.unpersist()
    return reduce(DataFrame.unionByName, levels)


def category_series(categories: DataFrame, series: DataFrame, root: int = 22) -> DataFrame:
    """Distinct series in the root's subtree, each at its smallest depth."""
    cats = reachable_categories(categories, root)
    return (series.select("series_id", "category_id").join(cats, "category_id")
            .groupBy("series_id").agg(F.min("depth").alias("depth")))


def typed_observations(obs: DataFrame) -> DataFrame:
    """Distinct delivered rows with a parsed date and a finite value or NULL."""
    o = obs.dropDuplicates()
    return o.withColumns({
        "date": F.try_to_date(F.col("date"), "yyyy-MM-dd"),
        "value": finite_number(F.col("value")),
    })


def in_date_range(obs: DataFrame, start=None, end=None) -> DataFrame:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date") >= F.to_date(F.lit(str(start))))
    if end is not None:
        cond = cond & (F.col("date") <= F.to_date(F.lit(str(end))))
    return obs.where(cond)


def latest_vintage(obs: DataFrame) -> DataFrame:
    """One row per (series_id, date): the latest ``realtime_start``."""
    return first_per_key(obs, ["series_id", "date"], [F.desc("realtime_start"), F.asc_nulls_last("value")])


def series_observations(obs: DataFrame, series_ids: DataFrame) -> DataFrame:
    """Typed observations of the given series (exact, case-sensitive ids)."""
    keep = obs.join(series_ids.select("series_id").distinct(), "series_id", "left_semi")
    return latest_vintage(typed_observations(keep)).select("series_id", "date", "value")


def with_file_key(df: DataFrame, col: str = "series_id") -> DataFrame:
    return df.withColumn("file_key", file_safe_key(F.col(col)))
