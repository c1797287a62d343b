"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_dir


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) reaches: rows (node, component).

    Every round ties the neighbours of each node to the smallest among them,
    first the larger neighbours, then the smaller ones. Trees of depth one are
    left after about log(n) rounds. Edges from a node to itself are ignored.
    """
    shared_dir(edges.sparkSession)
    # From here on a > b.
    now = edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.unionByName(least.where(F.col("m") < F.col("a")).select("a", F.col("m").alias("b"))).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            roots = now.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        seen = state
