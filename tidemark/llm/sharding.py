"""Contiguous shards of near-equal bytes, from global prefix sums.

Rows are put in ``doc_id`` order over many partitions. The totals of the
partitions, summed up, tell each row how many bytes lie before it in the whole
table; the shard is the equal share of all bytes in which the row's middle
falls. No step needs more than one partition of rows in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import shared_dir


def shard_by_bytes(docs: DataFrame, n_shards: int = 16) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text) in one of ``n_shards`` shards.

    A row's size is the UTF-8 length of its text plus 1; a null text counts as
    empty. Shards hold consecutive doc_ids (nulls first) and differ from an
    equal share by less than the rows at their ends, so a text larger than a
    share leaves neighbouring shards empty. Repeated rows and repeated ids each
    get a place of their own. An empty table gives an empty result; other
    columns of ``docs`` are ignored.

    Returns doc_id, size, text_crc32, shard and slot (0, 1, ... in each shard).
    """
    spark = docs.sparkSession
    shared_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    # The running id parts rows that share one doc_id, so that a repeated id can't fill one partition.
    rows = (
        docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                    F.crc32(text).alias("text_crc32"), F.monotonically_increasing_id().alias("tie"))
        .repartitionByRange(parts, "doc_id", "tie")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    by_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    totals = (
        rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
        .select("part", F.coalesce(F.sum("bytes").over(by_part), F.lit(0)).alias("bytes_before"),
                F.coalesce(F.sum("n").over(by_part), F.lit(0)).alias("rows_before"),
                F.sum("bytes").over(everything).alias("all_bytes"))
    )
    in_part = Window.partitionBy("part").orderBy("doc_id", "tie")
    placed = (
        # One row for each partition: its size is bound by the partition count.
        rows.join(F.broadcast(totals), "part")
        .withColumn("before", F.col("bytes_before") + F.sum("size").over(in_part) - F.col("size"))
        .withColumn("place", F.col("rows_before") + F.row_number().over(in_part) - 1)
        .withColumn("shard", F.expr(f"cast((2 * before + size) * {int(n_shards)} div (2 * all_bytes) as int)"))
    )
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
