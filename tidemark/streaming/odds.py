"""Price bars of outcome tokens, kept current while trades stream in.

Every batch stores its distinct trades under the days they were made on, then works
out the bars of those days again from all their trades. So a bar depends on which
trades have landed and on nothing else: not on their order, on how they were split
into batches, or on a batch that was cut short or came twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import bucket_floor, ymd
from tidemark.session import configure
from tidemark.sinks.files import spread_by_partition, write_parquet

BAR_SCHEMA = schemas._struct(
    ("token_id", schemas.S), ("minute", schemas.TS), ("open", schemas.D), ("high", schemas.D), ("low", schemas.D),
    ("close", schemas.D), ("volume", schemas.D), ("trades", schemas.L), ("day", schemas.S))


def minute_bars(trades: DataFrame, minutes: int = 1) -> DataFrame:
    """Bars of the distinct ``trades`` that have a price: one row per token and minute with a trade."""
    t = trades.where(F.col("price").isNotNull()).dropDuplicates()
    t = t.withColumn("minute", bucket_floor(F.timestamp_seconds("timestamp"), minutes))
    order = F.struct("timestamp", "tx_hash", "price")
    return t.groupBy("token_id", "minute").agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.sum("size").alias("volume"), F.count(F.lit(1)).alias("trades"))


def merge_trades(spark: SparkSession, trades: DataFrame, epoch: int, out_dir: str) -> list[str]:
    """Store one batch of trades and renew the bars of the days it touched; returns those days."""
    fields = [f.name for f in schemas.TOKEN_TRADES.fields]
    landed = trades.select(*fields).where(F.col("price").isNotNull()).dropDuplicates()
    landed = landed.withColumns({"day": ymd(F.timestamp_seconds("timestamp")), "epoch": F.lit(epoch).cast("long")})
    # One folder for each day and batch: a batch that comes again writes the same ones.
    write_parquet(spread_by_partition(landed, ["day", "epoch"]), f"{out_dir}/trades", ["day", "epoch"], dynamic=True)
    stored = spark.read.schema(landed.schema).parquet(f"{out_dir}/trades")
    days = sorted(r["day"] for r in stored.where(F.col("epoch") == epoch).select("day").distinct().collect())
    if days:
        bars = minute_bars(stored.where(F.col("day").isin(days)).select(*fields)).withColumn("day", ymd("minute"))
        write_parquet(spread_by_partition(bars, ["day"]), f"{out_dir}/bars", ["day"], dynamic=True)
    return days


def run_bar_stream(spark: SparkSession, landing: str, out_dir: str, files_per_batch: int | None = 1) -> None:
    """Landed trades to bars under ``out_dir`` until the input is used up; a later call goes on from there."""
    configure(spark)
    reader = spark.readStream.schema(schemas.TOKEN_TRADES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def batch(df: DataFrame, epoch: int) -> None:
        merge_trades(df.sparkSession, df, epoch, out_dir)

    q = (reader.parquet(landing).writeStream.foreachBatch(batch).option("checkpointLocation", f"{out_dir}/_checkpoint/bars")
         .trigger(availableNow=True).start())
    q.awaitTermination()
