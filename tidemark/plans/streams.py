"""Stream queries over a table folder: each runs its stream to completion.

The table's files are the stream's input, whether it is one file or a folder of
them, and all that is there is one batch; the stream state, outputs and checkpoints
live under a fresh folder of the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import exists, new_output_dir
from tidemark.sources.tables import table_path
from tidemark.streaming import news as sn
from tidemark.streaming import odds as so


def table_files(data_dir: str, name: str) -> str:
    """A table's path as a pattern: a stream takes a single file only by one, and a folder either way."""
    return f"{table_path(data_dir, name)[:-1]}[t]"


def stream_news_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_dir(spark, "stream_news_ingest")
    sn.run_stream_ingest(spark, table_files(data_dir, "news_pulls"), out, files_per_batch=None)
    return sn.stream_silver(spark, out)


def stream_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_dir(spark, "stream_window_features")
    sn.run_window_stream(spark, table_files(data_dir, "news_pulls"), out, files_per_batch=None)
    return spark.read.schema(sn.WINDOW_SCHEMA).parquet(f"{out}/windows")


def stream_gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_dir(spark, "stream_gold_refresh")
    sn.run_gold_refresh(spark, table_files(data_dir, "news_articles"), out, files_per_batch=None)
    g = spark.read.parquet(f"{out}/gold")
    return g.select("ts", "article_count", "unique_domains", "english_ratio", "avg_tone", "tone_std", "top_domains",
                    "query_labels", "news_shock").withColumn("article_count", F.col("article_count").cast("long"))


def stream_odds_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute price bars of every outcome token, kept by a stream of trades."""
    out = new_output_dir(spark, "stream_odds_bars")
    so.run_bar_stream(spark, table_files(data_dir, "token_trades"), out, files_per_batch=None)
    if not exists(spark, f"{out}/bars"):
        return spark.createDataFrame([], so.BAR_SCHEMA).drop("day")
    return spark.read.schema(so.BAR_SCHEMA).parquet(f"{out}/bars").drop("day")
