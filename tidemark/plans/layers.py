"""Readers of the written news layers: bronze CSV, silver Parquet, gold features.

Each reader takes the folder a job wrote and returns the layer with one
explicit schema, so no file is sampled for inference and every load of a
layer has the same types. Partition folders (``day=``, ``dt=``, ``hour=``)
are discovered as text columns, which keeps ``dt='2024-09-03'`` and
``hour='07'`` exactly as written and lets a filter on them prune folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import compact_utc_time, two_digit_hour, ymd
from tidemark.operators import news
from tidemark.plans.news import GOLD_SCHEMA, SILVER_SCHEMA
from tidemark.session import exists
from tidemark.sinks.files import read_csv

BRONZE_COLUMNS = [f.name for f in schemas.NEWS_ARTICLES.fields]
_DAILY_SCHEMA = schemas.T.StructType(schemas.NEWS_ARTICLES.fields + [schemas.T.StructField("day", schemas.S)])


def read_bronze(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Bronze hits under ``bronze_dir``.

    The combined set (``combined/``) is read when it exists; otherwise every
    daily set (``daily/day=*``) is read together, one multi-folder scan.
    Raises ``FileNotFoundError`` when the folder holds neither.
    """
    root = bronze_dir.rstrip("/")
    if exists(spark, f"{root}/combined"):
        return read_csv(spark, f"{root}/combined", schemas.NEWS_ARTICLES).select(*BRONZE_COLUMNS)
    if exists(spark, f"{root}/daily"):
        return read_csv(spark, f"{root}/daily", _DAILY_SCHEMA).select(*BRONZE_COLUMNS)
    raise FileNotFoundError(f"no combined or daily bronze CSV under {bronze_dir}")


def read_silver_layer(spark: SparkSession, silver_dir: str, bronze_dir: str | None = None) -> DataFrame:
    """Silver articles from Parquet under ``silver_dir``, else cleaned from bronze.

    Silver files written before ``ts_utc`` was stored get it from
    ``seendate``; ``dt`` and ``hour`` come from the partition folders.
    Without silver files, bronze under ``bronze_dir`` is cleaned the way a
    silver build does it. Raises ``FileNotFoundError`` when neither exists.
    """
    if exists(spark, silver_dir):
        s = spark.read.schema(SILVER_SCHEMA).parquet(silver_dir)
        ts = F.coalesce(F.col("ts_utc"), compact_utc_time(F.col("seendate")))
        return s.withColumn("ts_utc", ts).select(*news.SILVER_COLUMNS)
    if bronze_dir is not None:
        return news.clean_articles(read_bronze(spark, bronze_dir)).select(*news.SILVER_COLUMNS)
    raise FileNotFoundError(f"no silver Parquet under {silver_dir} and no bronze folder given")


def read_gold(spark: SparkSession, gold_dir: str) -> DataFrame:
    """Gold features under ``gold_dir``: the CSV copy if present, else Parquet.

    A gold build writes ``gold/`` (Parquet) and ``gold_csv/``; both are read
    with the same schema, and ``dt``/``hour`` are filled from ``ts`` when a
    copy lacks them.
    """
    root = gold_dir.rstrip("/")
    if exists(spark, f"{root}/gold_csv"):
        g = read_csv(spark, f"{root}/gold_csv", GOLD_SCHEMA)
    elif exists(spark, f"{root}/gold"):
        g = spark.read.schema(GOLD_SCHEMA).parquet(f"{root}/gold")
    else:
        raise FileNotFoundError(f"no gold CSV or Parquet under {gold_dir}")
    return g.withColumns({
        "ts_utc": F.coalesce(F.col("ts_utc"), F.col("ts")),
        "dt": F.coalesce(F.col("dt"), ymd("ts")),
        "hour": F.coalesce(F.col("hour"), two_digit_hour("ts")),
    }).select(*news.GOLD_COLUMNS)
