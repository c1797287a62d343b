"""Fusion queries: news buckets joined with odds, prices and macro values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import fusion as fu
from tidemark.plans.macro import rates_observations
from tidemark.plans.markets import market_odds_buckets
from tidemark.plans.news import gold_rows
from tidemark.plans.prices import clean_table, intraday_bars


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return fu.daily_values(clean_table(spark, data_dir), rates_observations(spark, data_dir))


def fusion_on_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return fu.fusion_on_bucket(gold_rows(spark, data_dir), market_odds_buckets(spark, data_dir))


def fusion_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return fu.fusion_on_date(gold_rows(spark, data_dir), _daily(spark, data_dir))


def intraday_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """News features beside the last intraday price of each ticker in the same 15 minutes."""
    return fu.fusion_on_intraday(gold_rows(spark, data_dir), intraday_bars(spark, data_dir))


def market_fusion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return fu.market_fusion(gold_rows(spark, data_dir), market_odds_buckets(spark, data_dir), _daily(spark, data_dir))


def _fusion_on_bucket_sql() -> str:
    from tidemark.plans import reference_sql
    return (
        f"WITH gold AS (\n{reference_sql('news_gold_build')}\n),\n"
        f"odds AS (\n{reference_sql('market_odds_buckets')}\n)\n"
        "SELECT coalesce(g.ts, o.bucket) AS ts, g.article_count, g.avg_tone, g.news_shock, o.label, o.last_price\n"
        "FROM gold g FULL OUTER JOIN odds o ON g.ts = o.bucket"
    )


# DuckDB statement of fusion_on_bucket: gold buckets full-outer-joined with
# the last odds per label on the 15-minute bucket.
FUSION_ON_BUCKET_SQL = _fusion_on_bucket_sql()
