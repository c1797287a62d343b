"""Odds jobs: the decision odds series, its drivers and forecast, trading costs and news reactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import analysis, forecast, markets, odds
from tidemark.plans import macro, news, prices
from tidemark.session import configure, new_output_dir
from tidemark.sinks.files import stored, write_parquet
from tidemark.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, name)


def decision_odds_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuous 15-minute odds of every outcome, for each event summing to one."""
    return odds.odds_series(_t(spark, data_dir, "token_trades"), _t(spark, data_dir, "event_markets"))


def trade_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effective spread and price impact of each token's trades by day, against the books that stood then."""
    tops = markets.token_book_top(_t(spark, data_dir, "book_snapshots"))
    return odds.trade_costs(_t(spark, data_dir, "token_trades"), tops)


def odds_feature_table(spark: SparkSession, data_dir: str, lag_days: int = 1) -> DataFrame:
    """The odds series with what was known of news and markets at each moment, and the next hour's change."""
    return forecast.feature_table(decision_odds_series(spark, data_dir), news.gold_rows(spark, data_dir),
                                  prices.clean_table(spark, data_dir), lag_days)


def odds_forecast_model(spark: SparkSession, data_dir: str, split: str = "2024-11-01 00:00:00") -> DataFrame:
    """Forecast the next hour's change from ``split`` on, by a model that learned from all rows before it.

    Rows whose target reaches past ``split`` are not learned from. The model, its error
    beside that of forecasting no change, and the weight of each feature are written
    to a new folder. Without a row to learn from there is no forecast.
    """
    rows = stored(odds_feature_table(spark, data_dir).where(F.col("target").isNotNull()), "odds_features")
    at = F.lit(split).cast("timestamp")
    training, later = rows.where(F.col("ts") <= at - F.expr("INTERVAL 75 minutes")), rows.where(F.col("ts") >= at)
    if training.isEmpty():
        return spark.createDataFrame([], FORECAST_SCHEMA)
    model = forecast.fit_forecast(training)
    scored = model.transform(later).select("slug", "token_id", "ts", F.col("target").alias("actual"), "predicted")
    out = new_output_dir(spark, "odds_forecast_model")
    model.write().save(f"{out}/model")
    write_parquet(scored, f"{out}/forecast")
    scored = spark.read.schema(FORECAST_SCHEMA).parquet(f"{out}/forecast")
    forecast.forecast_errors(scored).write.json(f"{out}/errors")
    spark.createDataFrame(forecast.influence(model), "feature string, weight double").coalesce(1).write.json(f"{out}/influence")
    return scored


FORECAST_SCHEMA = schemas._struct(("slug", schemas.S), ("token_id", schemas.S), ("ts", schemas.TS), ("actual", schemas.D), ("predicted", schemas.D))


def odds_reaction_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes from each news burst to the first trade of each outcome that moved its price by two cents."""
    arts = analysis.analysis_articles(_t(spark, data_dir, "news_articles"))
    # Stored, so that the search for bursts is not repeated for the join that uses them.
    bursts = stored(analysis.hourly_shocks(arts), "bursts")
    return odds.reaction_latency(bursts, _t(spark, data_dir, "token_trades"), _t(spark, data_dir, "event_markets"))


def driver_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily values of everything that may move the odds: rows (feed, driver, date, value)."""
    px = prices.clean_table(spark, data_dir).select(
        F.lit("price").alias("feed"), F.concat_ws("|", "ticker", "series_label").alias("driver"), "date", "value")
    obs = macro.rates_observations(spark, data_dir).select(F.lit("macro").alias("feed"), F.col("series_id").alias("driver"), "date", "value")
    days = news.silver_articles(spark, data_dir).groupBy(F.to_date("ts_utc").alias("date")).agg(
        F.count(F.lit(1)).cast("double").alias("article_count"), F.avg("tone").alias("avg_tone"))
    said = days.select(F.lit("news").alias("feed"), "date", F.explode(F.create_map(
        F.lit("article_count"), "article_count", F.lit("avg_tone"), "avg_tone")).alias("driver", "value"))
    return px.unionByName(obs).unionByName(said)


def odds_driver_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of daily odds changes with prices, macro series and news, from five days before to five after."""
    series = decision_odds_series(spark, data_dir)
    daily = series.groupBy("slug", "token_id", F.to_date("ts").alias("date")).agg(F.max_by("probability", "ts").alias("value"))
    return odds.driver_lags(daily, driver_values(spark, data_dir))


def venue_odds_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """When, how long and how far the two trading venues disagree about the same rate decision."""
    contracts = _t(spark, data_dir, "contract_markets")
    trades = markets.contract_trades_export(_t(spark, data_dir, "contract_trades"), contracts)
    return odds.venue_gaps(decision_odds_series(spark, data_dir), _t(spark, data_dir, "event_markets"), trades, contracts)
