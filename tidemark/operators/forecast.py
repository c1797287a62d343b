"""Model-ready features of decision odds, without look-ahead, and a forecast of their next change."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.news import add_tone_momentum, add_volume_momentum

NEWS = ["article_count", "avg_tone", "news_shock", "article_count_change_1h", "tone_change_1h"]
# Daily market values by the column they fill.
DAILY_TICKERS = {"market_close": "QBRD", "volatility_close": "^VOLX", "yield_10y": "^R10Y", "rate_futures": "FFQ=F"}
FEATURES = ["probability", *NEWS, *DAILY_TICKERS]


def values_known_by_day(clean_prices: DataFrame, days: DataFrame, tickers: dict[str, str], lag_days: int = 1) -> DataFrame:
    """For each ``day`` of ``days``, the latest value of every ticker that is at least ``lag_days`` old.

    Of several labels on one date, the first by alphabet that has a value counts. The
    window has no key: it runs over one row per day.
    """
    p = clean_prices.where(F.col("ticker").isin(*tickers.values()) & F.col("value").isNotNull())
    p = p.groupBy("ticker", "date").agg(F.min_by("value", "series_label").alias("value"))
    by_day = p.groupBy(F.date_add("date", lag_days).alias("day")).agg(
        *[F.max(F.when(F.col("ticker") == t, F.col("value"))).alias(name) for name, t in tickers.items()])
    every = days.select("day").distinct().join(by_day, "day", "full")
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return every.select("day", *[F.last(name, ignorenulls=True).over(so_far).alias(name) for name in tickers])


def feature_table(series: DataFrame, gold: DataFrame, clean_prices: DataFrame, lag_days: int = 1, minutes: int = 15) -> DataFrame:
    """Each row of the odds ``series`` with news of its bucket, older market values, and the next hour's change.

    No column but ``target`` changes with anything dated after the bucket's end.
    """
    news = add_tone_momentum(add_volume_momentum(gold, [4], "ts"), [4], "ts").select("ts", *NEWS)
    # The series has no gaps, so an hour later is a fixed number of rows on.
    later = F.lead("probability", 60 // minutes).over(Window.partitionBy("slug", "token_id").orderBy("ts"))
    s = series.select("slug", "token_id", "ts", "probability", (later - F.col("probability")).alias("target"), F.to_date("ts").alias("day"))
    daily = values_known_by_day(clean_prices, s, DAILY_TICKERS, lag_days)
    return s.join(news, "ts", "left").join(daily, "day", "left").select("slug", "token_id", "ts", *FEATURES, "target")


def fit_forecast(training: DataFrame) -> PipelineModel:
    """A ridge regression of ``target`` on the features, each held within the range that ``training`` has.

    A missing value counts as the feature's mean. A feature that is always missing is constant, which adds nothing.
    """
    stats = training.agg(*[f(F.col(c).cast("double")).alias(f"{c}_{f.__name__}") for c in FEATURES for f in (F.avg, F.min, F.max)]).first().asDict()

    def within(c: str) -> str:
        mean, low, high = (stats[f"{c}_{k}"] or 0.0 for k in ("avg", "min", "max"))
        return f"greatest({low!r}D, least({high!r}D, coalesce(cast({c} as double), {mean!r}D))) AS {c}_in"

    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {', '.join(map(within, FEATURES))} FROM __THIS__"),
        VectorAssembler(inputCols=[f"{c}_in" for c in FEATURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LinearRegression(featuresCol="features", labelCol="target", predictionCol="predicted", regParam=0.001,
                         standardization=False, solver="normal"),
    ]).fit(training)


def forecast_errors(scored: DataFrame) -> DataFrame:
    """Root mean squared error of the forecast and of always forecasting no change."""
    return scored.agg(F.sqrt(F.avg(F.pow(F.col("predicted") - F.col("actual"), 2))).alias("forecast"),
                      F.sqrt(F.avg(F.pow(F.col("actual"), 2))).alias("no_change"))


def influence(model: PipelineModel) -> list[tuple[str, float]]:
    """How much the forecast moves with one standard deviation of each feature."""
    return [(c, float(w)) for c, w in zip(FEATURES, model.stages[-1].coefficients)]
