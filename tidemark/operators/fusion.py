"""Cross-source joins: news buckets with market odds, prices and macro values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import bucket_floor
from tidemark.operators.dedup import first_per_key
from tidemark.operators.prices import best_record


def fusion_on_bucket(gold: DataFrame, odds: DataFrame) -> DataFrame:
    """Full outer join of gold features with odds on the 15-minute bucket.

    Buckets with only news or only odds appear with NULLs on the other
    side; a news bucket with odds for several labels gives a row per label.
    """
    g = gold.select("ts", "article_count", "avg_tone", "news_shock")
    o = odds.select(F.col("bucket").alias("ts"), "label", "last_price")
    return g.join(o, "ts", "full").select("ts", "article_count", "avg_tone", "news_shock", "label", "last_price")


def daily_values(clean_prices: DataFrame, macro: DataFrame, ticker: str = "^R10Y",
                 label: str = "note_10y") -> DataFrame:
    """Per date: the chosen ticker's value and every macro value as JSON text.

    Rate exports hold the close in the column value, so that is what counts. When
    the ticker has values under several labels on one date, the row with
    ``label`` wins, then the smallest label. Rows without a value don't count, and
    a date with none has no row.
    """
    rows = clean_prices.where((F.col("ticker") == ticker) & F.col("value").isNotNull()).withColumn(
        "_pref", (F.col("series_label") == label).cast("int"))
    px = first_per_key(rows, ["date"], [F.desc("_pref"), F.asc("series_label")]).select(
        "date", F.col("value").alias("r10y_close"))
    mv = macro.where(F.col("date").isNotNull() & F.col("value").isNotNull()).groupBy("date").agg(
        F.to_json(F.map_from_entries(F.array_sort(F.collect_list(F.struct("series_id", "value")))))
        .alias("macro_values"))
    return px.join(mv, "date", "full")


def fusion_on_date(gold: DataFrame, daily: DataFrame) -> DataFrame:
    """Left join of gold buckets to same-day values by UTC date (no lag).

    The daily side holds one row per date, so AQE broadcasts it whenever
    its measured size allows; every gold row is kept.
    """
    g = gold.withColumn("date", F.to_date("ts"))
    return g.join(daily, "date", "left").select("ts", "article_count", "r10y_close", "macro_values")


def fusion_on_intraday(gold: DataFrame, bars: DataFrame, minutes: int = 15) -> DataFrame:
    """Full outer join of gold features with the last bar of each ticker in the bucket.

    ``bars`` has ticker, bar_time, close and the columns by which the better of two
    records for one time is chosen. Buckets with only news or only bars stay.
    """
    b = bars.where(F.col("close").isNotNull() & F.col("bar_time").isNotNull()).withColumn("ts", bucket_floor(F.col("bar_time"), minutes))
    b = first_per_key(b, ["ticker", "ts"], [F.desc("bar_time"), *best_record()]).select("ts", "ticker", "bar_time", "close")
    g = gold.select("ts", "article_count", "avg_tone", "news_shock")
    return g.join(b, "ts", "full").select("ts", "ticker", "bar_time", "close", "article_count", "avg_tone", "news_shock")


def market_fusion(gold: DataFrame, odds: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per bucket: news features, last odds per label, daily values.

    Odds are gathered per bucket into a label -> price map (one entry per
    configured label); the daily values join on the bucket's UTC date.
    """
    o = odds.groupBy(F.col("bucket").alias("ts")).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("label", "last_price")))).alias("odds"),
        F.sum("trades").alias("trades"), F.sum("volume").alias("volume"))
    g = gold.select("ts", "article_count", "unique_domains", "english_ratio", "avg_tone", "tone_std",
                    "news_shock", "query_labels")
    j = g.join(o, "ts", "full").withColumn("date", F.to_date("ts"))
    return j.join(daily, "date", "left").select(
        "ts", "article_count", "unique_domains", "english_ratio", "avg_tone", "tone_std", "news_shock",
        "query_labels", "odds", "trades", "volume", "r10y_close", "macro_values")
