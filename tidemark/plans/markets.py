"""Market jobs: configured markets, labelled trades, books and odds buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import markets as mk
from tidemark.session import configure, new_output_dir
from tidemark.sinks.files import read_csv, spread_by_partition, write_csv
from tidemark.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, name)


def event_markets_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.configured_markets(_t(spark, data_dir, "event_markets"))


def token_trades_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    t = mk.token_trades_typed(_t(spark, data_dir, "token_trades"))
    return t.select("tx_hash", "condition_id", "token_id", "side", "price", "size", "timestamp", "utc_time",
                    "ny_time", "dt", "hour")


def contract_trades_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    t = mk.contract_trades_typed(_t(spark, data_dir, "contract_trades"))
    return t.select("trade_id", "ticker", "created_time_utc", "created_time_ny", "yes_price", "no_price", "count",
                    "taker_side")


def market_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = mk.distinct_token_trades(_t(spark, data_dir, "token_trades"))
    markets = mk.configured_markets(_t(spark, data_dir, "event_markets"))
    return mk.label_trades(trades, markets).select(
        "tx_hash", "condition_id", "token_id", "price", "timestamp", "label", "slug", "question")


def yes_token_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    trades = mk.distinct_token_trades(_t(spark, data_dir, "token_trades"))
    return mk.keep_yes_token(trades).select("condition_id", "token_id", "tx_hash", "price", "size", "timestamp")


def trades_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.trades_conform(_t(spark, data_dir, "token_trades"), _t(spark, data_dir, "contract_trades"))


def token_book_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.token_book_top(_t(spark, data_dir, "book_snapshots"))


def contract_orderbook_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.contract_orderbook_top(_t(spark, data_dir, "book_snapshots"))


def token_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.token_price_history(_t(spark, data_dir, "token_prices"))


def labelled_token_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token trades export rows, computed without writing."""
    return mk.token_trades_export(_t(spark, data_dir, "token_trades"), _t(spark, data_dir, "event_markets"))


def token_trades_export(spark: SparkSession, data_dir: str) -> DataFrame:
    export = labelled_token_trades(spark, data_dir)
    schema = export.schema
    out = new_output_dir(spark, "token_trades_export")
    write_csv(spread_by_partition(export, ["label"]), out, ["label"])
    back = read_csv(spark, out, schema)
    return back.select(*[f.name for f in schema.fields])


def contract_trades_export(spark: SparkSession, data_dir: str) -> DataFrame:
    export = mk.contract_trades_export(_t(spark, data_dir, "contract_trades"), _t(spark, data_dir, "contract_markets"))
    schema = export.schema
    out = new_output_dir(spark, "contract_trades_export")
    write_csv(spread_by_partition(export, ["ticker"]), f"{out}/trades", ["ticker"])
    back = read_csv(spark, f"{out}/trades", schema)
    back.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows")).coalesce(1).write.mode("overwrite").json(
        f"{out}/audit")
    return back.select(*[f.name for f in schema.fields])


def market_odds_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return mk.odds_buckets(labelled_token_trades(spark, data_dir))
