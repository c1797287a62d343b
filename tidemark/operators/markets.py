"""Prediction-market and exchange operators: labels, YES tokens, books, odds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import bucket_floor, iso_instant, new_york_time, two_digit_hour, ymd
from tidemark.operators.joins import broadcast_if_small


def configured_markets(events: DataFrame) -> DataFrame:
    """One row per market with a condition id, with its YES and NO token ids."""
    m = events.where(F.col("condition_id").isNotNull())
    yes = F.array_position(F.col("outcomes"), F.lit("Yes"))
    no = F.array_position(F.col("outcomes"), F.lit("No"))
    return m.select(
        "slug", "label", "condition_id", "question",
        F.when(yes > 0, F.try_element_at(F.col("token_ids"), yes.cast("int"))).alias("yes_token_id"),
        F.when(no > 0, F.try_element_at(F.col("token_ids"), no.cast("int"))).alias("no_token_id"),
    )


def distinct_token_trades(trades: DataFrame) -> DataFrame:
    """Token trades with verbatim repeated rows counted once."""
    return trades.dropDuplicates()


def with_trade_times(trades: DataFrame) -> DataFrame:
    """``utc_time`` from epoch seconds and its New York wall-clock time."""
    utc = F.timestamp_seconds(F.col("timestamp"))
    return trades.withColumn("utc_time", utc).withColumn("ny_time", new_york_time(F.col("utc_time")))


def token_trades_typed(trades: DataFrame) -> DataFrame:
    t = with_trade_times(distinct_token_trades(trades)).withColumn("side", F.upper("side"))
    return t.withColumns({"dt": ymd("utc_time"), "hour": two_digit_hour("utc_time")})


def label_trades(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Inner join of trades with configured markets on condition id.

    Markets are a small configuration table, broadcast after a size check,
    so trades of a hot market never gather in one shuffle partition.
    """
    m = broadcast_if_small(markets.select("condition_id", "label", "slug", "question"))
    return trades.join(m, "condition_id", "inner")


def yes_tokens(trades: DataFrame) -> DataFrame:
    """Per market, the token of its earliest trade priced above 0.5.

    Earliest is by (timestamp, tx_hash, token_id). One row per market that
    has such a trade; a partial aggregate, so hot markets are combined
    map-side before the shuffle.
    """
    key = F.struct("timestamp", "tx_hash", "token_id")
    return (trades.where(F.col("price") > 0.5).groupBy("condition_id")
            .agg(F.min_by("token_id", key).alias("yes_token")))


def keep_yes_token(trades: DataFrame) -> DataFrame:
    """Keep each market's YES-token trades; all trades when it has none.

    The picks (one row per market) are aggregated once and stored, then
    broadcast after a size check; trades of a hot market stay spread.
    """
    picks = broadcast_if_small(yes_tokens(trades), materialize=True)
    j = trades.join(picks, "condition_id", "left")
    return j.where(F.col("yes_token").isNull() | (F.col("token_id") == F.col("yes_token"))).drop("yes_token")


def token_trades_export(trades: DataFrame, events: DataFrame) -> DataFrame:
    """Labelled YES-token trades with UTC and New York times."""
    t = label_trades(distinct_token_trades(trades), configured_markets(events))
    t = with_trade_times(keep_yes_token(t))
    return t.select(
        "label", "slug", "question", "condition_id", "token_id", "tx_hash", "side", "price", "size",
        "timestamp", "utc_time", "ny_time",
    )


def contract_trades_typed(trades: DataFrame) -> DataFrame:
    """One row per trade id with parsed creation time in UTC and New York."""
    t = trades.dropDuplicates(["trade_id"])
    return t.withColumn("created_time_utc", iso_instant(F.col("created_time"))).withColumn(
        "created_time_ny", new_york_time(F.col("created_time_utc")))


def contract_trades_export(trades: DataFrame, contracts: DataFrame) -> DataFrame:
    """Trades of configured contracts, labelled, with price in dollars."""
    c = broadcast_if_small(contracts.select(F.col("market_ticker").alias("ticker"), "label"))
    t = contract_trades_typed(trades).join(c, "ticker", "inner")
    return t.withColumn("price", F.col("yes_price") / 100).select(
        "trade_id", "ticker", "label", "created_time", "created_time_utc", "created_time_ny", "yes_price",
        "no_price", "price", "count", "taker_side",
    )


TRADE_LAYOUT = ["venue", "ts", "token_id", "market_ticker", "side", "price", "size", "tx_hash", "count", "dt", "hour"]


def trades_conform(token_trades: DataFrame, contract_trades: DataFrame) -> DataFrame:
    """Both venues' trades in one silver layout with ts, dt and hour."""
    tok = distinct_token_trades(token_trades).select(
        F.lit("token").alias("venue"), F.timestamp_seconds("timestamp").alias("ts"), "token_id",
        F.lit(None).cast("string").alias("market_ticker"), F.upper("side").alias("side"), "price", "size",
        "tx_hash", F.lit(None).cast("long").alias("count"))
    con = contract_trades_typed(contract_trades).where(F.col("created_time_utc").isNotNull()).select(
        F.lit("contract").alias("venue"), F.col("created_time_utc").alias("ts"),
        F.lit(None).cast("string").alias("token_id"), F.col("ticker").alias("market_ticker"),
        F.col("taker_side").alias("side"), (F.col("yes_price") / 100).alias("price"),
        F.lit(None).cast("double").alias("size"), F.lit(None).cast("string").alias("tx_hash"), "count")
    both = tok.unionByName(con)
    return both.withColumns({"dt": ymd("ts"), "hour": two_digit_hour("ts")}).select(*TRADE_LAYOUT)


def _side_levels(side: str):
    return F.filter(F.col("levels"), lambda lv: lv["side"] == side)


def _best(side: str, highest: bool) -> F.Column:
    prices = F.transform(_side_levels(side), lambda lv: lv["price"])
    return F.array_max(prices) if highest else F.array_min(prices)


def _size_at(side: str, price_col: str) -> F.Column:
    at = F.filter(_side_levels(side), lambda lv: lv["price"] == F.col(price_col))
    total = F.aggregate(F.transform(at, lambda lv: lv["size"]), F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.col(price_col).isNotNull(), total)


def token_book_top(books: DataFrame) -> DataFrame:
    """Best bid and ask with summed sizes at those prices, and the spread."""
    b = books.where(F.col("venue") == "token").dropDuplicates(["snapshot_seq"])
    b = b.withColumns({"best_bid_price": _best("bid", True), "best_ask_price": _best("ask", False)})
    b = b.withColumns({
        "best_bid_size": _size_at("bid", "best_bid_price"),
        "best_ask_size": _size_at("ask", "best_ask_price"),
        "spread": F.col("best_ask_price") - F.col("best_bid_price"),
    })
    return b.select(
        F.col("market_key").alias("token_id"), "ts", "snapshot_seq", "best_bid_price", "best_bid_size",
        "best_ask_price", "best_ask_size", "spread", ymd("ts").alias("dt"), two_digit_hour("ts").alias("hour"),
    )


def contract_orderbook_top(books: DataFrame) -> DataFrame:
    """Best yes and no bids in dollars; each ask is one minus the other bid."""
    b = books.where(F.col("venue") == "contract").dropDuplicates(["snapshot_seq"])
    b = b.withColumns({"yes_bid": _best("yes", True) / 100, "no_bid": _best("no", True) / 100})
    b = b.withColumns({"yes_ask": 1 - F.col("no_bid"), "no_ask": 1 - F.col("yes_bid")})
    return b.select(
        F.col("market_key").alias("market_ticker"), "ts", "snapshot_seq", "yes_bid", "yes_ask", "no_bid",
        "no_ask", ymd("ts").alias("dt"), two_digit_hour("ts").alias("hour"),
    )


def token_price_history(points: DataFrame) -> DataFrame:
    """Distinct price points as cents and probability, with ts, dt and hour."""
    p = points.dropDuplicates().withColumn("ts", F.timestamp_seconds("t"))
    return p.select(
        "token_id", "ts", (F.col("p") * 100).alias("price_cents"), F.col("p").alias("probability"),
        ymd("ts").alias("dt"), two_digit_hour("ts").alias("hour"),
    )


def odds_buckets(export: DataFrame, minutes: int = 15) -> DataFrame:
    """Last traded YES price, trade count and volume per (label, bucket)."""
    t = export.where(F.col("price").isNotNull()).withColumn("bucket", bucket_floor(F.col("utc_time"), minutes))
    latest = F.struct("timestamp", "tx_hash", "price", "size")
    return t.groupBy("label", "bucket").agg(
        F.max_by("price", latest).alias("last_price"),
        F.count(F.lit(1)).alias("trades"),
        F.sum("size").alias("volume"),
    )
