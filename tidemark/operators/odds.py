"""Decision odds over time: a gap-free series, what moves it, how fast, and what trading costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import bucket_floor
from tidemark.operators.markets import configured_markets, distinct_token_trades
from tidemark.operators.timeline import hold_until_next, latest_state

LATEST_TRADE = ["timestamp", "tx_hash", "price"]


def yes_outcomes(events: DataFrame) -> DataFrame:
    """The distinct YES tokens of each event (slug) that have a condition id, with the event's latest end date."""
    named = configured_markets(events).select("slug", "condition_id", F.col("yes_token_id").alias("token_id"))
    ends = events.select("slug", "condition_id", "end_date")
    return named.join(ends, ["slug", "condition_id"]).where(F.col("token_id").isNotNull()).groupBy("slug", "token_id").agg(
        F.max("end_date").alias("end_date"))


def last_prices(trades: DataFrame, minutes: int) -> DataFrame:
    """The price of each token's latest trade in every bucket that has one: rows (token_id, ts, price)."""
    t = trades.where(F.col("price").isNotNull()).withColumn("ts", bucket_floor(F.timestamp_seconds("timestamp"), minutes))
    return t.groupBy("token_id", "ts").agg(F.max_by("price", F.struct(*LATEST_TRADE)).alias("price"))


def odds_series(trades: DataFrame, events: DataFrame, minutes: int = 15) -> DataFrame:
    """Probability of every outcome of every event in each bucket, with no gaps.

    An event's buckets run from its first trade to its last. An outcome has a row
    from its own first trade on; between trades its last price stands. The prices of
    a bucket are scaled to sum to one (NULL if all are 0). Trades are first brought
    down to one price a bucket, so nothing after that grows with their number.
    """
    traded = last_prices(trades, minutes).join(yes_outcomes(events).select("slug", "token_id"), "token_id")
    end = F.max("ts").over(Window.partitionBy("slug")) + F.expr(f"INTERVAL {minutes} minutes")
    held = hold_until_next(traded.withColumn("_end", end), ["slug", "token_id"], "ts", F.col("_end"), f"{minutes} minutes")
    total = F.sum("price").over(Window.partitionBy("slug", "ts"))
    return held.select("slug", "token_id", "ts", F.col("price").alias("raw_price"),
                       F.try_divide("price", total).alias("probability"), (F.col("ts") == F.col("since")).alias("traded"))


def trade_costs(trades: DataFrame, book_tops: DataFrame, later: str = "1 hour") -> DataFrame:
    """Trading cost and price impact per token and UTC day.

    ``effective_spread`` is twice the distance of a trade's price from the middle of
    the book that stood then; ``impact`` is how far the middle moved ``later`` in the
    direction of the trade. Both are means weighted by size, NULL if nothing counts.
    """
    books = book_tops.select("token_id", "ts", "snapshot_seq", ((F.col("best_bid_price") + F.col("best_ask_price")) / 2).alias("mid"))
    t = distinct_token_trades(trades).where(F.col("price").isNotNull())
    t = t.select("token_id", F.timestamp_seconds("timestamp").alias("ts"), F.upper("side").alias("side"), "price", "size")
    t = latest_state(t, books, ["token_id"], "ts", ["snapshot_seq"])
    t = t.withColumns({"dt": F.to_date("ts"), "mid": F.col("state.mid"), "ts": F.col("ts") + F.expr(f"INTERVAL {later}")}).drop("state")
    t = latest_state(t, books, ["token_id"], "ts", ["snapshot_seq"])
    spread = 2 * F.abs(F.col("price") - F.col("mid"))
    sign = F.when(F.col("side") == "BUY", 1).when(F.col("side") == "SELL", -1)
    moved = sign * (F.col("state.mid") - F.col("mid"))

    def weighted(value: F.Column) -> F.Column:
        return F.try_divide(F.sum(F.col("size") * value), F.sum(F.when(value.isNotNull(), F.col("size"))))

    return t.groupBy("token_id", "dt").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("size").alias("volume"), F.count("mid").alias("quoted"),
        weighted(spread).alias("effective_spread"), weighted(moved).alias("impact"))


def reaction_latency(bursts: DataFrame, trades: DataFrame, events: DataFrame, move: float = 0.02,
                     horizon_hours: int = 24) -> DataFrame:
    """How long each outcome took to reprice after a news burst.

    ``bursts`` has one row per ``hour``. An outcome counts if it traded before the hour
    and its event had not ended by that day. Each burst is laid out over the hours of its
    horizon, so trades meet it by equal token and hour instead of a range.
    """
    hour = F.expr("INTERVAL 1 hour")
    known = last_prices(trades, 60).withColumn("hour", F.col("ts") + hour).drop("ts")
    known = known.join(yes_outcomes(events), "token_id")
    end = F.date_add("end_date", 1).cast("timestamp")
    before = hold_until_next(known, ["slug", "token_id"], "hour", end, "1 hour").join(bursts.select("hour"), "hour")
    before = before.select("hour", "slug", "token_id", F.col("price").alias("price_before"))
    spread = before.withColumn("trade_hour", F.explode(F.sequence("hour", F.col("hour") + F.expr(f"INTERVAL {horizon_hours - 1} hours"), hour)))
    t = distinct_token_trades(trades).where(F.col("price").isNotNull())
    t = t.select("token_id", bucket_floor(F.timestamp_seconds("timestamp"), 60).alias("trade_hour"), "timestamp", "price")
    off = F.round(F.abs(F.col("price") - F.col("price_before")), 6)
    first = F.min(F.when(off >= move, F.col("timestamp")))
    return spread.join(t, ["token_id", "trade_hour"], "left").groupBy("hour", "slug", "token_id", "price_before").agg(
        ((first - F.unix_seconds(F.col("hour"))) / 60).alias("latency_minutes"),
        F.max(off).alias("max_move"), F.count("price").alias("trades"))


def changes(values: DataFrame, keys: list[str]) -> DataFrame:
    """Change of each series since its previous value that is not NULL: rows (keys, date, change)."""
    v = values.where(F.col("value").isNotNull())
    since = F.col("value") - F.lag("value").over(Window.partitionBy(*keys).orderBy("date"))
    return v.select(*keys, "date", F.round(since, 9).alias("change")).where(F.col("change").isNotNull())


def driver_lags(odds: DataFrame, drivers: DataFrame, most: int = 5, least_pairs: int = 3) -> DataFrame:
    """Correlation of daily odds changes with the changes of every driver, ``most`` days apart at most.

    ``odds`` has (slug, token_id, date, value), ``drivers`` (feed, driver, date, value).
    At a positive lag the driver moves first. Pairs meet by date and are summed up
    before any shuffle by series. NULL where either side is constant.
    """
    o = changes(odds, ["slug", "token_id"]).withColumn("lag", F.explode(F.sequence(F.lit(-most), F.lit(most))))
    o = o.select("slug", "token_id", F.col("lag").cast("long").alias("lag"), F.date_sub("date", F.col("lag")).alias("date"), F.col("change").alias("y"))
    pairs = changes(drivers, ["feed", "driver"]).withColumnRenamed("change", "x").join(o, "date")
    out = pairs.groupBy("slug", "token_id", "feed", "driver", "lag").agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("corr"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("_moves"))
    return out.where(F.col("n") >= least_pairs).select(
        "slug", "token_id", "feed", "driver", "lag", "n", F.when(F.col("_moves"), F.col("corr")).alias("corr"))


def rate_moves(events: DataFrame) -> DataFrame:
    """The cut in basis points that each outcome's question names: rows (slug, token_id, label, move); a raise is negative."""
    q = F.lower("question")
    by = lambda verb: F.nullif(F.regexp_extract(q, rf"{verb} rates by (\d+)", 1), F.lit("")).cast("long")
    move = F.coalesce(F.when(q.contains("leave rates unchanged"), F.lit(0).cast("long")), by("cut"), -by("raise"))
    m = configured_markets(events).select("slug", F.col("yes_token_id").alias("token_id"), "label", move.alias("move"))
    return m.where(F.col("token_id").isNotNull() & F.col("move").isNotNull()).distinct()


def venue_gaps(series: DataFrame, events: DataFrame, contract_trades: DataFrame, contracts: DataFrame,
               least: float = 0.05, minutes: int = 15) -> DataFrame:
    """Runs of buckets in which two venues price the same decision at least ``least`` apart.

    ``series`` is the odds series; ``contract_trades`` has (ticker, created_time_utc, trade_id,
    price). A contract's latest price stands until its next trade. One row per unbroken run on
    one side, with its mean gap and the one furthest from zero.
    """
    step = F.expr(f"INTERVAL {minutes} minutes")
    t = contract_trades.where(F.col("created_time_utc").isNotNull()).withColumn("ts", bucket_floor(F.col("created_time_utc"), minutes))
    last = t.groupBy("ticker", "ts").agg(F.max_by("price", F.struct("created_time_utc", "trade_id")).alias("contract_price"))
    span = series.agg((F.max("ts") + step).alias("_end"))
    held = hold_until_next(last.join(F.broadcast(span)), ["ticker"], "ts", F.col("_end"), f"{minutes} minutes")  # one row
    pairs = rate_moves(events).join(contracts.select("label", F.col("floor_strike").cast("double").alias("move"), F.col("market_ticker").alias("ticker")), ["label", "move"])
    both = series.select("slug", "token_id", "ts", "raw_price").join(pairs.distinct(), ["slug", "token_id"]).join(
        held.select("ticker", "ts", "contract_price"), ["ticker", "ts"])
    both = both.withColumn("gap", F.round(F.col("raw_price") - F.col("contract_price"), 6)).where(F.abs("gap") >= least)
    pair = ["slug", "token_id", "ticker"]
    both = both.withColumn("side", F.signum("gap"))
    place = F.row_number().over(Window.partitionBy(*pair, "side").orderBy("ts"))
    both = both.withColumn("run", F.unix_seconds("ts") - place * 60 * minutes)  # the same throughout a run
    return both.groupBy(*pair, "side", "run").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("buckets"),
        F.avg("gap").alias("mean_gap"), F.max_by("gap", F.abs("gap")).alias("peak_gap")).select(
        "slug", "token_id", F.col("ticker").alias("market_ticker"), "start_ts", "end_ts", "buckets", "mean_gap", "peak_gap")
