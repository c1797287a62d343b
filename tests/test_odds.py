"""Odds series, costs, reactions, drivers and forecast against plain Python versions on the landed tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
from bisect import bisect_right
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tables import data_root
from tidemark.operators import forecast, odds
from tidemark.operators.timeline import latest_state
from tidemark.plans import macro, markets, news, odds as plans, prices
from tidemark.sources.tables import read_table

UTC = dt.timezone.utc
FOLDERS = ["sf0.01", "odd"]


def rows_of(folder, name):
    return pq.read_table(os.path.join(data_root(), folder, f"{name}.parquet")).to_pylist()


def utc(seconds):
    return dt.datetime.fromtimestamp(seconds, UTC).replace(tzinfo=None)


def seconds(t):
    return t.replace(tzinfo=UTC).timestamp()


def distinct_trades(folder):
    """Trades with a price, verbatim repeats once."""
    return [dict(t) for t in {tuple(r.items()) for r in rows_of(folder, "token_trades") if r["price"] is not None}]


def outcomes(folder):
    """(slug, YES token) -> latest end date."""
    out = {}
    for m in rows_of(folder, "event_markets"):
        if m["condition_id"] is not None and "Yes" in m["outcomes"]:
            key = m["slug"], m["token_ids"][m["outcomes"].index("Yes")]
            out[key] = max(m["end_date"], out.get(key, m["end_date"]))
    return out


def same_number(a, b):
    return a is b or (a is not None and b is not None and a == pytest.approx(b, abs=1e-9))


def plain_series(folder):
    """Each bucket of each event walked in order: (slug, token, bucket) -> (price, probability, traded)."""
    by_token = defaultdict(list)
    for t in distinct_trades(folder):
        by_token[t["token_id"]].append((t["timestamp"], t["tx_hash"], t["price"]))
    slugs = defaultdict(dict)
    for slug, token in outcomes(folder):
        if token in by_token:
            slugs[slug][token] = sorted(by_token[token])
    out = {}
    for slug, tokens in slugs.items():
        times = [t for own in tokens.values() for t, _, _ in own]
        for bucket in range(min(times) // 900 * 900, max(times) + 1, 900):
            now = {}
            for token, own in tokens.items():
                at = bisect_right(own, (bucket + 900,)) - 1
                if at >= 0:
                    now[token] = own[at][2], own[at][0] >= bucket
            total = sum(p for p, _ in now.values())
            for token, (price, traded) in now.items():
                out[slug, token, utc(bucket)] = price, price / total if total else None, traded
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_odds_series(spark, folder):
    want = plain_series(folder)
    got = {(r.slug, r.token_id, r.ts): (r.raw_price, r.probability, r.traded)
           for r in plans.decision_odds_series(spark, os.path.join(data_root(), folder)).collect()}
    assert got.keys() == want.keys()
    for key, (price, probability, traded) in want.items():
        assert got[key][0] == price and got[key][2] == traded and same_number(got[key][1], probability)


@pytest.mark.parametrize("folder", FOLDERS)
def test_trade_costs(spark, folder):
    books = defaultdict(list)
    for b in {r["snapshot_seq"]: r for r in rows_of(folder, "book_snapshots") if r["venue"] == "token"}.values():
        best = {side: [lv["price"] for lv in b["levels"] or [] if lv["side"] == side] for side in ("bid", "ask")}
        mid = (max(best["bid"]) + min(best["ask"])) / 2 if best["bid"] and best["ask"] else None
        books[b["market_key"]].append((seconds(b["ts"].replace(tzinfo=None)), b["snapshot_seq"], mid))
    for own in books.values():
        own.sort(key=lambda s: s[:2])

    def mid_at(token, t):
        at = bisect_right([s[0] for s in books[token]], t) - 1
        return books[token][at][2] if at >= 0 else None

    days = defaultdict(list)
    for t in distinct_trades(folder):
        days[t["token_id"], utc(t["timestamp"]).date()].append(t)

    def mean(pairs):
        total = sum(size for size, _ in pairs)
        return sum(size * v for size, v in pairs) / total if total else None

    got = {(r.token_id, r.dt): r for r in plans.trade_cost_report(spark, os.path.join(data_root(), folder)).collect()}
    assert got.keys() == days.keys()
    for key, own in days.items():
        spread, impact = [], []
        for t in own:
            mid, later = mid_at(t["token_id"], t["timestamp"]), mid_at(t["token_id"], t["timestamp"] + 3600)
            if mid is not None:
                spread.append((t["size"], 2 * abs(t["price"] - mid)))
                if later is not None and t["side"].upper() in ("BUY", "SELL"):
                    impact.append((t["size"], (later - mid) * (1 if t["side"].upper() == "BUY" else -1)))
        r = got[key]
        assert (r.trades, r.quoted) == (len(own), len(spread)) and r.volume == pytest.approx(sum(t["size"] for t in own))
        assert same_number(r.effective_spread, mean(spread)) and same_number(r.impact, mean(impact))


def test_latest_state_carries_over_slices_and_breaks_ties(spark):
    # Times in hours; a state at the point's own time counts, and of two the higher number.
    states = spark.createDataFrame([("a", 1, 1, "x"), ("a", 1, 2, "y"), ("a", 30, 3, None), ("b", 9, 1, "z")], "k string, h int, n int, v string")
    points = spark.createDataFrame([("a", 0), ("a", 1), ("a", 29), ("a", 31), ("b", 8), ("c", 5), ("a", 29)], "k string, h int")
    at = lambda df: df.withColumn("t", F.timestamp_seconds(F.col("h") * 3600)).drop("h")
    for slice_seconds in (1800, 7200, 10**6):
        found = latest_state(at(points), at(states), ["k"], "t", ["n"], slice_seconds).collect()
        got = sorted((r.k, r.t.hour + 24 * (r.t.day - 1), r.state and (r.state.n, r.state.v)) for r in found)
        assert got == [("a", 0, None), ("a", 1, (2, "y")), ("a", 29, (2, "y")), ("a", 29, (2, "y")), ("a", 31, (3, None)), ("b", 8, None), ("c", 5, None)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_features_know_only_the_past(spark, folder):
    d = os.path.join(data_root(), folder)
    series = plain_series(folder)
    gold = {r.ts: r for r in news.gold_rows(spark, d).collect()}
    order = sorted(gold)
    daily = defaultdict(dict)
    for r in prices.clean_table(spark, d).where(F.col("ticker").isin(*forecast.DAILY_TICKERS.values()) & F.col("value").isNotNull()).collect():
        label, _ = daily[r.ticker].get(r.date, (r.series_label, None))
        if r.series_label <= label:
            daily[r.ticker][r.date] = r.series_label, r.value
    got = plans.odds_feature_table(spark, d).collect()
    assert len(got) == len(series)
    for r in got[::7]:
        probability = series[r.slug, r.token_id, r.ts][1]
        later = series.get((r.slug, r.token_id, r.ts + dt.timedelta(hours=1)), (None, None))[1]
        assert same_number(r.probability, probability)
        assert same_number(r.target, None if later is None or probability is None else later - probability)
        g = gold.get(r.ts)
        assert (r.article_count, r.avg_tone) == ((g.article_count, g.avg_tone) if g else (None, None))
        if g:
            at = order.index(r.ts)
            recent = [gold[t] for t in order[max(0, at - 3):at + 1]]
            assert same_number(r.article_count_change_1h, g.article_count - np.mean([x.article_count for x in recent]))
        for name, ticker in forecast.DAILY_TICKERS.items():
            known = [day for day in daily[ticker] if day <= r.ts.date() - dt.timedelta(days=1)]
            assert r[name] == (daily[ticker][max(known)][1] if known else None)


def test_forecast_beats_no_change_where_it_learned(spark):
    d = os.path.join(data_root(), "sf0.01")
    scored = plans.odds_forecast_model(spark, d)
    errors = forecast.forecast_errors(scored).first()
    assert errors.forecast <= 1.05 * errors.no_change
    rows = plans.odds_feature_table(spark, d).where("target is not null").cache()
    assert scored.count() == rows.where("ts >= '2024-11-01'").count()
    assert scored.where("predicted is null or isnan(predicted)").count() == 0 and scored.select("predicted").distinct().count() > 1
    training = rows.where("ts <= '2024-10-31 22:45:00'")
    own = forecast.forecast_errors(forecast.fit_forecast(training).transform(training).withColumnRenamed("target", "actual")).first()
    assert own.forecast < own.no_change
    assert plans.odds_forecast_model(spark, d, "2020-01-01 00:00:00").count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_reaction_latency(spark, folder):
    d = os.path.join(data_root(), folder)
    from tidemark.plans.analysis import hourly_shocks
    bursts = [r.hour for r in hourly_shocks(spark, d).collect()]
    by_token = defaultdict(list)
    for t in distinct_trades(folder):
        by_token[t["token_id"]].append((t["timestamp"], t["tx_hash"], t["price"]))
    want = {}
    for hour in bursts:
        start = seconds(hour)
        for (slug, token), end in outcomes(folder).items():
            earlier = [t for t in by_token[token] if t[0] < start]
            if earlier and hour.date() <= end:
                before = max(earlier)[2]
                window = [(t, round(abs(p - before), 6)) for t, _, p in by_token[token] if start <= t < start + 86400]
                moved = [t for t, off in window if off >= 0.02]
                want[hour, slug, token] = (before, (min(moved) - start) / 60 if moved else None,
                                           max((off for _, off in window), default=None), len(window))
    got = {(r.hour, r.slug, r.token_id): (r.price_before, r.latency_minutes, r.max_move, r.trades)
           for r in plans.odds_reaction_latency(spark, d).collect()}
    assert got == want and want


def test_driver_lags(spark):
    d = os.path.join(data_root(), "sf0.001")
    series = plain_series("sf0.001")
    last = {}
    for (slug, token, ts), (_, p, _) in sorted(series.items(), key=lambda kv: kv[0][2]):
        last.setdefault((slug, token), {})[ts.date()] = p
    drivers = defaultdict(dict)
    for r in plans.driver_values(spark, d).collect():
        drivers[r.feed, r.driver][r.date] = r.value
    silver = news.silver_articles(spark, d).groupBy(F.to_date("ts_utc").alias("day")).count().collect()
    assert drivers["news", "article_count"] == {r.day: r["count"] for r in silver}
    assert {k for f, k in drivers if f == "macro"} == {r.series_id for r in macro.rates_observations(spark, d).select("series_id").distinct().collect()}

    def steps(values):
        known = sorted((day, v) for day, v in values.items() if v is not None)
        return {b[0]: round(b[1] - a[1], 9) for a, b in zip(known, known[1:])}

    want = {}
    moves = {k: steps(v) for k, v in drivers.items()}
    for outcome, values in last.items():
        own = steps(values)
        for driver, x in moves.items():
            for lag in range(-5, 6):
                pairs = [(x[day - dt.timedelta(days=lag)], y) for day, y in own.items() if day - dt.timedelta(days=lag) in x]
                if len(pairs) >= 3:
                    a, b = np.array(pairs).T
                    flat = a.min() == a.max() or b.min() == b.max()
                    want[*outcome, *driver, lag] = len(pairs), None if flat else np.corrcoef(a, b)[0, 1]
    got = {(r.slug, r.token_id, r.feed, r.driver, r.lag): (r.n, r["corr"]) for r in plans.odds_driver_lags(spark, d).collect()}
    assert got.keys() == want.keys() and want
    for key, (n, corr) in want.items():
        assert got[key][0] == n and (got[key][1] is None) == (corr is None)
        assert corr is None or math.isclose(got[key][1], corr, abs_tol=1e-6)


def test_odds_of_nothing(spark):
    d = os.path.join(data_root(), "sf0.001")
    trades, events = (read_table(spark, d, t).limit(0) for t in ("token_trades", "event_markets"))
    assert odds.odds_series(trades, events).count() == odds.odds_series(read_table(spark, d, "token_trades"), events).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_venue_gaps(spark, folder):
    d = os.path.join(data_root(), folder)
    contract, strike = defaultdict(list), defaultdict(set)
    for r in markets.contract_trades_export(spark, d).where("created_time_utc is not null").collect():
        contract[r.ticker].append((r.created_time_utc, r.trade_id, r.price))
    for r in rows_of(folder, "contract_markets"):
        strike[r["label"], r["floor_strike"]].add(r["market_ticker"])
    pairs = set()
    for m in rows_of(folder, "event_markets"):
        found = re.search(r"leave rates unchanged|(cut|raise) rates by (\d+)", m["question"], re.I)
        if m["condition_id"] is not None and "Yes" in m["outcomes"] and found:
            move = int(found[2] or 0) * (-1 if (found[1] or "").lower() == "raise" else 1)
            pairs |= {(m["slug"], m["token_ids"][m["outcomes"].index("Yes")], t) for t in strike[m["label"], move]}
    by_outcome = defaultdict(dict)
    for (slug, token, ts), (price, _, _) in plain_series(folder).items():
        by_outcome[slug, token][ts] = price
    want = {}
    for slug, token, ticker in pairs:
        own, run = sorted(contract[ticker]), []
        for ts in [*sorted(by_outcome[slug, token]), None]:
            at = bisect_right(own, (ts + dt.timedelta(minutes=15),)) - 1 if ts else -1
            gap = round(by_outcome[slug, token][ts] - own[at][2], 6) if at >= 0 else 0
            if run and (abs(gap) < 0.05 or gap * run[0][1] < 0):
                gaps = [g for _, g in run]
                want[slug, token, ticker, run[0][0]] = run[-1][0], len(run), pytest.approx(np.mean(gaps)), max(gaps, key=abs)
                run = []
            if abs(gap) >= 0.05:
                run.append((ts, gap))
    got = {(r.slug, r.token_id, r.market_ticker, r.start_ts): (r.end_ts, r.buckets, r.mean_gap, r.peak_gap) for r in plans.venue_odds_gaps(spark, d).collect()}
    assert got == want and want
