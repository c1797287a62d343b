"""Market and macro operators on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

from tidemark import schemas
from tidemark.operators import macro, markets


def test_yes_token_pick_and_fallback(spark):
    rows = [
        ("t1", "m1", "A", "Yes", "BUY", 0.4, 1.0, 100, "w"),
        ("t2", "m1", "B", "No", "BUY", 0.6, 1.0, 101, "w"),
        ("t3", "m1", "A", "Yes", "BUY", 0.7, 1.0, 102, "w"),
        ("t4", "m2", "C", "Yes", "BUY", 0.3, 1.0, 100, "w"),
        ("t5", "m2", "D", "No", "BUY", None, 1.0, 101, "w"),
    ]
    df = spark.createDataFrame(rows, schemas.TOKEN_TRADES)
    kept = sorted((r.condition_id, r.token_id) for r in markets.keep_yes_token(df).collect())
    assert kept == [("m1", "B"), ("m2", "C"), ("m2", "D")]


def test_book_top_sums_sizes_and_handles_empty(spark):
    lv = [("bid", 0.4, 10.0), ("bid", 0.5, 1.0), ("bid", 0.5, 2.0), ("ask", 0.55, 3.0)]
    rows = [("tok", "token", dt.datetime(2024, 7, 1), lv, 1), ("tok", "token", dt.datetime(2024, 7, 1), None, 2),
            ("tok", "token", dt.datetime(2024, 7, 1), lv, 1)]
    b = {r.snapshot_seq: r for r in markets.token_book_top(spark.createDataFrame(rows, schemas.BOOK_SNAPSHOTS)).collect()}
    assert len(b) == 2
    assert (b[1].best_bid_price, b[1].best_bid_size, b[1].best_ask_price, b[1].best_ask_size) == (0.5, 3.0, 0.55, 3.0)
    assert round(b[1].spread, 6) == 0.05
    assert b[2].best_bid_price is None and b[2].best_bid_size is None and b[2].spread is None


def test_contract_book_prices_in_dollars(spark):
    lv = [("yes", 40.0, 1.0), ("yes", 45.0, 1.0), ("no", 50.0, 2.0)]
    rows = [("K", "contract", dt.datetime(2024, 7, 1), lv, 7), ("K", "contract", dt.datetime(2024, 7, 1), [], 8)]
    b = {r.snapshot_seq: r for r in
         markets.contract_orderbook_top(spark.createDataFrame(rows, schemas.BOOK_SNAPSHOTS)).collect()}
    assert (b[7].yes_bid, b[7].no_bid, round(b[7].yes_ask, 6), round(b[7].no_ask, 6)) == (0.45, 0.5, 0.5, 0.55)
    assert b[8].yes_bid is None and b[8].no_ask is None


def test_category_walk_survives_cycles(spark):
    cats = [(0, None, "root"), (1, 0, "a"), (2, 1, "b"), (3, 2, "c"), (1, 3, "a"), (4, 3, "d"), (5, 0, "other")]
    series = [("S1", 2, "t", "Daily", "u", "sa"), ("S1", 4, "t", "Daily", "u", "sa"), ("S2", 5, "t", "Daily", "u", "sa"),
              ("S3", 1, "t", "Daily", "u", "sa")]
    c = spark.createDataFrame(cats, schemas.MACRO_CATEGORIES)
    s = spark.createDataFrame(series, schemas.MACRO_SERIES)
    got = sorted((r.series_id, r.depth) for r in macro.category_series(c, s, root=1).collect())
    assert got == [("S1", 1), ("S3", 0)]


def test_latest_vintage_and_value_parsing(spark):
    rows = [("S", "2024-01-01", "1.5", "2024-02-01", "x"), ("S", "2024-01-01", "2.5", "2024-03-01", "x"),
            ("S", "2024-01-02", ".", "2024-02-01", "x"), ("S", "2024-01-02", ".", "2024-02-01", "x"),
            ("S", "2024-01-03", " ND ", "2024-02-01", "x")]
    obs = spark.createDataFrame(rows, schemas.MACRO_OBSERVATIONS)
    ids = spark.createDataFrame([("S",)], "series_id string")
    got = sorted((r.date, r.value) for r in macro.series_observations(obs, ids).collect())
    assert got == [(dt.date(2024, 1, 1), 2.5), (dt.date(2024, 1, 2), None), (dt.date(2024, 1, 3), None)]
