"""Bars, rates and ticker counts of two small made-up exports."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.plans import prices

LINES = {
    "e.csv": ["date,ticker,series_label,open,high,low,close,adj_close,volume",
              "2024-08-01T09:30:00-04:00,abc,,1,2,0.5,1.5,N/A,100",
              "2024-08-02,ABC,x,1,2,1,2,2,null"],
    "r.csv": ["date,ticker,series_label,value", "2024-08-01,R10,note,4.1", "2024-08-02,R10,note,."],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("prices"))
    rows = [(name, i + 1, line) for name, lines in LINES.items() for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{path}/price_lines.parquet")
    return path


def test_bars_keep_the_time_of_day(spark, folder):
    got = {r.line_no: r for r in prices.price_bars(spark, folder).collect()}
    assert [got[n].bar_time for n in (2, 3)] == [dt.datetime(2024, 8, 1, 13, 30), dt.datetime(2024, 8, 2)]
    assert (got[2].ticker, got[2].series_label, got[2].low, got[2].adj_close, got[2].volume) == ("ABC", "unspecified", 0.5, None, 100)


def test_rates_keep_missing_values(spark, folder):
    got = sorted((r.date, r.ticker, r.series_label, r.value or 0) for r in prices.rate_series(spark, folder).collect())
    assert got == [(dt.date(2024, 8, 1), "R10", "note", 4.1), (dt.date(2024, 8, 2), "R10", "note", 0)]


def test_union_fills_absent_columns(spark, folder):
    got = {(r.file_name, r.line_no): (r.value, r.close) for r in prices.feed_union(spark, folder).collect()}
    assert got == {("e.csv", 2): (None, 1.5), ("e.csv", 3): (None, 2), ("r.csv", 2): (4.1, None), ("r.csv", 3): (None, None)}


def test_histograms_and_missing_cells_keep_the_case_of_tickers(spark, folder):
    counts = {(r.ticker, r.kind, r.name): r.n for r in prices.ticker_histograms(spark, folder).collect()}
    assert counts == {("abc", "label", "unspecified"): 1, ("ABC", "label", "x"): 1, ("abc", "source", "close"): 1,
                      ("ABC", "source", "close"): 1, ("R10", "label", "note"): 2, ("R10", "source", "value"): 1}
    missing = {(r.ticker, r.column_name): r.n for r in prices.ticker_missing_fields(spark, folder).collect()}
    assert missing == {("abc", "series_label"): 1, ("abc", "adj_close"): 1, ("ABC", "volume"): 1, ("R10", "value"): 1}
