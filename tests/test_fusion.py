"""Joins of news buckets with daily and intraday prices, on made-up rows and against a plain Python version."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tables import data_root
from tidemark.operators import fusion
from tidemark.plans import fusion as plans, macro, news, prices


def test_daily_values_skip_missing_ones(spark):
    day = [dt.date(2024, 9, d) for d in range(1, 6)]
    rows = [(day[0], "^R10Y", "note_10y", 4.1, None), (day[0], "^R10Y", "a", 9.0, 9.0),  # a rate export has no close
            (day[1], "^R10Y", "note_10y", None, None), (day[1], "^R10Y", "b", 3.0, None), (day[1], "^R10Y", "c", 2.0, 2.0),
            (day[2], "^R10Y", "note_10y", None, None), (day[3], "OTHER", "note_10y", 5.0, 5.0)]
    px = spark.createDataFrame(rows, "date date, ticker string, series_label string, value double, close double")
    obs = spark.createDataFrame([("S1", day[0], 1.5), ("S2", day[0], None), ("S1", day[2], None), ("S3", None, 1.0)], "series_id string, date date, value double")
    got = {r.date: (r.r10y_close, r.macro_values and json.loads(r.macro_values)) for r in fusion.daily_values(px, obs).collect()}
    assert got == {day[0]: (4.1, {"S1": 1.5}), day[1]: (3.0, None)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fusion_on_date(spark, folder):
    d = os.path.join(data_root(), folder)
    value, said = defaultdict(dict), defaultdict(dict)
    for r in prices.clean_table(spark, d).where("ticker = '^R10Y' and value is not null").collect():
        value[r.date][r.series_label != "note_10y", r.series_label] = r.value
    for r in macro.rates_observations(spark, d).where("value is not null").collect():
        said[r.date][r.series_id] = r.value
    got = plans.fusion_on_date(spark, d).collect()
    gold = {r.ts: r.article_count for r in news.gold_rows(spark, d).collect()}
    assert {r.ts: r.article_count for r in got} == gold and len(got) == len(gold)
    for r in got:
        own = value.get(r.ts.date())
        assert r.r10y_close == (own[min(own)] if own else None)
        assert (json.loads(r.macro_values) if r.macro_values else {}) == said.get(r.ts.date(), {})
    assert any(r.r10y_close for r in got) or any(r.macro_values for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_intraday_fusion(spark, folder):
    d = os.path.join(data_root(), folder)
    best = {}
    ranks = {(r.file_name, r.line_no, r.ticker): (r.quality_notes != "ok", -r.filled) for r in prices.intraday_bars(spark, d).select(
        "file_name", "line_no", "ticker", "quality_notes", F.col("_fill").alias("filled")).collect()}
    times = {}
    for r in prices.mixed_header_csv_scan(spark, d).select("file_name", "line_no", "date").collect():
        times[r.file_name, r.line_no] = r.date
    for r in prices.price_bars(spark, d).where("close is not null and bar_time is not null").collect():
        if not re.search(r"\d:\d\d", times.get((r.file_name, r.line_no)) or ""):
            continue
        ts = r.bar_time.replace(minute=r.bar_time.minute // 15 * 15, second=0, microsecond=0)
        key = (-r.bar_time.timestamp(), *ranks[r.file_name, r.line_no, r.ticker], r.file_name, r.line_no)
        if (r.ticker, ts) not in best or key < best[r.ticker, ts][0]:
            best[r.ticker, ts] = key, r.bar_time, r.close
    want = {(ts, ticker, at, close) for (ticker, ts), (_, at, close) in best.items()}
    gold = {r.ts: (r.article_count, r.avg_tone) for r in news.gold_rows(spark, d).collect()}
    want |= {(ts, None, None, None) for ts in gold.keys() - {ts for _, ts in best}}
    got = plans.intraday_fusion(spark, d).collect()
    assert {(r.ts, r.ticker, r.bar_time, r.close) for r in got} == want and len(got) == len(want)
    assert all((r.article_count, r.avg_tone) == gold.get(r.ts, (None, None)) for r in got) and best
