"""Reports and stored layers: the combined analysis, exact medians, day-wise gold and full ticker profiles."""

from __future__ import annotations

import json
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tables import sf_dir
from tidemark.operators import analysis as an, prices as pr
from tidemark.plans import analysis, news, prices
from tidemark.sinks.files import write_parquet


@pytest.mark.parametrize("n", [0, 1, 2, 9, 400])
def test_exact_median(spark, n):
    draw = random.Random(n)
    values = [round(draw.gauss(0, 2), 2) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v double").repartition(4)
    [row] = an.exact_median(df, "v").collect()
    assert row.median == (pytest.approx(statistics.median(values)) if values else None)


def test_report_holds_what_each_analysis_returns(spark):
    d = sf_dir("0.001")
    got = {(r.analysis, r.part): json.loads(r.payload) for r in analysis.news_analysis_report(spark, d).collect()}
    assert len(got) == 14
    for key, query in {("sentiment", "tone"): analysis.tone_summary, ("summary", "corpus"): analysis.corpus_summary,
                       ("topics", "correlation"): analysis.topic_correlation, ("sentiment", "by_topic"): analysis.tone_by_topic,
                       ("temporal", "peak_hours"): analysis.peak_hours}.items():
        payload = got[key] if isinstance(got[key], list) else [got[key]]
        own = [json.loads(r) for r in query(spark, d).toJSON().collect()]
        canon = lambda rows: sorted(json.dumps({k: round(v, 6) if isinstance(v, float) else v for k, v in r.items()}, sort_keys=True) for r in rows)
        assert canon(payload) == canon(own) and own


def test_features_are_read_by_day(spark, tmp_path):
    gold = news.gold_rows(spark, sf_dir("0.01"))
    write_parquet(gold, str(tmp_path / "gold"), ["dt"])
    some = news.read_features(spark, str(tmp_path / "gold"), "2024-09-17 06:00:00", "2024-09-18 12:00:00")
    days = {f.split("dt=")[1][:10] for f in some.inputFiles()}
    assert len(days) > 2  # the folder has all days
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan
    want = gold.where("ts between '2024-09-17 06:00:00' and '2024-09-18 12:00:00'")
    assert sorted(r.ts for r in some.collect()) == sorted(r.ts for r in want.collect())


def test_profiles_hold_every_column_of_a_plain_count(spark):
    d = sf_dir("0.001")
    recs = prices._profile_recs(spark, d).select("ticker", "_date", "pvalue", "pvolume", "value_source", "label", "names", "cells").collect()
    by = {}
    for r in recs:
        by.setdefault(r.ticker, []).append(r)
    got = {r.ticker: r for r in prices.price_profile_job(spark, d).collect()}
    lines = {r.ticker: r.line for r in prices.profile_json_sink(spark, d).collect()}
    assert got.keys() == by.keys() == lines.keys()
    text = lambda counts: ";".join(f"{k}:{n}" for k, n in sorted(counts.items()))
    for ticker, own in by.items():
        r = got[ticker]
        line = json.loads(lines[ticker].split("\t", 1)[1])
        assert (r.row_count, r.first_date, r.last_date) == (len(own), min(o._date for o in own), max(o._date for o in own))
        for name, col in (("value", "pvalue"), ("volume", "pvolume")):
            v = [o[col] for o in own if o[col] is not None]
            assert (r[f"{name}_non_null"], r[f"{name}_min"], r[f"{name}_max"]) == (len(v), min(v, default=None), max(v, default=None))
            assert r[f"{name}_avg"] == (pytest.approx(statistics.mean(v), abs=1e-5) if v else None)
            assert (line[name]["non_null"], line[name]["min"], line[name]["avg"]) == (len(v), r[f"{name}_min"], r[f"{name}_avg"])
        missing = Counter(n for o in own for i, n in enumerate(o["names"]) if n
                          and (o.cells[i] if i < len(o.cells) else "").strip().lower() in pr.MISSING_SENTINELS)
        assert r.series_labels == text(Counter(o.label for o in own)) and r.missing_fields == text(missing)
        assert r.value_sources == text(Counter(o.value_source for o in own if o.value_source))
        assert line["ticker"] == ticker and line["missing_fields"] == missing and line["row_count"] == len(own)
