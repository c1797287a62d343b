"""Ingest runs into one folder, backfill bounds and the ordered export."""

from __future__ import annotations

import datetime as dt
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tables import sf_dir
from tidemark.plans import bronze
from tidemark.plans.news import run_news_ingest
from tidemark.sources.tables import read_table


def test_second_run_keeps_the_first_ones_layers(spark):
    pulls = read_table(spark, sf_dir("0.001"), "news_pulls")
    runs = sorted(r.run_id for r in pulls.select("run_id").distinct().collect())
    out = tempfile.mkdtemp(prefix="ingest-")
    first, second = pulls.where(F.col("run_id") <= runs[0]), pulls.where(F.col("run_id") > runs[0])
    run_news_ingest(spark, first, out)
    gold, manifest = run_news_ingest(spark, second, out)
    both, whole = run_news_ingest(spark, pulls, tempfile.mkdtemp(prefix="ingest-"))
    assert gold.select("ts", "article_count").exceptAll(both.select("ts", "article_count")).count() == 0
    n = {r.item: r.value for r in whole.collect()}
    assert spark.read.parquet(f"{out}/bronze").count() == int(n["rows_bronze"])
    assert spark.read.parquet(f"{out}/responses").count() == pulls.select("run_id", "request_no").distinct().count()
    assert {r.item: r.value for r in manifest.collect()}["rows_silver"] == n["rows_silver"]


def test_a_run_that_lands_in_two_calls_keeps_all_its_rows(spark):
    pulls = read_table(spark, sf_dir("0.01"), "news_pulls")
    run = pulls.where("http_status = 200").groupBy("run_id").agg(F.count_distinct("request_no").alias("n")).orderBy(F.desc("n"), "run_id").first().run_id
    pulls = pulls.where(F.col("run_id") == run)
    numbers = sorted(r.request_no for r in pulls.select("request_no").distinct().collect())
    out, whole = (tempfile.mkdtemp(prefix="ingest-") for _ in range(2))
    for some in (numbers[:1], numbers[1:], numbers[:1]):
        run_news_ingest(spark, pulls.where(F.col("request_no").isin(some)), out, compute_gold=False)
    run_news_ingest(spark, pulls, whole, compute_gold=False)
    for layer, cols in {"bronze": ["request_no", "pos", "article_id"], "responses": ["request_no", "status"], "silver": ["article_id"]}.items():
        got, want = (sorted(map(tuple, spark.read.parquet(f"{path}/{layer}").select(*cols).collect())) for path in (out, whole))
        assert got == want and len(numbers) > 1


def test_backfill_range_ignores_the_machine_time_zone(spark, monkeypatch):
    arts = read_table(spark, sf_dir("0.001"), "news_articles")

    def days():
        rows = bronze.backfill_range(arts, "2024-09-01", "2024-09-20")
        return sorted((r.slice_no, r.article_id) for r in rows.select("slice_no", "article_id").collect())

    want = days()
    assert want and want[0][0] >= 0 and want[-1][0] < 20
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert days() == want
    finally:
        monkeypatch.undo()
        time.tzset()


def test_ordered_export_comes_back_newest_first(spark):
    times = [r.ts_utc for r in bronze.ordered_export(spark, sf_dir("0.001")).select("ts_utc").collect()]
    assert len(times) > 1 and times == sorted(times, reverse=True)
