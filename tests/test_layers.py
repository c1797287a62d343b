"""Layer readers: preferred copies, fallbacks and missing layers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import rows
from tables import sf_dir
from tidemark.operators import news
from tidemark.plans.bronze import daily_sets, write_bronze_sets
from tidemark.plans.layers import BRONZE_COLUMNS, read_bronze, read_gold, read_silver_layer
from tidemark.plans.news import _articles, build_gold, silver_articles
from tidemark.session import new_output_dir
from tidemark.sinks.files import spread_by_partition, write_csv, write_parquet


def _same(a, b):
    cols = a.columns
    assert rows(a.toPandas(), cols) == rows(b.select(*cols).toPandas(), cols)


def test_bronze_prefers_combined_then_daily(spark):
    arts = _articles(spark, sf_dir("0.001"))
    both = new_output_dir(spark, "layers_test")
    write_bronze_sets(arts, both)
    _same(read_bronze(spark, both), news.dedup_first(arts).select(*BRONZE_COLUMNS))

    daily_only = new_output_dir(spark, "layers_test")
    daily = daily_sets(arts)
    write_csv(spread_by_partition(daily, ["day"]), f"{daily_only}/daily", ["day"])
    _same(read_bronze(spark, daily_only), daily.select(*BRONZE_COLUMNS))


def test_silver_falls_back_to_cleaning_bronze(spark):
    arts = _articles(spark, sf_dir("0.001"))
    bronze = new_output_dir(spark, "layers_test")
    write_bronze_sets(arts, bronze)
    got = read_silver_layer(spark, f"{new_output_dir(spark, 'layers_test')}/silver", bronze)
    _same(got, silver_articles(spark, sf_dir("0.001")).select(*news.SILVER_COLUMNS))


def test_silver_without_stored_time_derives_it(spark):
    silver = silver_articles(spark, sf_dir("0.001")).select(*news.SILVER_COLUMNS)
    path = f"{new_output_dir(spark, 'layers_test')}/silver"
    write_parquet(silver.drop("ts_utc"), path, ["dt", "hour"])
    _same(read_silver_layer(spark, path), silver)


def test_gold_reads_csv_or_parquet_alike(spark):
    silver = silver_articles(spark, sf_dir("0.001"))
    out = new_output_dir(spark, "layers_test")
    written = build_gold(spark, silver, out)
    _same(read_gold(spark, out), written.select(*news.GOLD_COLUMNS))

    parquet_only = new_output_dir(spark, "layers_test")
    write_parquet(written.drop("dt", "hour"), f"{parquet_only}/gold")
    _same(read_gold(spark, parquet_only), written.select(*news.GOLD_COLUMNS))


def test_missing_layers_raise(spark):
    empty = new_output_dir(spark, "layers_test")
    with pytest.raises(FileNotFoundError):
        read_bronze(spark, empty)
    with pytest.raises(FileNotFoundError):
        read_silver_layer(spark, f"{empty}/silver")
    with pytest.raises(FileNotFoundError):
        read_gold(spark, empty)


def test_csv_keeps_empty_text_apart_from_null(spark):
    df = spark.createDataFrame([("a", ""), ("b", None), ("c", "  x ")], "k string, v string")
    path = new_output_dir(spark, "layers_test")
    write_csv(df, path)
    from tidemark.sinks.files import read_csv
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    assert back.where(F.col("v").isNull()).count() == 1
