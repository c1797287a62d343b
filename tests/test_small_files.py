"""Layers of very many small files, and how much the bronze sets move."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tables import sf_dir
from tidemark import schemas
from tidemark.operators import news
from tidemark.operators.dedup import first_per_key
from tidemark.plans import bronze, macro, streams
from tidemark.plans.news import _articles, run_news_ingest
from tidemark.session import new_output_dir
from tidemark.sinks.files import read_csv, write_small_csv
from tidemark.sources.tables import read_table

COLUMNS = bronze.BRONZE_COLUMNS


def _rows(df, columns=COLUMNS):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_small_csv_keeps_odd_values_and_replaces_older_files(spark):
    path = new_output_dir(spark, "small_csv")
    odd = [("a/b: 1%", 'x,"y"\nz', None), ("a/b: 1%", "", " é "), ("c", None, "1")]
    df = spark.createDataFrame(odd, "k string, v string, w string")
    write_small_csv(df.withColumn("k", F.lit("old")), path, ["k"])
    write_small_csv(df, path, ["k"])
    assert _rows(read_csv(spark, path, df.schema), df.columns) == sorted(odd, key=str)


def test_series_are_written_by_the_tasks_that_hold_the_rows(spark):
    # Made up for this test: ids that share a key, an empty one, none at all, and repeated rows.
    odd = [("a.b", "2020-01-01", "1.5", "x", "y"), ("a b", "no day", "n/a", None, None), ("é/1", "2020-01-01", "2", "x", "y"),
           ("", "2020-01-01", "3", "x", "y"), (None, "2020-01-01", "4", "x", "y"), (None, None, None, None, None)]
    folder = new_output_dir(spark, "tables")
    spark.createDataFrame(odd + odd[:1], schemas.MACRO_OBSERVATIONS).coalesce(1).write.parquet(f"{folder}/macro_observations.parquet")
    assert {r.file_key: r.n for r in macro.keyed_csv_sink(spark, folder).collect()} == {"a_b": 2, "é_1": 1, None: 3}
    out = os.path.dirname(new_output_dir(spark, "keyed_csv_sink"))
    newest = max((f"{out}/{run}" for run in os.listdir(out)), key=os.path.getmtime)
    files = [f for _, _, names in os.walk(newest) for f in names if f.endswith(".csv") and not f.startswith(".")]
    assert files and all(len(f) == len("part-00000.csv") for f in files)


def test_snapshots_are_written_by_the_tasks_that_hold_the_rows(spark):
    arts = _articles(spark, sf_dir("0.001"))
    out = new_output_dir(spark, "snapshots")
    bronze.write_snapshots(arts, out)
    assert _rows(read_csv(spark, f"{out}/by_topic", schemas.NEWS_ARTICLES)) == _rows(arts)
    want = first_per_key(arts, ["run_id", "article_id"], ["ingest_seq"])
    assert _rows(read_csv(spark, f"{out}/combined", schemas.NEWS_ARTICLES)) == _rows(want)
    newest = arts.agg(F.max("run_id")).first()[0]
    assert _rows(read_csv(spark, f"{out}/latest", schemas.NEWS_ARTICLES)) == _rows(want.where(F.col("run_id") == newest))
    # Spark's own writer adds an id to these names, and moves each file into place on its own.
    files = [f for _, _, names in os.walk(f"{out}/by_topic") for f in names if f.endswith(".csv")]
    assert files and all(len(f) == len("part-00000.csv") for f in files)


def test_bronze_of_an_ingest_has_a_file_for_each_response_and_few_for_statuses(spark):
    pulls = read_table(spark, sf_dir("0.01"), "news_pulls")
    out = new_output_dir(spark, "ingest")
    run_news_ingest(spark, pulls, out, compute_gold=False)
    statuses = [f for _, _, names in os.walk(f"{out}/responses") for f in names if f.endswith(".parquet")]
    assert len(statuses) <= 8 < pulls.select("run_id", "request_no").distinct().count()
    assert all(pq.read_metadata(f"{where}/{f}").num_rows for where, _, names in os.walk(f"{out}/bronze")
               for f in names if f.endswith(".parquet"))


def test_an_ingest_without_articles_stops_after_bronze(spark):
    pulls = read_table(spark, sf_dir("0.01"), "news_pulls").where("http_status <> 200")
    gold, manifest = run_news_ingest(spark, pulls, new_output_dir(spark, "ingest"))
    assert gold is None and {r.item: r.value for r in manifest.collect()}["bronze"] == "empty"


def test_combined_set_keeps_first_copies_seen_at_other_times(spark):
    arts = _articles(spark, sf_dir("0.001")).dropDuplicates(["ingest_seq"])
    # Made up for this test: later copies with another time or none, and an earlier one with none.
    later = arts.where("ingest_seq % 3 = 0").withColumns({"ingest_seq": F.col("ingest_seq") + 10**6, "seendate": F.lit("20990101T000000Z")})
    without = arts.where("ingest_seq % 5 = 0").withColumns({"ingest_seq": -1 - F.col("ingest_seq"), "seendate": F.lit(None).cast("string")})
    every = arts.unionByName(later).unionByName(without)
    got = bronze.combined_set(every)
    assert _rows(got) == _rows(news.dedup_first(every))
    times = [r.seendate for r in got.select("seendate").collect() if r.seendate is not None]
    assert times == sorted(times, reverse=True)


def test_bronze_rows_are_shuffled_once_for_each_set(spark):
    arts = _articles(spark, sf_dir("0.001"))
    for laid in (bronze.daily_sets(arts, rows_per_slice=100), bronze.combined_set(arts)):
        assert laid._jdf.queryExecution().executedPlan().toString().count("Exchange ") - \
            laid._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange ") == 1


def test_streams_of_a_table_take_all_its_files_at_once(spark):
    arts, pulls = (read_table(spark, sf_dir("0.001"), name) for name in ("news_articles", "news_pulls"))
    folder = new_output_dir(spark, "tables")
    arts.repartition(3).write.parquet(f"{folder}/news_articles.parquet")
    pulls.repartition(3).write.parquet(f"{folder}/news_pulls.parquet")
    for query in (streams.stream_gold_refresh, streams.stream_news_ingest):
        assert query(spark, folder).count()
        out = os.path.dirname(new_output_dir(spark, query.__name__))
        newest = max((f"{out}/{run}" for run in os.listdir(out)), key=os.path.getmtime)
        [checkpoint] = os.listdir(f"{newest}/_checkpoint")
        assert [f for f in os.listdir(f"{newest}/_checkpoint/{checkpoint}/commits") if f.isdigit()] == ["0"]
