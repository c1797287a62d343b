"""Streams equal their batch counterparts across restarts and replays."""

from __future__ import annotations

import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from tables import data_root, sf_dir
from tidemark.operators import news
from tidemark.plans.news import SILVER_SCHEMA
from tidemark.plans.streams import stream_odds_bars, stream_window_features, table_files
from tidemark.sources.tables import read_table
from tidemark.streaming import news as sn
from tidemark.streaming import odds as so


def _land(df, landing, parts, first=0):
    """Write ``df`` as one file per slice of ``parts``, in slice order."""
    for i, cond in enumerate(parts, start=first):
        df.where(cond).coalesce(1).write.mode("overwrite").parquet(f"{landing}/part={i:03d}")


def test_gold_refresh_equals_batch_gold(spark):
    d = sf_dir("0.01")
    arts = read_table(spark, d, "news_articles")
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="gold-")
    cut = "2024-10-01 00:00:00"
    _land(arts, landing, [F.col("fetched_at") < cut, F.col("fetched_at") >= cut])
    sn.run_gold_refresh(spark, landing, out)
    got = spark.read.parquet(f"{out}/gold").select("ts", "article_count", "top_domains", "query_labels",
                                                   F.round("news_shock", 6).alias("s"))
    want = news.gold_features(news.clean_articles(arts)).select(
        "ts", "article_count", "top_domains", "query_labels", F.round("news_shock", 6).alias("s"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_copies_that_land_out_of_order_give_the_batch_gold(spark):
    arts = read_table(spark, sf_dir("0.001"), "news_articles")
    landing, out = (tempfile.mkdtemp(prefix="mixed-") for _ in range(2))
    part = F.pmod(F.hash("run_id", "article_id"), F.lit(3))
    _land(arts, landing, [part == 2, part == 0, part == 1])
    sn.run_gold_refresh(spark, landing, out)
    cols = ["ts", "article_count", "query_labels", "top_domains"]
    got, want = spark.read.parquet(f"{out}/gold").select(cols), news.gold_features(news.clean_articles(arts)).select(cols)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_replayed_batch_changes_nothing(spark):
    arts = read_table(spark, sf_dir("0.001"), "news_articles").limit(200)
    out = tempfile.mkdtemp(prefix="replay-")
    days = [sn.merge_articles(spark, arts, 0, out, ["ingest_seq"], SILVER_SCHEMA, ("dt",)) for _ in range(2)]
    assert days[0] == days[1] and days[0]
    silver = spark.read.schema(SILVER_SCHEMA).parquet(f"{out}/silver")
    assert silver.count() == news.clean_articles(arts).count()


def test_first_copies_are_cleaned_without_another_shuffle(spark):
    arts = read_table(spark, sf_dir("0.001"), "news_articles")
    firsts = news.dedup_first(arts).localCheckpoint()
    got, want = news.clean_articles(firsts, repeated=False), news.clean_articles(arts)
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0 and want.count() > 0


def test_first_load_leaves_out_what_later_batches_leave_out(spark):
    arts = read_table(spark, sf_dir("0.001"), "news_articles").limit(200)
    # Made up for the test: hits without an id, and copies of the others without a time that landed first or last.
    unnamed = arts.limit(5).withColumn("article_id", F.lit(None).cast("string"))
    timeless = arts.withColumns({"seendate": F.lit(None).cast("string"), "ingest_seq": F.when(
        F.col("ingest_seq") % 2 == 0, -1).otherwise(10**9).cast("long")})
    odd = arts.unionByName(unnamed).unionByName(timeless).localCheckpoint()
    want = news.clean_articles(odd.where("article_id IS NOT NULL")).select("article_id", "ts_utc", "ingest_seq")
    assert 0 < want.count() < news.clean_articles(arts).count()
    for batches in ([F.lit(True)], [F.col("ingest_seq") >= 0, F.col("ingest_seq") < 0]):
        out = tempfile.mkdtemp(prefix="first-")
        for epoch, part in enumerate(batches):
            sn.merge_articles(spark, odd.where(part), epoch, out, ["ingest_seq"], SILVER_SCHEMA, ("dt",))
        got = sn.read_merged(spark, out, SILVER_SCHEMA).select(*want.columns)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_only_failed_responses_give_empty_silver(spark):
    landing, out = (tempfile.mkdtemp(prefix="failed-") for _ in range(2))
    _land(read_table(spark, sf_dir("0.01"), "news_pulls").where("http_status <> 200"), landing, [F.lit(True)])
    sn.run_stream_ingest(spark, landing, out)
    assert sn.stream_silver(spark, out).count() == 0
    assert {r.status for r in spark.read.parquet(f"{out}/responses").select("status").distinct().collect()} == {"error"}


def test_window_stream_matches_batch_on_closed_windows(spark):
    d = sf_dir("0.01")
    out = tempfile.mkdtemp(prefix="win-")
    sn.run_window_stream(spark, table_files(d, "news_pulls"), out)
    got = spark.read.schema(sn.WINDOW_SCHEMA).parquet(f"{out}/windows")
    arts = sn.stream_articles(read_table(spark, d, "news_pulls")).dropDuplicates(["article_id"])
    feats = news.window_features(arts.withColumns({"query_label": F.lit(""), "ingest_seq": F.lit(0)}))
    last = arts.agg(F.max("ts_utc")).first()[0]
    want = feats.where(F.col("bucket") + F.expr("INTERVAL 15 MINUTES") <= F.lit(last) - F.expr("INTERVAL 1 HOUR"))
    want = want.select(F.col("bucket").alias("window_start"), "article_count", "unique_domains", "english_count")
    g = got.select("window_start", "article_count", "unique_domains", "english_count")
    assert g.exceptAll(want).count() == 0 and want.exceptAll(g).count() == 0


def test_gold_of_odd_articles_in_three_files_equals_batch_gold(spark):
    arts = read_table(spark, f"{data_root()}/odd", "news_articles")
    landing, out = (tempfile.mkdtemp(prefix="odd-") for _ in range(2))
    part = F.pmod(F.hash("run_id", "ingest_seq"), F.lit(3))
    _land(arts, landing, [part == 1, part == 2, part == 0])
    sn.run_gold_refresh(spark, landing, out)
    cols = ["ts", "article_count", "unique_domains", "query_labels", "top_domains", F.round("news_shock", 6)]
    got, want = spark.read.parquet(f"{out}/gold").select(cols), news.gold_features(news.clean_articles(arts)).select(cols)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0 and want.count() > 0


def test_article_leaves_gold_once_its_first_copy_has_no_time(spark):
    arts = read_table(spark, sf_dir("0.001"), "news_articles")
    [kept, moved] = news.clean_articles(arts).select("article_id", "ingest_seq").orderBy("ts_utc").limit(2).collect()
    some = arts.where(F.col("ingest_seq").isin(kept.ingest_seq, moved.ingest_seq)).dropDuplicates(["ingest_seq"])
    earlier = some.where(F.col("ingest_seq") == moved.ingest_seq).withColumns({"seendate": F.lit(""), "ingest_seq": F.lit(-1).cast("long")})
    landing, out = (tempfile.mkdtemp(prefix="late-") for _ in range(2))
    _land(some.unionByName(earlier), landing, [F.col("ingest_seq") >= 0, F.col("ingest_seq") < 0])
    sn.run_gold_refresh(spark, landing, out)
    assert [r.article_id for r in sn.read_merged(spark, out, SILVER_SCHEMA).collect()] == [kept.article_id]
    assert [r.article_count for r in spark.read.parquet(f"{out}/gold").collect()] == [1]


def test_windows_are_the_same_from_a_file_and_from_a_folder(spark):
    d = sf_dir("0.001")
    whole = sorted(map(tuple, stream_window_features(spark, d).collect()), key=str)
    pulls, folder = read_table(spark, d, "news_pulls"), tempfile.mkdtemp(prefix="table-")
    newest_first = F.pmod(F.hash("run_id"), F.lit(3))
    for part in (2, 1, 0):
        pulls.where(newest_first == part).coalesce(1).write.mode("append").parquet(f"{folder}/news_pulls.parquet")
    assert sorted(map(tuple, stream_window_features(spark, folder).collect()), key=str) == whole and whole


def _plain_bars(trades):
    out = defaultdict(list)
    for t in {tuple(r) for r in trades.collect() if r.price is not None}:
        t = dict(zip(trades.columns, t))
        out[t["token_id"], t["timestamp"] // 60 * 60].append((t["timestamp"], t["tx_hash"], t["price"], t["size"]))
    return {key: (min(own)[2], max(p for _, _, p, _ in own), min(p for _, _, p, _ in own), max(own)[2], round(sum(s for *_, s in own), 6), len(own))
            for key, own in out.items()}


def _bars(df):
    return {(r.token_id, int(r.at)): (r.open, r.high, r.low, r.close, round(r.volume, 6), r.trades)
            for r in df.withColumn("at", F.unix_seconds("minute")).collect()}


def test_bars_depend_on_the_trades_alone(spark):
    trades = read_table(spark, f"{data_root()}/odd", "token_trades")
    want = _plain_bars(trades)
    assert _bars(stream_odds_bars(spark, f"{data_root()}/odd")) == want
    landing, out = (tempfile.mkdtemp(prefix="bars-") for _ in range(2))
    part = F.pmod(F.hash("tx_hash", "timestamp"), F.lit(4))
    _land(trades, landing, [part == 3, part == 0])
    so.run_bar_stream(spark, landing, out)
    _land(trades, landing, [part == 2, part <= 1], first=2)  # half of the last file came before
    so.run_bar_stream(spark, landing, out)
    bars = spark.read.schema(so.BAR_SCHEMA).parquet(f"{out}/bars")
    assert _bars(bars) == want
    so.merge_trades(spark, trades.where(part == 3), 0, out)  # a batch that comes again
    assert _bars(spark.read.schema(so.BAR_SCHEMA).parquet(f"{out}/bars")) == want
