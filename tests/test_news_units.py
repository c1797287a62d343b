"""Hand-computed cases for flattening, cleaning and the gold features."""

from __future__ import annotations

import datetime as dt
import hashlib
import statistics

import pytest
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import news


def _bronze(spark, rows):
    """Bronze rows from dicts; absent fields are NULL."""
    cols = [f.name for f in schemas.NEWS_ARTICLES.fields]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, schemas.NEWS_ARTICLES)


def _pulls(spark, bodies, status=200):
    rows = [("20241215T150000Z", i + 1, "topic", dt.datetime(2024, 12, 15, 15), status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.NEWS_PULLS)


def test_clean_case_nulls_and_first_copy(spark):
    rows = [
        dict(article_id="a", query_label="t1", seendate="20240907T061809Z", language=" ENGLISH\t",
             sourcecountry=" us ", domain="Daily.TEST", tone=" 1.25 ", ingest_seq=2),
        dict(article_id="a", query_label="t2", seendate="20240907T061809Z", language="german", ingest_seq=1),
        dict(article_id="b", query_label="t1", seendate="bad", ingest_seq=3),
        dict(article_id="c", query_label="t1", seendate="20241215T150000Z", tone="NaN", ingest_seq=4),
    ]
    s = {r.article_id: r for r in news.clean_articles(_bronze(spark, rows)).collect()}
    assert set(s) == {"a", "c"}
    assert s["a"].query_label == "t2" and s["a"].language == "german" and s["a"].title == ""
    assert s["c"].tone is None and s["c"].domain == ""
    one = news.clean_articles(_bronze(spark, rows[:1])).first()
    assert (one.language, one.sourcecountry, one.domain, one.tone) == ("english", "US", "daily.test", 1.25)


def test_bad_first_copy_removes_the_id(spark):
    rows = [dict(article_id="a", seendate="bad", ingest_seq=1),
            dict(article_id="a", seendate="20240907T061809Z", ingest_seq=2)]
    assert news.clean_articles(_bronze(spark, rows)).count() == 0


def test_cleaning_is_idempotent(spark):
    rows = [dict(article_id="a", query_label="t", seendate="20240907T061809Z", domain=" X.com ", tone="2",
                 ingest_seq=1)]
    once = news.clean_articles(_bronze(spark, rows))
    twice = news.clean_articles(once)
    assert once.select(*twice.columns).collect() == twice.collect()


def test_buckets_and_their_statistics(spark):
    # Three articles from two domains before 07:15, none in the next bucket, one without tone after.
    rows = [
        dict(article_id="1", query_label="q", seendate="20240907T070100Z", domain="x.test", tone="3", ingest_seq=1),
        dict(article_id="2", query_label="q", seendate="20240907T070900Z", domain="y.test", tone="-3", ingest_seq=2),
        dict(article_id="3", query_label="q", seendate="20240907T071459Z", domain="x.test", tone="6", ingest_seq=3),
        dict(article_id="4", query_label="q", seendate="20240907T073000Z", domain="z.test", ingest_seq=4),
    ]
    g = news.gold_features(news.clean_articles(_bronze(spark, rows))).orderBy("ts").collect()
    assert [(r.ts.hour, r.ts.minute) for r in g] == [(7, 0), (7, 30)]
    assert [r.article_count for r in g] == [3, 1]
    assert [r.unique_domains for r in g] == [2, 1]
    assert [r.avg_tone for r in g] == [2.0, None]
    assert g[0].tone_std == pytest.approx(21 ** 0.5)


def test_shock_is_the_z_score_of_the_last_four_counts(spark):
    counts = [4, 8, 6, 30, 2, 2, 2, 2]
    df = spark.createDataFrame(list(enumerate(counts)), "bucket long, article_count long")
    got = [r.news_shock for r in news.add_news_shock(df).orderBy("bucket").collect()]
    for i, value in enumerate(got):
        window = counts[max(0, i - 3):i + 1]
        spread = statistics.stdev(window) if len(window) > 1 else 0
        assert value == pytest.approx((counts[i] - statistics.mean(window)) / spread if spread else 0.0)


def test_flat_momentum_names_and_zero_change(spark):
    df = spark.createDataFrame([(i, 7, -1.25) for i in range(13)], "bucket long, article_count long, avg_tone double")
    v = news.add_volume_momentum(df, (2, 8))
    t = news.add_tone_momentum(df, (2, 8))
    assert {"article_count_ma_30min", "article_count_change_2h"} <= set(v.columns)
    assert v.where(F.col("article_count_change_2h") != 0).count() == 0
    assert t.where(F.col("tone_change_30min") != 0).count() == 0
    with pytest.raises(ValueError):
        news.add_volume_momentum(df, (4, 5))


def test_topic_labels_first_seen_order(spark):
    rows = [
        dict(article_id="1", query_label="old", seendate="20241215T140100Z", ingest_seq=1),
        dict(article_id="2", query_label="new", seendate="20241215T140900Z", ingest_seq=5),
        dict(article_id="3", query_label="tie", seendate="20241215T140900Z", ingest_seq=3),
    ]
    r = news.window_topic_labels(news.clean_articles(_bronze(spark, rows))).first()
    assert r.query_labels == "tie,new,old"
