"""Each query with a DuckDB reference matches it row for row on real tables."""

from __future__ import annotations

import os

import pytest

from compare import assert_same, duckdb_frame
from tables import data_root, sf_dir
from tidemark.plans import analysis, bronze, fusion, macro, markets, news

CASES = [
    (news.news_clean, "news_clean"),
    (news.news_gold_build, "news_gold_build"),
    (analysis.corpus_summary, "corpus_summary"),
    (analysis.category_distribution, "category_distribution"),
    (analysis.daily_volume_stats, "daily_volume_stats"),
    (analysis.calendar_distribution, "calendar_distribution"),
    (analysis.high_activity_days, "high_activity_days"),
    (analysis.tone_summary, "tone_summary"),
    (analysis.tone_by_topic, "tone_by_topic"),
    (analysis.topic_daily_pivot, "topic_daily_pivot"),
    (analysis.topic_correlation, "topic_correlation"),
    (analysis.hourly_shocks, "hourly_shocks"),
    (analysis.shock_headlines, "shock_headlines"),
    (analysis.top_sources, "top_sources"),
    (analysis.peak_hours, "peak_hours"),
    (analysis.extreme_tone_articles, "extreme_tone_articles"),
    (analysis.top_shocks, "top_shocks"),
    (analysis.capped_per_key, "capped_per_key"),
    (analysis.ingest_audit, "ingest_audit"),
    (analysis.layer_audit, "layer_audit"),
    (markets.token_book_top, "token_book_top"),
    (markets.contract_orderbook_top, "contract_orderbook_top"),
    (markets.token_price_history, "token_price_history"),
    (markets.yes_token_filter, "yes_token_filter"),
    (markets.market_label_join, "market_label_join"),
    (macro.macro_observations_scan, "macro_observations_scan"),
    (macro.category_series_closure, "category_series_closure"),
    (news.news_dedup_first, "news_dedup_first"),
    (markets.market_odds_buckets, "market_odds_buckets"),
    (markets.token_trades_scan, "token_trades_scan"),
    (markets.contract_trades_scan, "contract_trades_scan"),
    (markets.token_trades_export, "token_trades_export"),
    (markets.contract_trades_export, "contract_trades_export"),
    (markets.event_markets_scan, "event_markets_scan"),
    (markets.trades_conform, "trades_conform"),
    (news.news_silver_build, "news_silver_build"),
    (bronze.news_silver_upsert, "news_silver_upsert"),
    (bronze.bronze_daily_sink, "bronze_daily_sink"),
    (bronze.news_bronze_compact, "news_bronze_compact"),
    (bronze.bronze_snapshot_sink, "bronze_snapshot_sink"),
    (macro.macro_consolidate, "macro_consolidate"),
    (analysis.topic_match, "topic_match"),
]

COMPOSED = [
    (news.news_shock, news.NEWS_SHOCK_SQL),
    (news.volume_momentum, news.VOLUME_MOMENTUM_SQL),
    (news.tone_momentum, news.TONE_MOMENTUM_SQL),
    (news.features_time_range, news.FEATURES_TIME_RANGE_SQL),
    (news.news_window_features, news.WINDOW_FEATURES_SQL),
    (news.window_topic_labels, news.WINDOW_TOPIC_LABELS_SQL),
    (news.window_top_sources, news.WINDOW_TOP_SOURCES_SQL),
    (fusion.fusion_on_bucket, fusion.FUSION_ON_BUCKET_SQL),
    (macro.keyed_csv_sink, macro.KEYED_CSV_SINK_SQL),
    (analysis.topic_rules_all, analysis.TOPIC_RULES_ALL_SQL),
]


def _dirs():
    out = [sf_dir("0.01")]
    odd = os.path.join(data_root(), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("data_dir", _dirs(), ids=lambda d: os.path.basename(d))
@pytest.mark.parametrize("fn,sql", COMPOSED, ids=[f.__name__ for f, _ in COMPOSED])
def test_bucket_series_match_reference(spark, fn, sql, data_dir):
    assert_same(fn(spark, data_dir), duckdb_frame(sql, data_dir))
