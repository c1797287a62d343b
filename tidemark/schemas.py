"""Explicit schemas for every table the engine reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


NEWS_TEXT_FIELDS = [
    "url", "url_mobile", "title", "seendate", "domain", "language", "sourcecountry",
    "socialimage", "tone", "themes", "locations", "persons", "organizations",
]

NEWS_ARTICLES = _struct(
    ("article_id", S), ("query_label", S),
    *[(c, S) for c in NEWS_TEXT_FIELDS],
    ("run_id", S), ("fetched_at", TS), ("ingest_seq", L),
)

NEWS_PULLS = _struct(
    ("run_id", S), ("request_no", L), ("request_key", S), ("fetched_at", TS),
    ("http_status", L), ("body", S),
)

# One article object inside a pull body. Tone is read as text and coerced later.
ARTICLE_OBJECT = _struct(*[(c, S) for c in NEWS_TEXT_FIELDS])
PULL_BODY = T.StructType([T.StructField("articles", T.ArrayType(ARTICLE_OBJECT), True)])

EVENT_MARKETS = _struct(
    ("slug", S), ("label", S), ("condition_id", S), ("question", S),
    ("outcomes", T.ArrayType(S)), ("token_ids", T.ArrayType(S)), ("end_date", T.DateType()),
)

CONTRACT_MARKETS = _struct(
    ("market_ticker", S), ("event_ticker", S), ("label", S), ("title", S),
    ("floor_strike", D), ("close_time", TS),
)

TOKEN_TRADES = _struct(
    ("tx_hash", S), ("condition_id", S), ("token_id", S), ("outcome", S), ("side", S),
    ("price", D), ("size", D), ("timestamp", L), ("proxy_wallet", S),
)

CONTRACT_TRADES = _struct(
    ("trade_id", S), ("ticker", S), ("created_time", S), ("yes_price", L), ("no_price", L),
    ("count", L), ("taker_side", S), ("cursor", S),
)

BOOK_LEVEL = _struct(("side", S), ("price", D), ("size", D))
BOOK_SNAPSHOTS = _struct(
    ("market_key", S), ("venue", S), ("ts", TS), ("levels", T.ArrayType(BOOK_LEVEL)),
    ("snapshot_seq", L),
)

TOKEN_PRICES = _struct(("token_id", S), ("t", L), ("p", D))

PRICE_LINES = _struct(("file_name", S), ("line_no", L), ("line", S))

MACRO_CATEGORIES = _struct(("category_id", L), ("parent_id", L), ("name", S))

MACRO_SERIES = _struct(
    ("series_id", S), ("category_id", L), ("title", S), ("frequency", S), ("units", S),
    ("seasonal_adjustment", S),
)

MACRO_OBSERVATIONS = _struct(
    ("series_id", S), ("date", S), ("value", S), ("realtime_start", S), ("realtime_end", S),
)

TABLES: dict[str, T.StructType] = {
    "news_articles": NEWS_ARTICLES,
    "news_pulls": NEWS_PULLS,
    "event_markets": EVENT_MARKETS,
    "contract_markets": CONTRACT_MARKETS,
    "token_trades": TOKEN_TRADES,
    "contract_trades": CONTRACT_TRADES,
    "book_snapshots": BOOK_SNAPSHOTS,
    "token_prices": TOKEN_PRICES,
    "price_lines": PRICE_LINES,
    "macro_categories": MACRO_CATEGORIES,
    "macro_series": MACRO_SERIES,
    "macro_observations": MACRO_OBSERVATIONS,
}
