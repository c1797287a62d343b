"""Compare a Spark result with a DuckDB reference query on the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "news_articles", "news_pulls", "event_markets", "contract_markets", "token_trades",
    "contract_trades", "book_snapshots", "token_prices", "price_lines", "macro_categories",
    "macro_series", "macro_observations",
]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, datetime.datetime) and not isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
    elif isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = pd.Timestamp(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(microsecond=v.microsecond)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        v = v.item()
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, ref: pd.DataFrame, columns: list[str] | None = None, tol: float = 1e-6) -> None:
    columns = columns or list(ref.columns)
    got = spark_df.select(*columns).toPandas()
    a, b = rows(got, columns), rows(ref, columns)
    assert len(a) == len(b), f"row count {len(a)} != reference {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(columns, ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                # Values are rounded to 6 places, so two values a hair apart
                # can land one rounding step (1e-6 plus float noise) apart.
                assert abs(x - y) <= tol * max(1.0, abs(y)) + 1e-9, f"{c}: {x} != {y} in {ra} vs {rb}"
            else:
                assert x == y, f"{c}: {x!r} != {y!r} in {ra} vs {rb}"
