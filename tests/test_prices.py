"""Price jobs against a brute-force, line-by-line Python version."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re

import pyarrow.parquet as pq
import pytest

from tables import sf_dir
from tidemark.plans import prices

SENTINELS = {"", "na", "n/a", "null", "none", "."}
DECIMAL = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
FIELDS = ["date", "ticker", "series_label", "open", "high", "low", "close", "adj_close", "volume", "value"]
ORDER = ["close", "value", "adj_close", "open", "high", "low"]


def cells(line):
    return [c.strip() for c in next(csv.reader([line]))] if line.strip() else []


def number(text, commas=True):
    t = (text or "").strip()
    if commas:
        t = t.replace(",", "")
    if t.lower() in SENTINELS or not DECIMAL.match(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def day(text):
    m = re.match(r"^(\d{4})-(\d{1,2})-(\d{1,2})$", (text or "")[:10])
    if not m:
        return None
    try:
        return dt.date(int(m[1]), int(m[2]), int(m[3]))
    except ValueError:
        return None


def records(data_dir):
    """(file, line_no, header names, {field: text}) for every data line."""
    t = pq.read_table(f"{data_dir}/price_lines.parquet").to_pylist()
    by_file = {}
    for r in t:
        by_file.setdefault(r["file_name"], []).append(r)
    out = []
    for f, rows in by_file.items():
        header = None
        for r in sorted(rows, key=lambda x: x["line_no"]):
            c = cells(r["line"])
            if not c:
                continue
            if c[0].lower() == "date":
                header = [x.lower() for x in c]
                continue
            if header is None:
                continue
            padded = (c + [""] * len(header))[: len(header)]
            named = {}
            for name, v in zip(header, padded):
                if name and name not in named:
                    named[name] = v
            out.append((f, r["line_no"], header, named))
    return out, by_file


def three_row(by_file):
    out = []
    for f, rows in by_file.items():
        rows = sorted(rows, key=lambda x: x["line_no"])
        if not rows[0]["line"].startswith("Price,"):
            continue
        fields = [re.sub(r"\s+", "_", x.strip().lower()) for x in cells(rows[0]["line"])]
        ticker = next((x for x in cells(rows[1]["line"])[1:] if x), "")
        for r in rows[3:]:
            c = cells(r["line"])
            if not c:
                continue
            named = {"date": c[0], "ticker": ticker, "series_label": ""}
            for i, name in enumerate(fields[1:], start=1):
                named[name] = c[i] if i < len(c) else ""
            out.append((f, r["line_no"], fields, named))
    return out


def clean_expected(data_dir):
    recs, by_file = records(data_dir)
    best = {}
    for f, ln, header, named in recs + three_row(by_file):
        d = day(named.get("date"))
        ticker = (named.get("ticker") or "").strip().upper()
        if d is None or not ticker:
            continue
        label = (named.get("series_label") or "").strip() or "unspecified"
        nums = {k: number(named.get(k)) for k in ["open", "high", "low", "close", "adj_close", "volume", "value"]}
        value = next((nums[k] for k in ORDER if nums[k] is not None), None)
        if {"open", "high", "low", "close"} <= set(header):
            kind = "equity"
        elif "value" in header and "open" not in header:
            kind = "rate"
        else:
            kind = "generic"
        notes = (["missing_primary_value"] if value is None else [])
        if kind == "equity":
            notes += [f"missing_{k}" for k in ["open", "high", "low", "close"] if nums[k] is None]
        q = ";".join(sorted(notes)) or "ok"
        filled = sum(v is not None for v in [value] + [nums[k] for k in ["open", "high", "low", "close", "adj_close",
                                                                       "volume"]])
        rank = (0 if q == "ok" else 1, -filled, f, ln)
        key = (ticker, d, label)
        row = (d, ticker, label, kind, value, nums["open"], nums["high"], nums["low"], nums["close"],
               nums["adj_close"], nums["volume"], q)
        if key not in best or rank < best[key][0]:
            best[key] = (rank, row)
    return sorted(v[1] for v in best.values())


@pytest.mark.parametrize("sf", ["0.01", "0.1"])
def test_clean_job_matches_brute_force(spark, sf):
    d = sf_dir(sf)
    got = sorted(tuple(r) for r in prices.clean_table(spark, d).collect())
    assert got == clean_expected(d)


def test_scan_loses_no_lines_across_splits(spark):
    d = sf_dir("0.1")
    recs, _ = records(d)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = prices.mixed_header_csv_scan(spark, d)
        assert got.count() == len(recs)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_profile_counts(spark):
    d = sf_dir("0.1")
    recs, _ = records(d)
    expect = {}
    for f, ln, header, named in recs:
        t = (named.get("ticker") or "").strip()
        if not t or day(named.get("date")) is None:
            continue
        expect[t] = expect.get(t, 0) + 1
    got = {r.ticker: r.row_count for r in prices.ticker_profile(spark, d).collect()}
    assert got == expect


def test_csv_line_format(spark):
    d = sf_dir("0.01")
    lines = prices.clean_price_csv_sink(spark, d)
    for r in lines.limit(50).collect():
        parts = next(csv.reader([r.line]))
        assert len(parts) == 12 and parts[1] == r.ticker
        for p in parts[4:11]:
            assert p == "" or re.match(r"^-?\d+(\.\d{1,8})?$", p)
