"""The pull-response scan against a brute-force parse with Python's json.

Python's parser accepts the bare NaN and Infinity constants that some
responses carry, and so does the scan.
"""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq
import pytest

from tables import sf_dir
from tidemark.plans import news

STRAY = re.compile(r'(?<!\\)((?:\\\\)*)\\(?!["\\/bfnrt]|u[0-9a-fA-F]{4})')
FIELDS = ["url", "title", "seendate", "domain", "language", "sourcecountry"]


def expected(data_dir):
    rows = pq.read_table(f"{data_dir}/news_pulls.parquet").to_pylist()
    seen, out = set(), {}
    for r in rows:
        k = (r["run_id"], r["request_no"])
        if k in seen:
            continue
        seen.add(k)
        body, parsed = r["body"], None
        for text in (body, STRAY.sub(lambda m: m.group(1) + "\\\\", body) if body is not None else None):
            if text is None:
                continue
            try:
                parsed = json.loads(text)
                break
            except ValueError:
                parsed = None
        ok = r["http_status"] == 200 and parsed is not None
        arts = parsed.get("articles") if isinstance(parsed, dict) else None
        if not ok:
            out[k] = ("error", [])
        elif not arts:
            out[k] = ("empty_result", [])
        else:
            out[k] = ("success", [tuple(a.get(f) for f in FIELDS) for a in arts])
    return out


@pytest.mark.parametrize("sf", ["0.01", "0.1"])
def test_payload_scan_matches_python_json(spark, sf):
    d = sf_dir(sf)
    want = expected(d)
    got = {}
    for r in news.news_payload_scan(spark, d).collect():
        k = (r.run_id, r.request_no)
        status, arts = got.get(k, (r.status, []))
        if r.status == "success":
            arts = arts + [(r.pos, tuple(getattr(r, f) for f in FIELDS))]
        got[k] = (status, arts)
    got = {k: (s, [a for _, a in sorted(arts)]) for k, (s, arts) in got.items()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert got == want
