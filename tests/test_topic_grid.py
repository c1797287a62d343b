"""Daily topic counts and their correlation for awkward labels."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.operators import analysis


def test_labels_that_differ_in_case_or_name_a_column(spark):
    day = [dt.datetime(2024, 8, d, 9) for d in (1, 2, 3)]
    rows = [(day[0], "Fed")] * 2 + [(day[1], "fed")] + [(day[2], "date")] * 3 + [(day[1], "Fed"), (None, "fed"), (day[0], None)]
    arts = spark.createDataFrame(rows, "time timestamp, query_label string")
    grid = {(r.date.day, r.topic): r.n for r in analysis.topic_daily_pivot(arts).collect()}
    want = {(d, t): 0 for d in (1, 2, 3) for t in ("Fed", "fed", "date")} | {(1, "Fed"): 2, (2, "Fed"): 1, (2, "fed"): 1, (3, "date"): 3}
    assert grid == want
    corr = {(r.topic_a, r.topic_b): r.corr for r in analysis.topic_correlation(arts).collect()}
    assert len(corr) == 9 and corr["Fed", "Fed"] == pytest.approx(1)
    assert corr["fed", "date"] == pytest.approx(-0.5) and corr["date", "fed"] == corr["fed", "date"]


def test_one_topic_has_no_correlation(spark):
    arts = spark.createDataFrame([(dt.datetime(2024, 8, 1), "a")], "time timestamp, query_label string")
    assert analysis.topic_correlation(arts).count() == 0
