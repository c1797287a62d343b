"""Topic rules: the Spark matcher against a word-token brute force and hand cases."""

from __future__ import annotations

import pyarrow.parquet as pq

from tables import sf_dir
from tidemark.operators.news import dedup_first
from tidemark.operators.topics import ADDITIONAL_RULES, BULK_RULES, CORE_RULES, DEFAULT_RULES, FETCH_RULES, match_topics, rule_coverage
from tidemark.plans import analysis
from tidemark.sources.tables import read_table


def _tokens(text: str) -> set[str]:
    # Words are maximal runs of letters and digits, compared lower-cased.
    words, cur = set(), []
    for ch in text:
        if ch.isalnum():
            cur.append(ch)
        elif cur:
            words.add("".join(cur).lower())
            cur = []
    if cur:
        words.add("".join(cur).lower())
    return words


def _brute_single_words(title, rules):
    if title is None:
        return set()
    toks = _tokens(title)
    return {t for t, groups in rules.items() if all(any(w.lower() in toks for w in g) for g in groups)}


def test_bulk_rules_match_brute_force(spark):
    d = sf_dir("0.01")
    rows = pq.read_table(f"{d}/news_articles.parquet", columns=["article_id", "title", "ingest_seq"]).to_pylist()
    first = {}
    for r in sorted(rows, key=lambda r: r["ingest_seq"]):
        first.setdefault(r["article_id"], r["title"])
    want = {(a, t) for a, title in first.items() for t in _brute_single_words(title, BULK_RULES)}
    got = {(r.article_id, r.topic) for r in analysis.topic_rules_all(spark, d).collect()}
    assert got == want
    assert want, "the bulk set should label some titles"


def test_phrases_whole_words_and_spacing(spark):
    # Made-up titles for the test.
    rows = [
        ("a", "Fed weighs a  RATE\tCUT next week"),
        ("b", "Separate cuts: no rate-cut here"),
        ("c", "Federal Reserve sees CPI cooling"),
        ("d", "Federal Reserve holds steady"),
        ("e", "corporate cuts"),
        ("f", None),
        ("g", "QE2 is not QE, but QE is"),
        ("h", "Hawkishness rises"),
    ]
    df = spark.createDataFrame(rows, "article_id string, title string")
    got = {(r.article_id, r.topic) for r in match_topics(df, "title", DEFAULT_RULES).collect()}
    assert got == {("a", "rate_decision"), ("c", "inflation_fed"), ("g", "monetary_policy")}


def test_core_or_of_words(spark):
    # Made-up titles for the test.
    rows = [("a", "Powell speaks"), ("b", "The Fed chair speaks"), ("c", "Fed speaks"), ("d", "Chair of Fed")]
    df = spark.createDataFrame(rows, "article_id string, title string")
    got = {r.article_id for r in match_topics(df, "title", {"fed_chair": CORE_RULES["fed_chair"]}).collect()}
    assert got == {"a", "b", "d"}


def test_search_coverage_counts_what_only_one_search_finds(spark):
    d = sf_dir("0.01")
    sets = {"fetch": {**FETCH_RULES, **ADDITIONAL_RULES}, "core": CORE_RULES}
    found = {name: {} for name in sets}
    for name, rules in sets.items():
        for r in match_topics(dedup_first(read_table(spark, d, "news_articles")), "title", rules).collect():
            found[name].setdefault(r.article_id, set()).add(r.topic)
    want = {(name, topic): (sum(topic in own for own in found[name].values()), sum({topic} == own for own in found[name].values()))
            for name, rules in sets.items() for topic in rules}
    got = {(r.rule_set, r.topic): (r.matched, r.only_here) for r in analysis.topic_search_coverage(spark, d).collect()}
    assert got == want and any(n for n, _ in got.values())
    nothing = rule_coverage(spark.createDataFrame([(None,)], "title string"), sets).collect()
    assert len(nothing) == 12 and {(r.matched, r.only_here) for r in nothing} == {(0, 0)}
