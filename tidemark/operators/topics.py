"""Topic rules: label each text with every topic whose rule it satisfies.

A rule is an AND of groups and a group an OR of phrases. A phrase matches
case-insensitively as whole words: bounded by characters that are not
letters or digits (or the ends), with any run of white space in the text
counting as one space. Each group compiles to one JVM regular expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default topic rules of the news search (topic -> AND of OR-groups).
DEFAULT_RULES: dict[str, list[list[str]]] = {
    "rate_decision": [[
        "rate cut", "rate hike", "interest rate", "rate decision", "rate increase", "rate decrease",
        "basis points",
    ]],
    "monetary_policy": [[
        "monetary policy", "quantitative easing", "QE", "tightening", "hawkish", "dovish", "fed funds rate",
    ]],
    "inflation_fed": [
        ["Federal Reserve"],
        ["inflation", "CPI", "PCE", "price stability"],
    ],
}


# Topic rules of the news fetch (topic -> AND of OR-groups).
FETCH_RULES: dict[str, list[list[str]]] = {
    "fed_fomc": [["Federal Reserve", "FOMC", "Fed meeting", "Fed decision", "Federal Open Market Committee"]],
    "rate_decision": [[
        "rate cut", "rate hike", "interest rate", "rate decision", "rate increase", "rate decrease",
        "basis points",
    ]],
    "fed_officials": [["Jerome Powell", "Powell", "Fed Chair", "Fed chairman", "Fed governor", "Fed president"]],
    "monetary_policy": [[
        "monetary policy", "quantitative easing", "QE", "tightening", "hawkish", "dovish", "fed funds rate",
    ]],
}

# Additional topic rules of the news fetch, enabled as needed.
ADDITIONAL_RULES: dict[str, list[list[str]]] = {
    "inflation_fed": [["Federal Reserve"], ["inflation", "CPI", "PCE", "price stability"]],
    "employment_fed": [["Federal Reserve"], ["employment", "labor market", "unemployment", "jobs"]],
    "treasury_market": [[
        "Treasury yield", "Treasury bond", "10-year yield", "2-year yield", "yield curve", "bond market",
    ]],
    "fed_balance_sheet": [[
        "Fed balance sheet", "quantitative tightening", "QT", "asset purchases", "Treasury holdings",
    ]],
}

# Search terms of the bulk fetch (topic -> words). The words of a term are
# not quoted, so each must appear on its own: one group per word.
BULK_TERMS: dict[str, str] = {
    "federal_reserve": "Federal Reserve",
    "fomc": "FOMC",
    "rate_decision": "interest rate decision",
    "rate_hike": "rate hike",
    "rate_cut": "rate cut",
    "powell": "Jerome Powell",
    "fed_chair": "Fed chairman",
    "monetary_policy": "monetary policy",
    "inflation": "inflation CPI",
    "treasury_yield": "Treasury yield",
    "treasury_bond": "Treasury bond",
    "central_bank": "central bank policy",
    "economic_outlook": "economic outlook growth",
    "quantitative": "quantitative easing",
    "hawkish": "hawkish dovish",
    "fed_statement": "Fed statement",
}
BULK_RULES: dict[str, list[list[str]]] = {t: [[w] for w in term.split()] for t, term in BULK_TERMS.items()}

# The quicker core set of the bulk fetch. "Powell OR Fed Chair" is
# Powell, or both Fed and Chair: written as (Powell OR Fed) AND (Powell OR Chair).
CORE_RULES: dict[str, list[list[str]]] = {
    "federal_reserve": [["Federal"], ["Reserve"]],
    "interest_rate": [["interest"], ["rate"]],
    "fed_chair": [["Powell", "Fed"], ["Powell", "Chair"]],
    "monetary": [["monetary"], ["policy"]],
}


def group_pattern(phrases: list[str]) -> str:
    """Regex matching any phrase as whole words, case-insensitively."""
    alts = "|".join(r"\ ".join(re.escape(w) for w in p.split()) for p in phrases)
    return rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{alts})(?![\p{{L}}\p{{N}}])"


def rule_matches(text: Column, groups: list[list[str]]) -> Column:
    cond = F.lit(True)
    for g in groups:
        cond = cond & text.rlike(group_pattern(g))
    return cond


def rule_coverage(df: DataFrame, rule_sets: dict[str, dict[str, list[list[str]]]], text_col: str = "title") -> DataFrame:
    """How many texts each rule matches, and how many only it matches within its set.

    One pass over the texts marks every rule that each one satisfies and sums the
    marks, so no row leaves its task. Every rule has a row, also with no match:
    rule_set, topic, matched, only_here. NULL text matches nothing.
    """
    text = F.regexp_replace(F.col(text_col), r"(?U)\s+", " ")
    rules = [(name, topic) for name, own in rule_sets.items() for topic in own]
    # One mark for each different rule, whatever the number of sets that have it.
    distinct = {str(groups): groups for own in rule_sets.values() for groups in own.values()}
    column = {key: f"_rule{i}" for i, key in enumerate(distinct)}
    marks = df.select(*[F.coalesce(rule_matches(text, groups), F.lit(False)).cast("int").alias(column[key]) for key, groups in distinct.items()])
    mark = {(name, topic): F.col(column[str(rule_sets[name][topic])]) for name, topic in rules}
    per_set = {name: sum((mark[name, topic] for topic in own), F.lit(0)) for name, own in rule_sets.items()}
    sums = marks.agg(*[c for i, (name, topic) in enumerate(rules) for c in (
        F.sum(mark[name, topic]).alias(f"m{i}"), F.sum(mark[name, topic] * (per_set[name] == 1).cast("int")).alias(f"o{i}"))])
    lines = [F.struct(F.lit(name).alias("rule_set"), F.lit(topic).alias("topic"), F.coalesce(F.col(f"m{i}"), F.lit(0)).alias("matched"),
                      F.coalesce(F.col(f"o{i}"), F.lit(0)).alias("only_here")) for i, (name, topic) in enumerate(rules)]
    return sums.select(F.explode(F.array(*lines)).alias("r")).select("r.*")


def match_topics(df: DataFrame, text_col: str = "title", rules: dict[str, list[list[str]]] | None = None,
                 keys: list[str] | None = None) -> DataFrame:
    """One row per (key..., topic) the text satisfies; NULL text matches nothing."""
    rules = rules or DEFAULT_RULES
    keys = keys or ["article_id"]
    text = F.regexp_replace(F.col(text_col), r"(?U)\s+", " ")
    hits = F.array(*[F.when(rule_matches(text, g), F.lit(name)) for name, g in rules.items()])
    return (df.where(F.col(text_col).isNotNull())
            .select(*keys, F.explode(F.array_compact(hits)).alias("topic")))
