"""News analysis queries, audits and the combined analysis report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import analysis as an
from tidemark.operators import news
from tidemark.operators.dedup import top_n_per_key
from tidemark.operators.topics import ADDITIONAL_RULES, BULK_RULES, CORE_RULES, FETCH_RULES, match_topics, rule_coverage
from tidemark.plans.news import _articles, silver_articles
from tidemark.session import new_output_dir
from tidemark.sinks.files import stored


def _arts(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.analysis_articles(_articles(spark, data_dir))


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.corpus_summary(_arts(spark, data_dir))


def category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.category_distribution(_arts(spark, data_dir))


def daily_volume_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.daily_volume_stats(_arts(spark, data_dir))


def calendar_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.calendar_distribution(_arts(spark, data_dir))


def high_activity_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.high_activity_days(_arts(spark, data_dir))


def tone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.tone_summary(_arts(spark, data_dir))


def tone_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.tone_by_topic(_arts(spark, data_dir))


def topic_daily_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.topic_daily_pivot(_arts(spark, data_dir))


def topic_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.topic_correlation(_arts(spark, data_dir))


def hourly_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.hourly_shocks(_arts(spark, data_dir))


def shock_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.shock_headlines(_arts(spark, data_dir))


def top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.top_values(_arts(spark, data_dir), 20)


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.peak_hours(_arts(spark, data_dir))


def extreme_tone_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.extreme_tone_articles(_arts(spark, data_dir))


def top_shocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.top_shocks(_arts(spark, data_dir))


def topic_match(spark: SparkSession, data_dir: str) -> DataFrame:
    firsts = news.dedup_first(_articles(spark, data_dir))
    return match_topics(firsts, "title")


def topic_rules_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each article title labelled with every topic of the sixteen-topic bulk set it satisfies."""
    firsts = news.dedup_first(_articles(spark, data_dir))
    return match_topics(firsts, "title", BULK_RULES)


def topic_search_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many articles each search of the fetch and core sets matches, and how many no other search of its set finds."""
    firsts = news.dedup_first(_articles(spark, data_dir))
    return rule_coverage(firsts, {"fetch": {**FETCH_RULES, **ADDITIONAL_RULES}, "core": CORE_RULES})


# ---------------------------------------------------------------- caps, audits

def capped(silver: DataFrame, n: int = 250) -> DataFrame:
    """Newest ``n`` articles per (topic, day); ties go to the lower ingest_seq."""
    top = top_n_per_key(silver, ["query_label", "dt"], [F.desc("ts_utc"), F.asc("ingest_seq")], n)
    return top.select("query_label", "dt", "rank", "article_id", "ts_utc")


def capped_per_key(spark: SparkSession, data_dir: str, n: int = 250) -> DataFrame:
    return capped(silver_articles(spark, data_dir), n)


def run_day(col: str = "run_id") -> F.Column:
    """The pull day: first eight characters of the run stamp as yyyy-MM-dd."""
    r = F.col(col)
    return F.concat_ws("-", F.substring(r, 1, 4), F.substring(r, 5, 2), F.substring(r, 7, 2))


def ingest_counts(bronze: DataFrame) -> DataFrame:
    """Fetched and distinct hits per (day, topic), per day, and one grand row.

    The grand ``unique_ids`` sums the daily distinct figures, as a run total
    does; ``cross_day_unique`` is the distinct count over all days.
    """
    b = bronze.withColumn("day", run_day())
    r = b.rollup("day", "query_label").agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_distinct("article_id").alias("unique_ids"),
        F.grouping_id().alias("_g"),
    )
    # The rollup has one row per (day, topic), day and grand total: a small
    # table, so a keyless window sums the daily figures onto the grand row.
    w = Window.partitionBy()
    r = r.withColumn("_sum", F.sum(F.when(F.col("_g") == 1, F.col("unique_ids"))).over(w))
    return r.select(
        "day", "query_label", "fetched",
        F.when(F.col("_g") == 3, F.coalesce(F.col("_sum"), F.lit(0)).cast("long")).otherwise(F.col("unique_ids"))
        .alias("unique_ids"),
        F.when(F.col("_g") == 3, F.col("unique_ids")).cast("long").alias("cross_day_unique"),
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    audit = ingest_counts(_articles(spark, data_dir))
    out = new_output_dir(spark, "ingest_audit")
    audit.coalesce(1).write.mode("overwrite").json(out)
    return spark.read.schema(audit.schema).json(out)


def layer_counts(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """One row of counts and ranges for the silver and gold layers of a build.

    The three layers are tagged and unioned so a single aggregation yields
    every figure, with no join between them.
    """
    null_s, null_l, null_t = F.lit(None).cast("string"), F.lit(None).cast("long"), F.lit(None).cast("timestamp")
    tagged = bronze.select(F.lit("b").alias("layer"), null_s.alias("dt"), null_s.alias("hour"),
                           null_t.alias("ts"), null_l.alias("n")).unionByName(
        silver.select(F.lit("s").alias("layer"), "dt", "hour", null_t.alias("ts"), null_l.alias("n"))).unionByName(
        gold.select(F.lit("g").alias("layer"), null_s.alias("dt"), null_s.alias("hour"), "ts",
                    F.col("article_count").alias("n")))
    is_s, is_g = F.col("layer") == "s", F.col("layer") == "g"
    out = tagged.agg(
        F.count_if(F.col("layer") == "b").alias("rows_in"),
        F.count_if(is_s).alias("silver_rows"),
        F.count_distinct(F.when(is_s, F.struct("dt", "hour"))).alias("partitions"),
        F.min(F.when(is_s, F.col("dt"))).alias("first_day"),
        F.max(F.when(is_s, F.col("dt"))).alias("last_day"),
        F.count_if(is_g).alias("windows"),
        F.sum(F.when(is_g, F.col("n"))).cast("long").alias("gold_articles"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.max("n").alias("max_per_window"),
    )
    return out.withColumn("mean_per_window", F.col("gold_articles") / F.col("windows")).select(
        "rows_in", "silver_rows", "partitions", "first_day", "last_day", "windows", "gold_articles",
        "first_ts", "last_ts", "mean_per_window", "max_per_window",
    )


def layer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = _articles(spark, data_dir)
    silver = news.clean_articles(bronze)
    return layer_counts(bronze, silver, news.gold_features(silver))


# ---------------------------------------------------------------- approximate

def approx_window_distinct(silver: DataFrame, minutes: int = 15, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct domains and countries per bucket (exact counts)."""
    b = news.with_bucket(silver, minutes)
    return b.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("article_count"),
        F.approx_count_distinct("domain", rsd).alias("approx_domains"),
        F.approx_count_distinct("sourcecountry", rsd).alias("approx_countries"),
    )


def approx_window_distinct_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_window_distinct(silver_articles(spark, data_dir))


def approx_quartiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Tone quartiles per label from mergeable sketches (rank error 1/accuracy)."""
    q = F.percentile_approx("tone", [0.25, 0.5, 0.75], accuracy)
    t = silver.where(F.col("tone").isNotNull()).groupBy("query_label").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return t.select("query_label", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75"))


def approx_tone_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_quartiles(silver_articles(spark, data_dir))


# ---------------------------------------------------------------- report

def _section(name: str, df: DataFrame, single: bool = False) -> DataFrame:
    payload = F.to_json(F.struct(*df.columns)) if single else F.to_json(F.collect_list(F.struct(*df.columns)))
    if single:
        return df.select(F.lit(name).alias("section"), payload.alias("payload"))
    return df.agg(payload.alias("payload")).select(F.lit(name).alias("section"), "payload")


def analysis_report(arts: DataFrame) -> DataFrame:
    """The five analyses as one nested result: one row per (analysis, part).

    Every part is already an aggregate (a handful of rows per date, hour,
    topic or rank), so gathering each into one JSON array stays small.
    """
    parts = [
        ("summary", "corpus", an.corpus_summary(arts), True),
        ("summary", "top_sources", an.top_values(arts, 20), False),
        ("summary", "categories", an.category_distribution(arts), False),
        ("temporal", "daily", an.daily_volume_stats(arts), True),
        ("temporal", "calendar", an.calendar_distribution(arts), False),
        ("temporal", "peak_hours", an.peak_hours(arts), False),
        ("temporal", "high_activity_days", an.high_activity_days(arts), False),
        ("sentiment", "tone", an.tone_summary(arts), True),
        ("sentiment", "by_topic", an.tone_by_topic(arts), False),
        ("sentiment", "extremes", an.extreme_tone_articles(arts), False),
        ("topics", "daily", an.topic_daily_pivot(arts), False),
        ("topics", "correlation", an.topic_correlation(arts), False),
        ("shocks", "top", an.top_shocks(arts), False),
        ("shocks", "headlines", an.shock_headlines(arts), False),
    ]
    out = None
    for analysis, part, df, single in parts:
        sec = _section(part, df, single).select(F.lit(analysis).alias("analysis"), F.col("section").alias("part"),
                                                "payload")
        out = sec if out is None else out.unionByName(sec)
    return out


def news_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    # Stored with the columns that the analyses read, since each of them reads it again.
    arts = stored(_arts(spark, data_dir).select("article_id", "ingest_seq", "time", "tone_value", *an.RAW_TEXT), "report_articles")
    report = analysis_report(arts)
    out = new_output_dir(spark, "news_analysis_report")
    report.coalesce(1).write.mode("overwrite").json(out)
    return spark.read.schema("analysis string, part string, payload string").json(out)


def _topic_rules_all_sql() -> str:
    from tidemark.operators.topics import BULK_TERMS

    def word(w: str) -> str:
        return f"regexp_matches(t, '(?i)(^|[^\\p{{L}}\\p{{N}}]){w}($|[^\\p{{L}}\\p{{N}}])')"

    branches = [
        f"SELECT article_id, '{topic}' AS topic FROM firsts WHERE " + " AND ".join(word(w) for w in term.split())
        for topic, term in BULK_TERMS.items()
    ]
    return (
        "WITH firsts AS (\n"
        "  SELECT article_id, title AS t FROM (\n"
        "    SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY ingest_seq) AS rn FROM news_articles\n"
        "  ) WHERE rn = 1 AND title IS NOT NULL\n"
        ")\n" + "\nUNION ALL\n".join(branches)
    )


# DuckDB statement of topic_rules_all: each bulk topic needs every word of its
# search term as a whole word, case-insensitively.
TOPIC_RULES_ALL_SQL = _topic_rules_all_sql()
