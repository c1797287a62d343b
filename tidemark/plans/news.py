"""News jobs: bronze to silver to gold, and the queries over each layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import news
from tidemark.operators.refetch import missed_stretches
from tidemark.session import configure, exists, new_output_dir
from tidemark.sinks.files import spread_by_partition, stored, write_csv, write_parquet, write_small_parquet
from tidemark.sources.news import PAYLOAD_ORDER, article_rows, bronze_from_pulls, flatten_articles, parse_pulls, payload_articles
from tidemark.sources.tables import read_table

FLATTEN_COLUMNS = [
    "run_id", "request_no", "pos", "article_id", "query_label", "url", "title", "seendate", "domain",
    "language", "sourcecountry", "tone", "seendate_parsed", "dt", "hour",
]


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "news_articles")


def silver_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of the landed bronze hits (no writes)."""
    return news.clean_articles(_articles(spark, data_dir))


# ---------------------------------------------------------------- payloads

def news_payload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    pulls = read_table(spark, data_dir, "news_pulls")
    return payload_articles(pulls).select(
        "run_id", "request_no", "request_key", "status", "pos",
        "url", "title", "seendate", "domain", "language", "sourcecountry", "tone",
    )


def news_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    pulls = read_table(spark, data_dir, "news_pulls")
    return bronze_from_pulls(pulls).select(*FLATTEN_COLUMNS)


def news_refetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretches of time that each live search missed, for a backfill to fetch."""
    configure(spark)
    return missed_stretches(parse_pulls(read_table(spark, data_dir, "news_pulls")))


# ---------------------------------------------------------------- silver

def news_dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _articles(spark, data_dir)
    return news.dedup_first(a).select("article_id", "query_label", "seendate", "run_id", "ingest_seq")


def news_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_articles(spark, data_dir).select(
        "article_id", "query_label", "title", "domain", "language", "sourcecountry", "tone", "ts_utc",
    )


def write_silver(silver: DataFrame, path: str, replace_touched: bool = True) -> None:
    """Silver as Parquet by ``dt`` and ``hour``.

    With ``replace_touched`` only the partitions present in ``silver`` are
    replaced (dynamic overwrite); otherwise rows are appended.
    """
    out = spread_by_partition(silver, ["dt", "hour"])
    if replace_touched and exists(silver.sparkSession, path):
        write_parquet(out, path, ["dt", "hour"], mode="overwrite", dynamic=True)
    elif replace_touched:
        write_parquet(out, path, ["dt", "hour"], mode="overwrite")
    else:
        write_parquet(out, path, ["dt", "hour"], mode="append")


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read silver back with its declared types (``dt``/``hour`` stay text)."""
    return spark.read.schema(SILVER_SCHEMA).parquet(path)


def silver_audit(rows_in: DataFrame, silver: DataFrame) -> DataFrame:
    """Rows in, rows out, partitions and day range of one silver build."""
    out = silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_distinct("dt", "hour").alias("partitions"),
        F.min("dt").alias("first_day"),
        F.max("dt").alias("last_day"),
    )
    return rows_in.agg(F.count(F.lit(1)).alias("rows_in")).crossJoin(out)


def build_silver(spark: SparkSession, bronze: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean ``bronze`` into silver under ``out_dir``; returns (silver, audit)."""
    silver = news.clean_articles(bronze)
    path = f"{out_dir}/silver"
    write_silver(silver, path)
    written = read_silver(spark, path)
    audit = silver_audit(bronze, written)
    audit.write.mode("overwrite").json(f"{out_dir}/silver_manifest")
    return written, audit


def news_silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    a = _articles(spark, data_dir)
    written, _ = build_silver(spark, a, new_output_dir(spark, "news_silver_build"))
    return written.select(*news.SILVER_COLUMNS)


# ---------------------------------------------------------------- gold

def gold_audit(gold: DataFrame) -> DataFrame:
    """Windows, articles, time range, mean and max per window of a gold build."""
    return gold.agg(
        F.count(F.lit(1)).alias("windows"),
        F.sum("article_count").alias("gold_articles"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max("article_count").alias("max_per_window"),
    ).withColumn("mean_per_window", F.col("gold_articles") / F.col("windows"))


def build_gold(spark: SparkSession, silver: DataFrame, out_dir: str, minutes: int = 15,
               order: list[str] | None = None) -> DataFrame:
    """Gold features from ``silver``, fully replacing Parquet and CSV outputs."""
    gold = news.gold_features(silver, minutes, order)
    pq = f"{out_dir}/gold"
    write_parquet(gold.coalesce(1), pq, mode="overwrite")
    written = spark.read.schema(GOLD_SCHEMA).parquet(pq)
    write_csv(written.coalesce(1), f"{out_dir}/gold_csv")
    gold_audit(written).write.mode("overwrite").json(f"{out_dir}/gold_manifest")
    return written


def news_gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = silver_articles(spark, data_dir)
    return build_gold(spark, silver, new_output_dir(spark, "news_gold_build"))


def gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold features of the landed hits, computed without writing."""
    return news.gold_features(silver_articles(spark, data_dir))


def news_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.window_features(silver_articles(spark, data_dir))


def window_topic_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.window_topic_labels(silver_articles(spark, data_dir))


def window_top_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.window_top_sources(silver_articles(spark, data_dir))


def _bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    s = news.with_bucket(silver_articles(spark, data_dir))
    return s.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("article_count"), F.avg("tone").alias("avg_tone"),
    )


def news_shock(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.add_news_shock(_bucket_counts(spark, data_dir)).select("bucket", "article_count", "news_shock")


def volume_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    b = news.add_volume_momentum(_bucket_counts(spark, data_dir))
    cols = ["bucket", "article_count"]
    for lb in news.DEFAULT_LOOKBACKS:
        sfx = news.lookback_suffix(lb)
        cols += [f"article_count_ma_{sfx}", f"article_count_change_{sfx}"]
    return b.select(*cols)


def tone_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    b = news.add_tone_momentum(_bucket_counts(spark, data_dir))
    cols = ["bucket", "avg_tone"]
    for lb in news.DEFAULT_LOOKBACKS:
        sfx = news.lookback_suffix(lb)
        cols += [f"tone_ma_{sfx}", f"tone_change_{sfx}"]
    return b.select(*cols)


def features_in_range(gold: DataFrame, start=None, end=None) -> DataFrame:
    """Gold rows with ``start <= ts <= end``; each bound optional, naive = UTC.

    Bounds are also applied to ``dt`` so a partitioned gold scan is pruned.
    """
    cond = F.lit(True)
    if start is not None:
        s = F.to_timestamp(F.lit(str(start)))
        cond = cond & (F.col("ts") >= s)
        if "dt" in gold.columns:
            cond = cond & (F.col("dt") >= F.date_format(s, "yyyy-MM-dd"))
    if end is not None:
        e = F.to_timestamp(F.lit(str(end)))
        cond = cond & (F.col("ts") <= e)
        if "dt" in gold.columns:
            cond = cond & (F.col("dt") <= F.date_format(e, "yyyy-MM-dd"))
    return gold.where(cond)


def read_features(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Features in a range from gold stored under ``path`` by ``dt``; only the days of the range are read."""
    return features_in_range(spark.read.schema(GOLD_SCHEMA).parquet(path), start, end)


def features_time_range(spark: SparkSession, data_dir: str, start: str | None = "2024-09-17 00:00:00",
                        end: str | None = "2024-09-19 23:45:00") -> DataFrame:
    """Gold features between two bounds, read from gold that is stored by day."""
    path = new_output_dir(spark, "gold_by_day")
    write_parquet(spread_by_partition(gold_rows(spark, data_dir), ["dt"]), path, ["dt"])
    return read_features(spark, path, start, end).select("ts", "article_count", "avg_tone", "news_shock")


# ---------------------------------------------------------------- flagship

def run_news_ingest(spark: SparkSession, pulls: DataFrame, out_dir: str, minutes: int = 15,
                    compute_gold: bool = True) -> tuple[DataFrame | None, DataFrame]:
    """Landed responses to bronze, silver and gold; returns (gold, manifest).

    Bronze is written per run and topic, in a file for each request, and read back,
    which cuts the lineage before the shuffles of cleaning. Responses that earlier calls wrote
    stay, also those of the same run, and so does the status of each. New article ids are appended to
    silver by day and hour (ids already there are left alone), and gold is
    rebuilt from all of silver. When no article is found the run stops
    after bronze and writes no silver or gold.
    """
    configure(spark)
    runs = pulls.select("run_id").distinct()
    parsed = stored(parse_pulls(pulls), "parsed_pulls")  # read once, for statuses and articles
    bronze = flatten_articles(article_rows(parsed))
    # One file for each response: a run that lands in several calls keeps all of them.
    write_small_parquet(bronze, f"{out_dir}/bronze", ["run_id", "query_label"], "request_no")
    statuses = parsed.select("run_id", "request_no", "http_status", "status")
    responses = f"{out_dir}/responses"
    if exists(spark, responses):
        known = spark.read.schema(statuses.schema).parquet(responses).select("run_id", "request_no")
        write_parquet(statuses.join(known, ["run_id", "request_no"], "left_anti"), responses, mode="append")
    else:
        write_parquet(statuses, responses)
    statuses = spark.read.schema(statuses.schema).parquet(responses).join(runs, "run_id", "left_semi")
    counts = {f"responses_{r['status']}": r["count"] for r in statuses.groupBy("status").count().collect()}
    bronze = spark.read.schema(bronze.schema).parquet(f"{out_dir}/bronze").join(runs, "run_id", "left_semi")
    stages = {"bronze": "success"}
    counts["rows_bronze"] = bronze.count()
    gold = None
    if not counts["rows_bronze"]:
        stages.update(bronze="empty", silver="skipped", gold="skipped")
    else:
        silver_path = f"{out_dir}/silver"
        fresh = news.clean_articles(bronze, PAYLOAD_ORDER)
        if exists(spark, silver_path):
            known = read_silver(spark, silver_path).select("article_id")
            fresh = fresh.join(known, "article_id", "left_anti")
        fresh = fresh.withColumn("ingest_seq", F.lit(None).cast("long"))
        write_silver(fresh.select(*news.SILVER_COLUMNS, *PAYLOAD_ORDER), silver_path, replace_touched=False)
        stages["silver"] = "success"
        counts["rows_silver"] = read_silver(spark, silver_path).count()
        if compute_gold:
            silver = spark.read.schema(PAYLOAD_SILVER_SCHEMA).parquet(silver_path)
            gold = build_gold(spark, silver, out_dir, minutes, PAYLOAD_ORDER)
            stages["gold"] = "success"
            counts["rows_gold"] = gold.count()
    manifest = spark.createDataFrame(
        [(k, v) for k, v in stages.items()] + [(k, str(v)) for k, v in sorted(counts.items())],
        "item string, value string",
    )
    manifest.coalesce(1).write.mode("overwrite").json(f"{out_dir}/manifest")
    return gold, manifest


def news_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    pulls = read_table(spark, data_dir, "news_pulls")
    gold, _ = run_news_ingest(spark, pulls, new_output_dir(spark, "news_ingest_job"))
    cols = [c for c in news.GOLD_COLUMNS if c not in ("ts_utc", "dt", "hour")]
    if gold is None:
        return spark.createDataFrame([], GOLD_SCHEMA).select(*cols)
    return gold.select(*cols)


SILVER_SCHEMA = schemas._struct(*[
    (c, {"tone": schemas.D, "ts_utc": schemas.TS, "ingest_seq": schemas.L}.get(c, schemas.S))
    for c in news.SILVER_COLUMNS
])

GOLD_SCHEMA = schemas._struct(
    ("ts", schemas.TS), ("ts_utc", schemas.TS), ("article_count", schemas.L), ("unique_domains", schemas.L),
    ("unique_countries", schemas.L), ("english_count", schemas.L), ("english_ratio", schemas.D),
    ("avg_tone", schemas.D), ("tone_std", schemas.D), ("tone_min", schemas.D), ("tone_max", schemas.D),
    ("top_domains", schemas.S), ("top_countries", schemas.S), ("query_labels", schemas.S),
    ("news_shock", schemas.D), ("dt", schemas.S), ("hour", schemas.S),
)

PAYLOAD_SILVER_SCHEMA = schemas.T.StructType(
    SILVER_SCHEMA.fields + schemas._struct(("run_id", schemas.S), ("request_no", schemas.L), ("pos", schemas.L)).fields
)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the bucket-series queries return, written over
# the gold build's own reference query (views named after the tables).

def _over_gold(body: str) -> str:
    from tidemark.plans import reference_sql
    return f"WITH gold AS (\n{reference_sql('news_gold_build')}\n)\n{body}"


# The rolling shock of each non-empty bucket, as gold holds it.
NEWS_SHOCK_SQL = _over_gold("SELECT ts AS bucket, article_count, news_shock FROM gold")

_LOOKBACKS_SQL = [(1, "15min"), (4, "1h"), (12, "3h"), (24, "6h")]

# Moving averages of bucket counts over 1, 4, 12 and 24 rows and the change from each.
VOLUME_MOMENTUM_SQL = _over_gold(
    "SELECT ts AS bucket, article_count"
    + "".join(
        f",\n  avg(article_count) OVER (ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
        f" AS article_count_ma_{sfx},\n  article_count - avg(article_count) OVER"
        f" (ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS article_count_change_{sfx}"
        for n, sfx in _LOOKBACKS_SQL)
    + "\nFROM gold")

# Moving averages of bucket mean tone (NULLs skipped) and the change from each.
TONE_MOMENTUM_SQL = _over_gold(
    "SELECT ts AS bucket, avg_tone"
    + "".join(
        f",\n  avg(avg_tone) OVER (ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW) AS tone_ma_{sfx},"
        f"\n  avg_tone - avg(avg_tone) OVER (ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
        f" AS tone_change_{sfx}"
        for n, sfx in _LOOKBACKS_SQL)
    + "\nFROM gold")

# Gold rows of the default range, both ends inclusive.
FEATURES_TIME_RANGE_SQL = _over_gold(
    "SELECT ts, article_count, avg_tone, news_shock FROM gold\n"
    "WHERE ts BETWEEN TIMESTAMP '2024-09-17 00:00:00' AND TIMESTAMP '2024-09-19 23:45:00'")

# Per-bucket volume, distinct sources, English share and tone statistics.
WINDOW_FEATURES_SQL = _over_gold(
    "SELECT ts AS bucket, article_count, unique_domains, unique_countries, english_count, english_ratio,"
    " avg_tone, tone_std, tone_min, tone_max FROM gold")

# Per-bucket topic labels in first-seen order.
WINDOW_TOPIC_LABELS_SQL = _over_gold("SELECT ts AS bucket, query_labels FROM gold")

# Per-bucket five most frequent domains and countries.
WINDOW_TOP_SOURCES_SQL = _over_gold("SELECT ts AS bucket, top_domains, top_countries FROM gold")
