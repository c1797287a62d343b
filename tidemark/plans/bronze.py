"""Bronze jobs: run snapshots, daily sets, compaction, backfill and upserts."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import compact_utc_time
from tidemark.operators import news
from tidemark.operators.dedup import first_per_key
from tidemark.plans.analysis import run_day
from tidemark.plans.news import _articles, read_silver, write_silver
from tidemark.session import exists, new_output_dir
from tidemark.sinks.files import read_csv, stored, write_csv, write_small_csv

SNAPSHOT_COLUMNS = ["article_id", "query_label", "url", "title", "seendate", "domain", "tone", "run_id", "ingest_seq"]
BRONZE_COLUMNS = [f.name for f in schemas.NEWS_ARTICLES.fields]


def _newest_run(bronze: DataFrame) -> str | None:
    # A single scalar: the newest run stamp, used as a partition filter.
    row = bronze.agg(F.max("run_id").alias("m")).first()
    return row["m"] if row else None


def write_snapshots(bronze: DataFrame, out_dir: str) -> None:
    """Per-(run, topic) CSVs, one combined CSV per run, and a 'latest' copy.

    The combined set of a run holds its first row per article id, written
    newest seendate first; 'latest' is the combined set of the newest run.
    """
    write_small_csv(bronze, f"{out_dir}/by_topic", ["run_id", "query_label"])
    first = ["run_id", "article_id"], ["ingest_seq"]
    write_small_csv(first_per_key(bronze, *first), f"{out_dir}/combined", ["run_id"], [F.desc("seendate")])
    newest = _newest_run(bronze)
    if newest is not None:
        latest = first_per_key(bronze.where(F.col("run_id") == newest), *first).select(*BRONZE_COLUMNS)
        write_csv(latest.coalesce(1).sortWithinPartitions(F.desc("seendate")), f"{out_dir}/latest")


def bronze_snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = _articles(spark, data_dir)
    out = new_output_dir(spark, "bronze_snapshot_sink")
    write_snapshots(bronze, out)
    latest = read_csv(spark, f"{out}/latest", schemas.NEWS_ARTICLES)
    return first_per_key(latest, ["article_id"], ["ingest_seq"]).select(*SNAPSHOT_COLUMNS)


DAILY_COLUMNS = ["day", "article_id", "query_label", "seendate", "domain", "tone", "ingest_seq"]


def daily_sets(bronze: DataFrame, rows_per_slice: int = 5_000_000) -> DataFrame:
    """First row per article id within each pull day; raw values unchanged.

    The rows of a day lie together, ready to be written by day. Each day is cut by article
    into one more slice for every ``rows_per_slice`` rows of ``bronze``, so that a busy day is shared among tasks.
    """
    cut = F.pmod(F.xxhash64("article_id"), F.lit(1 + bronze.count() // rows_per_slice))
    b = bronze.withColumns({"day": run_day(), "_slice": cut}).repartition("day", "_slice")
    return first_per_key(b, ["day", "_slice", "article_id"], ["ingest_seq"]).drop("_slice")


def combined_set(bronze: DataFrame) -> DataFrame:
    """First landed row per article id, laid out and sorted newest seendate first.

    Copies of an article nearly always share their seendate, so the shuffle that sorts
    the rows also brings copies together. For articles seen at several times, the time
    of the first copy is looked up, and rows with another one are dropped before.
    """
    seen = F.struct(F.col("seendate").alias("seendate"))
    several = bronze.groupBy("article_id").agg(
        F.min(F.struct("ingest_seq", "seendate")).alias("first"), F.min(seen).alias("low"), F.max(seen).alias("high"),
    ).where(F.col("low") != F.col("high")).select(F.col("article_id").alias("_id"), F.col("first.seendate").alias("_seen"))
    b = bronze.join(stored(several, "several_times"), F.col("article_id").eqNullSafe(F.col("_id")), "left")
    b = b.where(F.col("_id").isNull() | F.col("seendate").eqNullSafe(F.col("_seen"))).drop("_id", "_seen")
    firsts = first_per_key(b.repartitionByRange(F.desc("seendate")), ["seendate", "article_id"], ["ingest_seq"])
    return firsts.sortWithinPartitions(F.desc("seendate"), F.asc("ingest_seq"))


def bronze_daily_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    daily = daily_sets(_articles(spark, data_dir))
    out = new_output_dir(spark, "bronze_daily_sink")
    write_csv(daily, out, ["day"])
    schema = schemas.T.StructType(schemas.NEWS_ARTICLES.fields + [schemas.T.StructField("day", schemas.S)])
    return read_csv(spark, out, schema).select(*DAILY_COLUMNS)


COMPACT_COLUMNS = ["article_id", "query_label", "url", "title", "seendate", "domain", "language", "sourcecountry",
                   "tone", "run_id", "ingest_seq"]


def write_bronze_sets(bronze: DataFrame, out_dir: str) -> None:
    """Daily sets under ``daily/day=*`` and one combined set under ``combined/``.

    The combined set holds the first landed row per article id across all
    days, written newest seendate first.
    """
    write_csv(daily_sets(bronze), f"{out_dir}/daily", ["day"])
    write_csv(combined_set(bronze), f"{out_dir}/combined")


def news_bronze_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sets, then one combined set deduplicated across days, newest first."""
    bronze = _articles(spark, data_dir)
    out = new_output_dir(spark, "news_bronze_compact")
    write_bronze_sets(bronze, out)
    return read_csv(spark, f"{out}/combined", schemas.NEWS_ARTICLES).select(*COMPACT_COLUMNS)


# ---------------------------------------------------------------- silver upsert

UPSERT_COLUMNS = ["article_id", "query_label", "domain", "tone", "ts_utc", "dt", "hour", "ingest_seq"]


def upsert_silver(spark: SparkSession, batch: DataFrame, silver_path: str) -> int:
    """Append the batch's new article ids to silver; returns rows appended.

    Ids already in silver keep their row (left-anti merge); new ids get the
    batch's first row by ingest_seq, dropped when its time is NULL. Rows are
    appended by day and hour, so earlier rows of the same hour survive, and
    applying the same batch again appends nothing.
    """
    fresh = news.clean_articles(batch)
    if exists(spark, silver_path):
        fresh = fresh.join(read_silver(spark, silver_path).select("article_id"), "article_id", "left_anti")
    fresh = fresh.select(*news.SILVER_COLUMNS).cache()
    n = fresh.count()
    if n:
        write_silver(fresh, silver_path, replace_touched=False)
    fresh.unpersist()
    return n


UPSERT_CUTOFF = "2024-10-01 00:00:00"


def news_silver_upsert(spark: SparkSession, data_dir: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    bronze = _articles(spark, data_dir)
    path = f"{new_output_dir(spark, 'news_silver_upsert')}/silver"
    before = F.col("fetched_at") < F.to_timestamp(F.lit(cutoff))
    write_silver(news.clean_articles(bronze.where(before)), path)
    upsert_silver(spark, bronze.where(~before), path)
    return read_silver(spark, path).select(*UPSERT_COLUMNS)


# ---------------------------------------------------------------- backfill

BACKFILL_COLUMNS = ["article_id", "query_label", "domain", "language", "sourcecountry", "tone", "ts_utc", "dt",
                    "hour", "slice_no", "ingest_seq"]


def _as_date(v) -> date:
    return v if isinstance(v, date) else datetime.strptime(str(v)[:10], "%Y-%m-%d").date()


def _utc(naive: datetime) -> F.Column:
    """A UTC time as a literal that no time zone setting shifts."""
    return F.timestamp_seconds(F.lit(int((naive - datetime(1970, 1, 1)).total_seconds())))


def backfill_range(bronze: DataFrame, start, end, batch_hours: int | None = None) -> DataFrame:
    """Silver rows of hits seen in a closed range, with their slice number.

    Day mode (no ``batch_hours``) covers whole days, ``end`` included; hour
    mode cuts ``[start, end)`` into slices of ``batch_hours``, the last one
    clipped. The scan is pruned with a text range on ``seendate`` (the
    compact stamp sorts as time) before the exact parse.
    """
    s = datetime.combine(_as_date(start), datetime.min.time())
    e = datetime.combine(_as_date(end), datetime.min.time())
    if batch_hours is None:
        e = e + timedelta(days=1)
        step = 24
    else:
        step = int(batch_hours)
    lo, hi = s.strftime("%Y%m%dT%H%M%SZ"), e.strftime("%Y%m%dT%H%M%SZ")
    ts = compact_utc_time(F.col("seendate"))
    rows = bronze.where((F.col("seendate") >= lo) & (F.col("seendate") < hi))
    rows = rows.where((ts >= _utc(s)) & (ts < _utc(e)))
    silver = news.clean_articles(rows)
    start_s = int((s - datetime(1970, 1, 1)).total_seconds())
    slice_no = F.floor((F.unix_seconds("ts_utc") - F.lit(start_s)) / F.lit(step * 3600)).cast("long")
    return silver.withColumn("slice_no", slice_no)


def backfill_audit(bronze_rows: DataFrame, start, end, batch_hours: int | None = None) -> DataFrame:
    """Fetched rows and distinct ids per slice and topic of a backfill."""
    s = datetime.combine(_as_date(start), datetime.min.time())
    step = 24 if batch_hours is None else int(batch_hours)
    start_s = int((s - datetime(1970, 1, 1)).total_seconds())
    ts = compact_utc_time(F.col("seendate"))
    b = bronze_rows.withColumn("slice_no", F.floor((F.unix_seconds(ts) - F.lit(start_s)) / F.lit(step * 3600)))
    return b.groupBy("slice_no", "query_label").agg(
        F.count(F.lit(1)).alias("fetched"), F.count_distinct("article_id").alias("unique_ids"))


def news_backfill_job(spark: SparkSession, data_dir: str, start: str = "2024-09-01", end: str = "2024-09-30",
                      batch_hours: int | None = None) -> DataFrame:
    bronze = _articles(spark, data_dir)
    out = new_output_dir(spark, "news_backfill_job")
    silver = backfill_range(bronze, start, end, batch_hours)
    write_silver(silver.select(*news.SILVER_COLUMNS, "slice_no"), f"{out}/silver")
    s = datetime.combine(_as_date(start), datetime.min.time())
    e = datetime.combine(_as_date(end), datetime.min.time()) + (timedelta(days=1) if batch_hours is None else timedelta())
    ts = compact_utc_time(F.col("seendate"))
    in_range = bronze.where((ts >= _utc(s)) & (ts < _utc(e)))
    backfill_audit(in_range, start, end, batch_hours).coalesce(1).write.mode("overwrite").json(f"{out}/audit")
    schema = schemas.T.StructType(SILVER_WITH_SLICE)
    return spark.read.schema(schema).parquet(f"{out}/silver").select(*BACKFILL_COLUMNS)


def _silver_fields():
    from tidemark.plans.news import SILVER_SCHEMA
    return SILVER_SCHEMA.fields + [schemas.T.StructField("slice_no", schemas.L)]


SILVER_WITH_SLICE = _silver_fields()


# ---------------------------------------------------------------- ordered export

def ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted exports: articles newest first, bars by (ticker, date), and
    observations by date. Returns the article export as written."""
    from tidemark.plans.macro import observations
    from tidemark.plans.prices import price_bars

    out = new_output_dir(spark, "ordered_export")
    arts = news.clean_articles(_articles(spark, data_dir)).select(
        "article_id", "ts_utc", "query_label", "title", "domain", "ingest_seq")
    newest_first = [F.desc("ts_utc"), F.asc("ingest_seq")]
    write_csv(arts.orderBy(*newest_first), f"{out}/articles")
    bars = price_bars(spark, data_dir)
    write_csv(bars.orderBy("ticker", "bar_time", "file_name", "line_no"), f"{out}/bars")
    obs = observations(spark, data_dir)
    write_csv(obs.orderBy("date", "series_id", "realtime_start"), f"{out}/observations")
    # Files are read back in no set order, so the rows are sorted again.
    return read_csv(spark, f"{out}/articles", arts.schema).orderBy(*newest_first)
