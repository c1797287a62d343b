"""News streams: incremental silver, event-time windows and gold refresh.

Each stream reads landed files with an explicit schema and keeps its
progress in a checkpoint folder, so a stopped query resumes where it left
off. Inside ``foreachBatch`` every write replaces whole partitions that the
batch determines: its own hits, and the days on which copies of its articles were
seen. The first copy of an article is chosen among all hits, in whatever order
they land, and a replayed batch gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.functions import compact_utc_time, finite_number, md5_id, strip_ws, two_digit_hour, ymd
from tidemark.operators import news
from tidemark.session import configure, exists, shared_dir
from tidemark.sinks.files import spread_by_partition, stored, write_parquet
from tidemark.sources.news import PAYLOAD_ORDER, article_rows, bronze_from_pulls, flatten_articles, parse_pulls

NO_DAY = "none"  # where hits without a time are kept

STREAM_SILVER = ["article_id", "query_label", "url", "title", "domain", "language", "sourcecountry", "tone",
                 "ts_utc", "dt", "hour"]


def _silver_schema(extra: list[tuple[str, object]]):
    from tidemark.plans.news import SILVER_SCHEMA
    return schemas.T.StructType(SILVER_SCHEMA.fields + [schemas.T.StructField(n, t) for n, t in extra])


PULL_SILVER_SCHEMA = _silver_schema([("run_id", schemas.S), ("request_no", schemas.L), ("pos", schemas.L)])


def _source(spark: SparkSession, schema, landing: str, files_per_batch: int | None, pattern: str | None) -> DataFrame:
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        r = r.option("pathGlobFilter", pattern)
    return r.parquet(landing)


def merge_articles(spark: SparkSession, bronze: DataFrame, epoch: int, out_dir: str, order: list[str],
                   silver_schema, partition_by: tuple[str, ...] = ("dt", "hour")) -> list[str]:
    """Merge one batch of bronze rows into silver under ``out_dir``; returns the days (``dt``) it touched.

    The batch's first copy of each article is kept among the hits, also one without a
    time. The first copy of these articles is then chosen again from all hits, by
    ``order``, and takes the place of what silver had of them. If that copy has no
    time, the article leaves silver, wherever its other copies lie. A first load has no
    earlier hits to compare with, so its own first copies are taken as they are.
    """
    shared_dir(spark)
    hits_path, silver_path = f"{out_dir}/hits", f"{out_dir}/silver"
    firsts = news.dedup_first(bronze.drop("dt", "hour", "seendate_parsed"), order)
    day = F.coalesce(ymd(compact_utc_time(F.col("seendate"))), F.lit(NO_DAY))
    firsts = firsts.withColumns({"seen_day": day, "epoch": F.lit(epoch).cast("long")})
    cols = ["seen_day", "epoch"]
    schema = firsts.schema
    # One folder for each day and batch: a replay writes the same ones again.
    write_parquet(spread_by_partition(firsts, cols), hits_path, cols, mode="overwrite", dynamic=True)
    hits = spark.read.schema(schema).parquet(hits_path)
    ids = hits.where(F.col("epoch") == epoch).select("article_id").distinct()
    first_load = hits.where(F.col("epoch") != epoch).isEmpty()
    copies = hits.where(F.col("article_id").isNotNull()) if first_load else hits.join(ids, "article_id", "left_semi")
    days = sorted(r["seen_day"] for r in copies.select("seen_day").distinct().collect() if r["seen_day"] != NO_DAY)
    if not days:
        return []
    seq = F.col("ingest_seq") if "ingest_seq" in hits.columns else F.lit(None).cast("long")
    names = [f.name for f in silver_schema.fields]
    touched = news.clean_articles(copies, order, repeated=not first_load).withColumn("ingest_seq", seq).select(*names)
    cols = list(partition_by)
    replaces = exists(spark, silver_path)
    if replaces:
        before = spark.read.schema(silver_schema).parquet(silver_path).where(F.col("dt").isin(days))
        after = before.where(F.col("article_id").isNotNull()).join(ids, "article_id", "left_anti").select(*names).unionByName(touched)
        # A folder that loses its last article gets a row without an id, since only folders with rows are replaced.
        emptied = before.select(*cols).distinct().join(after.select(*cols).distinct(), cols, "left_anti")
        touched = after.unionByName(emptied, allowMissingColumns=True).checkpoint()
    # Each file of hits holds one day, so a first load that is kept by day is laid out already.
    if replaces or not first_load or cols != ["dt"]:
        touched = spread_by_partition(touched, cols)
    write_parquet(touched, silver_path, cols, mode="overwrite", dynamic=True)
    return days


def read_merged(spark: SparkSession, out_dir: str, silver_schema) -> DataFrame:
    """Silver as ``merge_articles`` keeps it."""
    return spark.read.schema(silver_schema).parquet(f"{out_dir}/silver").where(F.col("article_id").isNotNull())


def run_stream_ingest(spark: SparkSession, landing: str, out_dir: str, files_per_batch: int | None = 1,
                      pattern: str | None = None) -> None:
    """Landed pull responses to silver, ``files_per_batch`` landed files at a time (None: all that are there).

    Responses are flattened and cleaned as in the batch ingest; the first copy
    of an article is taken in (run, request, position) order over all batches.
    The status of each response is kept in ``responses``. Runs until the landed
    input is consumed (``availableNow``).
    """
    configure(spark)
    stream = _source(spark, schemas.NEWS_PULLS, landing, files_per_batch, pattern)

    def batch(df: DataFrame, epoch: int) -> None:
        parsed = stored(parse_pulls(df), "parsed_pulls")  # read once, for statuses and articles
        merge_articles(df.sparkSession, flatten_articles(article_rows(parsed)), epoch, out_dir, PAYLOAD_ORDER, PULL_SILVER_SCHEMA)
        statuses = parsed.select("run_id", "request_no", "http_status", "status").withColumn("epoch", F.lit(epoch))
        write_parquet(statuses, f"{out_dir}/responses", ["epoch"], mode="overwrite", dynamic=True)

    q = (stream.writeStream.foreachBatch(batch).option("checkpointLocation", f"{out_dir}/_checkpoint/ingest")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def stream_silver(spark: SparkSession, out_dir: str) -> DataFrame:
    """Silver as the ingest stream keeps it; no rows if no response held an article with a time."""
    there = exists(spark, f"{out_dir}/silver")
    silver = read_merged(spark, out_dir, PULL_SILVER_SCHEMA) if there else spark.createDataFrame([], PULL_SILVER_SCHEMA)
    return silver.select(*STREAM_SILVER)


# ---------------------------------------------------------------- windows

WINDOW_COLUMNS = ["window_start", "article_count", "unique_domains", "unique_countries", "english_count",
                  "avg_tone", "tone_min", "tone_max"]


def stream_articles(pulls: DataFrame) -> DataFrame:
    """Clean article rows of a pull stream (row-wise steps only)."""
    b = bronze_from_pulls(pulls, repeated=True)  # the articles are deduplicated within the watermark instead
    return b.select(
        md5_id(F.col("url"), F.col("seendate")).alias("article_id"),
        F.lower(strip_ws(F.col("domain"))).alias("domain"),
        F.lower(strip_ws(F.col("language"))).alias("language"),
        F.upper(strip_ws(F.col("sourcecountry"))).alias("sourcecountry"),
        finite_number(F.col("tone")).alias("tone"),
        compact_utc_time(F.col("seendate")).alias("ts_utc"),
    ).where(F.col("ts_utc").isNotNull())


def window_stream(articles: DataFrame, minutes: int = 15, watermark: str = "1 hour") -> DataFrame:
    """Event-time windows emitted once the watermark passes them.

    Duplicates of an article within the watermark are dropped first.
    Distinct counts use ``size(collect_set)``, since streams reject exact
    ``countDistinct``; the sets hold one entry per distinct source.
    """
    a = articles.withWatermark("ts_utc", watermark).dropDuplicatesWithinWatermark(["article_id"])
    w = a.groupBy(F.window("ts_utc", f"{minutes} minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("article_count"),
        F.size(F.collect_set("domain")).cast("long").alias("unique_domains"),
        F.size(F.collect_set("sourcecountry")).cast("long").alias("unique_countries"),
        F.count_if(F.col("language") == "english").alias("english_count"),
        F.avg("tone").alias("avg_tone"), F.min("tone").alias("tone_min"), F.max("tone").alias("tone_max"),
    )
    return w.select(F.col("w.start").alias("window_start"), *WINDOW_COLUMNS[1:])


def run_window_stream(spark: SparkSession, landing: str, out_dir: str, minutes: int = 15,
                      watermark: str = "1 hour", files_per_batch: int | None = 1, pattern: str | None = None) -> None:
    """Append closed windows to a Parquet table, resuming from the checkpoint.

    Files are taken as they land, ``files_per_batch`` at a time. A stored table has
    lost that order: with None, all that is there is one batch, in which no article is late.
    """
    configure(spark)
    pulls = _source(spark, schemas.NEWS_PULLS, landing, files_per_batch, pattern)
    out = window_stream(stream_articles(pulls), minutes, watermark)
    q = (out.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir}/windows")
         .option("checkpointLocation", f"{out_dir}/_checkpoint/windows").trigger(availableNow=True).start())
    q.awaitTermination()


WINDOW_SCHEMA = schemas._struct(
    ("window_start", schemas.TS), ("article_count", schemas.L), ("unique_domains", schemas.L),
    ("unique_countries", schemas.L), ("english_count", schemas.L), ("avg_tone", schemas.D),
    ("tone_min", schemas.D), ("tone_max", schemas.D))


# ---------------------------------------------------------------- gold refresh

def refresh_buckets(spark: SparkSession, out_dir: str, days: list[str], minutes: int = 15) -> None:
    """Recompute the bucket rows of ``days`` from silver (partition-pruned)."""
    from tidemark.plans.news import SILVER_SCHEMA

    silver = read_merged(spark, out_dir, SILVER_SCHEMA).where(F.col("dt").isin(days))
    feats = news.bucket_summary(silver, minutes).withColumn("dt", ymd("bucket"))
    # A day without articles left gets a row without a bucket, so that its old buckets are replaced.
    every = spark.createDataFrame([(day,) for day in days], "dt string")
    feats = every.join(feats, "dt", "left").select(*feats.columns)
    write_parquet(spread_by_partition(feats, ["dt"]), f"{out_dir}/buckets", ["dt"], mode="overwrite", dynamic=True)


def rebuild_gold(spark: SparkSession, out_dir: str) -> None:
    """Rerun the rolling columns over the bucket table and replace gold.

    The bucket table has one row per non-empty bucket, so the keyless
    rolling window runs over a table bound by the time span.
    """
    buckets = spark.read.parquet(f"{out_dir}/buckets").where(F.col("bucket").isNotNull()).withColumn("dt", F.col("dt").cast("string"))
    g = news.add_news_shock(buckets).withColumnRenamed("bucket", "ts").withColumns({
        "ts_utc": F.col("ts"), "hour": two_digit_hour("ts")})
    write_parquet(g.select(*news.GOLD_COLUMNS).coalesce(1), f"{out_dir}/gold_next", mode="overwrite")
    fresh = spark.read.parquet(f"{out_dir}/gold_next")
    write_parquet(fresh.coalesce(1), f"{out_dir}/gold", mode="overwrite")


def run_gold_refresh(spark: SparkSession, landing: str, out_dir: str, files_per_batch: int | None = 1,
                     pattern: str | None = None) -> None:
    """Bronze hits as a stream: silver merge, touched days re-aggregated, gold rerun.

    Each batch rewrites the days it touches. Files that all hold every day are
    cheapest in one batch (``files_per_batch`` None).
    """
    configure(spark)
    from tidemark.plans.news import SILVER_SCHEMA

    stream = _source(spark, schemas.NEWS_ARTICLES, landing, files_per_batch, pattern)

    def batch(df: DataFrame, epoch: int) -> None:
        s = df.sparkSession
        # The refresh re-reads whole touched days, so its silver is kept by day.
        days = merge_articles(s, df, epoch, out_dir, ["ingest_seq"], SILVER_SCHEMA, partition_by=("dt",))
        if days:
            refresh_buckets(s, out_dir, days)
            rebuild_gold(s, out_dir)

    q = (stream.writeStream.foreachBatch(batch).option("checkpointLocation", f"{out_dir}/_checkpoint/gold")
         .trigger(availableNow=True).start())
    q.awaitTermination()
