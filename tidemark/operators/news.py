"""News operators: cleaning, 15-minute window features and rolling shocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import bucket_floor, compact_utc_time, finite_number, strip_ws, two_digit_hour, ymd
from tidemark.operators.dedup import first_per_key

# Text columns of a silver article; NULL becomes "".
SILVER_TEXT = [
    "query_label", "url", "url_mobile", "title", "seendate", "socialimage",
    "themes", "locations", "persons", "organizations",
]

SILVER_COLUMNS = [
    "article_id", "query_label", "url", "url_mobile", "title", "seendate", "domain", "language",
    "sourcecountry", "socialimage", "tone", "themes", "locations", "persons", "organizations",
    "ts_utc", "dt", "hour", "ingest_seq",
]

GOLD_COLUMNS = [
    "ts", "ts_utc", "article_count", "unique_domains", "unique_countries", "english_count",
    "english_ratio", "avg_tone", "tone_std", "tone_min", "tone_max", "top_domains",
    "top_countries", "query_labels", "news_shock", "dt", "hour",
]

DEFAULT_LOOKBACKS = (1, 4, 12, 24)


def dedup_first(df: DataFrame, order: list | None = None) -> DataFrame:
    """First landed row per ``article_id`` (lowest ``ingest_seq`` by default)."""
    return first_per_key(df, ["article_id"], order or ["ingest_seq"])


def _tone(col: str, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.NumericType):
        c = F.col(col).cast("double")
        return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)
    return finite_number(F.col(col))


def clean_articles(bronze: DataFrame, order: list | None = None, repeated: bool = True) -> DataFrame:
    """Bronze hits to silver articles, one row per ``article_id``.

    Keeps the first row per id by ``order`` (``ingest_seq`` by default) and
    only then drops it when its time does not parse, so a bad first copy
    removes the id. Text NULLs become ``""``; domain and language are
    stripped and lower-cased, country stripped and upper-cased; tone is read
    as a finite number. Cleaning clean output again changes nothing.
    Rows that ``dedup_first`` has left are not ``repeated`` and need no second shuffle.
    """
    order = order or ["ingest_seq"]
    kept = dedup_first(bronze, order) if repeated else bronze
    fields = {f.name: f.dataType for f in kept.schema.fields}
    if "seendate_parsed" in fields:
        ts = F.col("seendate_parsed")
    elif "ts_utc" in fields:
        ts = F.col("ts_utc")
    else:
        ts = compact_utc_time(F.col("seendate"))
    out = kept.withColumns(
        {c: F.coalesce(F.col(c), F.lit("")) for c in SILVER_TEXT if c in fields}
    ).withColumns({
        "domain": F.lower(strip_ws(F.coalesce(F.col("domain"), F.lit("")))),
        "language": F.lower(strip_ws(F.coalesce(F.col("language"), F.lit("")))),
        "sourcecountry": F.upper(strip_ws(F.coalesce(F.col("sourcecountry"), F.lit("")))),
        "tone": _tone("tone", fields["tone"]),
        "ts_utc": ts,
    }).where(F.col("ts_utc").isNotNull())
    out = out.withColumns({"dt": ymd("ts_utc"), "hour": two_digit_hour("ts_utc")})
    keep = [c for c in SILVER_COLUMNS if c in out.columns]
    extra = [c for c in order if isinstance(c, str) and c not in keep]
    return out.select(*keep, *extra)


def with_bucket(silver: DataFrame, minutes: int = 15, ts_col: str = "ts_utc") -> DataFrame:
    return silver.withColumn("bucket", bucket_floor(F.col(ts_col), minutes))


def bucket_facts(silver: DataFrame, minutes: int = 15, order: list[str] | None = None) -> DataFrame:
    """Partial aggregates per (bucket, kind, value) from one pass over silver.

    Every article contributes four facts: its tone and language to the
    bucket totals (kind ``all``), its domain, its country and its topic
    label. One aggregation over the exploded facts, combined map-side,
    yields the bucket statistics, the per-value counts behind distinct
    counts and top lists, and each label's first position; silver is read
    and deduplicated only once however many features are derived.
    """
    order = order or ["ingest_seq"]
    b = with_bucket(silver, minutes)
    key = F.struct((-F.unix_micros("ts_utc")).alias("t"), *[F.col(c).alias(f"o{i}") for i, c in enumerate(order)])
    null_key = F.lit(None).cast(b.select(key.alias("k")).schema["k"].dataType)
    null_d, null_b = F.lit(None).cast("double"), F.lit(None).cast("boolean")

    def fact(kind: str, value, tone, english, first):
        return F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("value"), tone.alias("tone"),
                        english.alias("english"), first.alias("first"))

    facts = b.select("bucket", F.explode(F.array(
        fact("all", F.lit(None), F.col("tone"), F.col("language") == "english", null_key),
        fact("domain", F.col("domain"), null_d, null_b, null_key),
        fact("country", F.col("sourcecountry"), null_d, null_b, null_key),
        fact("label", F.col("query_label"), null_d, null_b, key),
    )).alias("f")).select("bucket", "f.*")
    return facts.groupBy("bucket", "kind", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("english")).alias("english_count"),
        F.avg("tone").alias("avg_tone"),
        F.stddev_samp("tone").alias("tone_std"),
        F.min("tone").alias("tone_min"),
        F.max("tone").alias("tone_max"),
        F.min("first").alias("first"),
    )


def _ranked_list(kind: str, top_k: int) -> F.Column:
    picked = F.collect_list(F.when((F.col("kind") == kind) & (F.col("_rk") <= top_k), F.struct("_rk", "value")))
    return F.array_join(F.transform(F.array_sort(picked), lambda x: x["value"]), ",")


def bucket_summary(silver: DataFrame, minutes: int = 15, order: list[str] | None = None,
                   top_k: int = 5) -> DataFrame:
    """One row per non-empty bucket with every gold feature but the shock."""
    facts = bucket_facts(silver, minutes, order)
    w = Window.partitionBy("bucket", "kind").orderBy(F.desc("n"), F.asc("value"))
    ranked = facts.withColumn("_rk", F.when(F.col("kind").isin("domain", "country"), F.row_number().over(w)))
    is_all = F.col("kind") == "all"
    labels = F.collect_list(F.when(F.col("kind") == "label", F.struct(F.col("first"), F.col("value"))))
    out = ranked.groupBy("bucket").agg(
        F.max(F.when(is_all, F.col("n"))).alias("article_count"),
        F.count_if(F.col("kind") == "domain").alias("unique_domains"),
        F.count_if(F.col("kind") == "country").alias("unique_countries"),
        F.max(F.when(is_all, F.col("english_count"))).alias("english_count"),
        F.max(F.when(is_all, F.col("avg_tone"))).alias("avg_tone"),
        F.max(F.when(is_all, F.col("tone_std"))).alias("tone_std"),
        F.max(F.when(is_all, F.col("tone_min"))).alias("tone_min"),
        F.max(F.when(is_all, F.col("tone_max"))).alias("tone_max"),
        _ranked_list("domain", top_k).alias("top_domains"),
        _ranked_list("country", top_k).alias("top_countries"),
        F.array_join(F.transform(F.array_sort(labels), lambda x: x["value"]), ",").alias("query_labels"),
    )
    return out.withColumn("english_ratio", F.col("english_count") / F.col("article_count"))


FEATURE_COLUMNS = [
    "bucket", "article_count", "unique_domains", "unique_countries", "english_count", "english_ratio",
    "avg_tone", "tone_std", "tone_min", "tone_max",
]


def window_features(silver: DataFrame, minutes: int = 15) -> DataFrame:
    """Per non-empty bucket: volume, distinct sources, English share, tone stats."""
    return bucket_summary(silver, minutes).select(*FEATURE_COLUMNS)


def window_top_sources(silver: DataFrame, minutes: int = 15, top_k: int = 5) -> DataFrame:
    """Up to ``top_k`` most frequent domains and countries per bucket."""
    return bucket_summary(silver, minutes, top_k=top_k).select("bucket", "top_domains", "top_countries")


def window_topic_labels(silver: DataFrame, minutes: int = 15, order: list[str] | None = None) -> DataFrame:
    """Distinct labels per bucket in first-seen order, comma-joined.

    Rows are taken newest first, then by landing order. Each label's first
    position is a partial aggregate per (bucket, label), so no bucket's rows
    are ever gathered in one place; a bucket holds at most one entry per topic.
    """
    return bucket_summary(silver, minutes, order).select("bucket", "query_labels")


def add_news_shock(buckets: DataFrame, ts_col: str = "bucket", count_col: str = "article_count") -> DataFrame:
    """Rolling z-score over this and the three previous non-empty buckets.

    A NULL or zero standard deviation counts as 1, so the first row is 0 and
    the value can never exceed 1.5. The window has no partition key: it runs
    after aggregation, over one row per bucket.
    """
    w = Window.orderBy(ts_col).rowsBetween(-3, 0)
    m = F.avg(count_col).over(w)
    s = F.stddev_samp(count_col).over(w)
    sd = F.coalesce(F.when(s != 0, s), F.lit(1.0))
    return buckets.withColumn("news_shock", (F.col(count_col) - m) / sd)


def lookback_suffix(rows: int, minutes: int = 15) -> str:
    """Name of a row lookback: ``15*L`` minutes below 4 rows, else ``L//4`` hours."""
    return f"{minutes * rows}min" if rows < 4 else f"{rows // 4}h"


def _suffixes(lookbacks) -> list[tuple[int, str]]:
    named = [(lb, lookback_suffix(lb)) for lb in lookbacks]
    names = [n for _, n in named]
    if len(set(names)) != len(names):
        raise ValueError(f"lookbacks {list(lookbacks)} give colliding column names {names}")
    return named


def add_volume_momentum(buckets: DataFrame, lookbacks=DEFAULT_LOOKBACKS, ts_col: str = "bucket") -> DataFrame:
    """``article_count_ma_X`` over the last L rows and the change from it."""
    cols = {}
    for lb, sfx in _suffixes(lookbacks):
        ma = F.avg("article_count").over(Window.orderBy(ts_col).rowsBetween(1 - lb, 0))
        cols[f"article_count_ma_{sfx}"] = ma
    out = buckets.withColumns(cols)
    return out.withColumns({
        f"article_count_change_{sfx}": F.col("article_count") - F.col(f"article_count_ma_{sfx}")
        for _, sfx in _suffixes(lookbacks)
    })


def add_tone_momentum(buckets: DataFrame, lookbacks=DEFAULT_LOOKBACKS, ts_col: str = "bucket") -> DataFrame:
    """``tone_ma_X``: unweighted mean of non-NULL bucket tones over L rows."""
    cols = {}
    for lb, sfx in _suffixes(lookbacks):
        cols[f"tone_ma_{sfx}"] = F.avg("avg_tone").over(Window.orderBy(ts_col).rowsBetween(1 - lb, 0))
    out = buckets.withColumns(cols)
    return out.withColumns({
        f"tone_change_{sfx}": F.col("avg_tone") - F.col(f"tone_ma_{sfx}") for _, sfx in _suffixes(lookbacks)
    })


def gold_features(silver: DataFrame, minutes: int = 15, order: list[str] | None = None) -> DataFrame:
    """The gold feature series: one row per non-empty bucket, 17 columns."""
    g = add_news_shock(bucket_summary(silver, minutes, order))
    g = g.withColumnRenamed("bucket", "ts").withColumns({
        "ts_utc": F.col("ts"), "dt": ymd("ts"), "hour": two_digit_hour("ts"),
    })
    return g.select(*GOLD_COLUMNS)
