"""Corpus analyses over deduplicated raw articles.

The analyses read bronze values as landed: blank text is NULL and case is
untouched, so 'CNN.com' and 'cnn.com' are different sources here even
though silver lower-cases them. Each analysis is an aggregation that
returns a small DataFrame; windows without a partition key only ever run
over per-day or per-hour counts, whose size is bound by the time span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import blank_to_null, compact_utc_time, finite_number
from tidemark.operators.news import dedup_first

RAW_TEXT = ["query_label", "url", "title", "domain", "language", "sourcecountry"]


def analysis_articles(bronze: DataFrame) -> DataFrame:
    """First landed row per article id; blank text NULL; strict time; tone number."""
    a = dedup_first(bronze)
    return a.withColumns({c: blank_to_null(F.col(c)) for c in RAW_TEXT}).withColumns({
        "time": compact_utc_time(F.col("seendate")),
        "tone_value": finite_number(F.col("tone")),
    })


def corpus_summary(arts: DataFrame) -> DataFrame:
    """Rows, distinct ids and sources, first and last time, whole days covered."""
    s = arts.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("article_id").alias("unique_articles"),
        F.count_distinct("domain").alias("unique_domains"),
        F.count_distinct("sourcecountry").alias("unique_countries"),
        F.count_distinct("language").alias("unique_languages"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    secs = F.unix_seconds("last_time") - F.unix_seconds("first_time")
    return s.withColumn("days_covered", F.floor(secs / F.lit(86400)).cast("long"))


def category_distribution(arts: DataFrame) -> DataFrame:
    """Frequency of each non-NULL raw language and topic label."""
    long = arts.select(F.explode(F.array(
        F.struct(F.lit("language").alias("field"), F.col("language").alias("value")),
        F.struct(F.lit("query_label").alias("field"), F.col("query_label").alias("value")),
    )).alias("s")).select("s.*").where(F.col("value").isNotNull())
    return long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))


def daily_counts(arts: DataFrame) -> DataFrame:
    return (arts.where(F.col("time").isNotNull())
            .groupBy(F.to_date("time").alias("date")).agg(F.count(F.lit(1)).alias("n")))


def daily_volume_stats(arts: DataFrame) -> DataFrame:
    """Mean, sample std, min and max of per-date counts over dates with articles."""
    return daily_counts(arts).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("n").alias("mean_daily"),
        F.stddev_samp("n").alias("std_daily"),
        F.min("n").alias("min_daily"),
        F.max("n").alias("max_daily"),
    )


def calendar_distribution(arts: DataFrame) -> DataFrame:
    """Counts by UTC hour of day (0-23) and by English weekday name."""
    t = arts.where(F.col("time").isNotNull())
    by_hour = t.groupBy(F.hour("time").cast("string").alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    by_day = t.groupBy(F.date_format("time", "EEEE").alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    return by_hour.select(F.lit("hour").alias("kind"), "slot", "n").unionByName(
        by_day.select(F.lit("weekday").alias("kind"), "slot", "n"))


def _with_global_stats(counts: DataFrame, col: str = "n") -> DataFrame:
    # One row per date or hour: the window has no key but runs over counts only.
    w = Window.partitionBy()
    return counts.withColumns({
        "mean": F.avg(col).over(w),
        "std": F.stddev_samp(col).over(w),
        "_periods": F.count(F.lit(1)).over(w),
    })


def high_activity_days(arts: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """Dates whose count is strictly above mean + ``sigmas`` * sample std."""
    d = _with_global_stats(daily_counts(arts))
    return d.where(F.col("std").isNotNull() & (F.col("n") > F.col("mean") + sigmas * F.col("std"))).select("date", "n")


def exact_median(df: DataFrame, col: str) -> DataFrame:
    """One row with the exact ``median`` of the non-NULL numbers in ``col``; NULL if there are none.

    The rows are counted by value, and the counts added up by whole number. Only the
    values around the one or two in the middle are then put in order, so no task
    holds all values.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("n")).withColumn("whole", F.floor("v"))
    wholes = counts.groupBy("whole").agg(F.sum("n").alias("n"))
    before = F.sum("n").over(Window.orderBy("whole")) - F.col("n")
    wholes = wholes.select("whole", before.alias("before"), F.expr("(sum(n) over () + 1) div 2").alias("low"), F.expr("sum(n) over () div 2 + 1").alias("high"), "n")
    middle = wholes.where((F.col("before") < F.col("high")) & (F.col("before") + F.col("n") >= F.col("low"))).drop("n")
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("whole").orderBy("v"))
    near = counts.join(middle, "whole").withColumn("upto", upto)

    def at(place: str) -> F.Column:
        return F.min(F.when(F.col("upto") >= F.col(place), F.col("v")))

    return near.agg(((at("low") + at("high")) / 2).alias("median"))


def tone_summary(arts: DataFrame) -> DataFrame:
    """Tone statistics over non-NULL tones, with exact median and sign counts."""
    t = F.col("tone_value")
    rest = arts.agg(
        F.count(t).alias("n"),
        F.avg(t).alias("mean"),
        F.stddev_samp(t).alias("std"),
        F.min(t).alias("min"),
        F.max(t).alias("max"),
        F.count_if(t > 0).alias("positive"),
        F.count_if(t < 0).alias("negative"),
        F.count_if(t == 0).alias("neutral"),
    )
    # Both sides have exactly one row.
    return rest.join(exact_median(arts, "tone_value")).select("n", "mean", "std", "median", "min", "max", "positive", "negative", "neutral")


def tone_by_topic(arts: DataFrame) -> DataFrame:
    """Count, mean and sample std of tone per label having any tone."""
    return (arts.where(F.col("tone_value").isNotNull() & F.col("query_label").isNotNull())
            .groupBy("query_label").agg(
                F.count(F.lit(1)).alias("n"),
                F.avg("tone_value").alias("mean"),
                F.stddev_samp("tone_value").alias("std")))


def topic_daily_counts(arts: DataFrame) -> DataFrame:
    """Articles per UTC date and topic label, where there are any."""
    t = arts.where(F.col("time").isNotNull() & F.col("query_label").isNotNull())
    return t.groupBy(F.to_date("time").alias("date"), F.col("query_label").alias("topic")).agg(F.count(F.lit(1)).alias("n"))


def topic_daily_pivot(arts: DataFrame) -> DataFrame:
    """Date x topic counts over observed dates and seen topics, 0 where none."""
    counts = topic_daily_counts(arts)
    grid = counts.select("date").distinct().crossJoin(counts.select("topic").distinct())
    return grid.join(counts, ["date", "topic"], "left").select("date", "topic", F.coalesce("n", F.lit(0)).alias("n"))


def topic_correlation(arts: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered topic pair's daily count series.

    Days without articles add nothing to a sum, so only counts above zero are
    joined by date. The correlation is
    (n*Sxy - Sx*Sy) / sqrt((n*Sxx - Sx^2) * (n*Syy - Sy^2)) over all n observed
    dates. Counts are integers, so every sum and the numerator are exact
    (decimal) and only the final division rounds. NULL when either series is
    constant; no rows with fewer than two topics.
    """
    dec = "decimal(38,0)"
    counts = topic_daily_counts(arts).withColumn("n", F.col("n").cast(dec))
    days = counts.agg(F.count_distinct("date").cast(dec).alias("days"), F.count_distinct("topic").alias("topics"))
    days = days.where(F.col("topics") > 1)
    x, y = counts.select("date", F.col("topic").alias("topic_a"), F.col("n").alias("x")), counts.select(
        "date", F.col("topic").alias("topic_b"), F.col("n").alias("y"))
    products = x.join(y, "date").groupBy("topic_a", "topic_b").agg(F.sum(F.col("x") * F.col("y")).cast(dec).alias("xy"))
    sums = counts.groupBy("topic").agg(F.sum("n").cast(dec).alias("s"), F.sum(F.col("n") * F.col("n")).cast(dec).alias("ss")).crossJoin(days)
    spread = (F.col("days") * F.col("ss") - F.col("s") * F.col("s")).cast("double")
    a, b = (sums.select(F.col("topic").alias(f"topic_{k}"), F.col("s").alias(f"s_{k}"), spread.alias(f"var_{k}"), F.col("days").alias(f"days_{k}"))
            for k in ("a", "b"))
    pairs = a.crossJoin(b.drop("days_b")).join(products, ["topic_a", "topic_b"], "left")
    top = F.col("days_a") * F.coalesce("xy", F.lit(0).cast(dec)) - F.col("s_a") * F.col("s_b")
    corr = F.when((F.col("var_a") > 0) & (F.col("var_b") > 0), top.cast("double") / (F.sqrt("var_a") * F.sqrt("var_b")))
    return pairs.select("topic_a", "topic_b", corr.alias("corr"))


def hourly_counts(arts: DataFrame, window_hours: int = 1) -> DataFrame:
    step = window_hours * 3600
    t = arts.where(F.col("time").isNotNull())
    h = F.timestamp_seconds(F.unix_seconds("time") - F.pmod(F.unix_seconds("time"), F.lit(step)))
    return t.groupBy(h.alias("hour")).agg(F.count(F.lit(1)).alias("n"))


def hourly_shocks(arts: DataFrame, window_hours: int = 1, threshold: float = 2.0) -> DataFrame:
    """Hours whose count z-score against all non-empty hours exceeds ``threshold``."""
    h = _with_global_stats(hourly_counts(arts, window_hours))
    h = h.withColumn("z", F.try_divide(F.col("n") - F.col("mean"), F.col("std")))
    ok = (F.col("_periods") >= 2) & F.col("std").isNotNull() & (F.col("std") != 0)
    shocks = h.where(ok & (F.col("z") > threshold))
    shocks = shocks.withColumn("shock_total", F.count(F.lit(1)).over(Window.partitionBy()))
    return shocks.select("hour", "n", "z", "mean", "std", "shock_total")


def shock_headlines(arts: DataFrame, window_hours: int = 1, per_hour: int = 5) -> DataFrame:
    """Per shock hour: its count and first titles, newest first then landing order.

    The shock hours are joined to the articles on the hour; AQE broadcasts
    them when their measured size is small, else the join shuffles.
    """
    shocks = hourly_shocks(arts, window_hours).select("hour", "n")
    step = window_hours * 3600
    t = arts.where(F.col("time").isNotNull()).withColumn(
        "hour", F.timestamp_seconds(F.unix_seconds("time") - F.pmod(F.unix_seconds("time"), F.lit(step))))
    joined = t.join(shocks.select("hour"), "hour", "left_semi")
    w = Window.partitionBy("hour").orderBy(F.desc("time"), F.asc("ingest_seq"))
    top = joined.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") <= per_hour)
    titles = top.groupBy("hour").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("_rk", F.coalesce(F.col("title"), F.lit("")).alias("t")))),
        lambda x: x["t"]), " | ").alias("titles"))
    return shocks.join(titles, "hour", "left").select("hour", "n", "titles")


def top_values(arts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent domains and countries, ranked (n desc, value)."""
    long = arts.select(F.explode(F.array(
        F.struct(F.lit("domain").alias("field"), F.col("domain").alias("value")),
        F.struct(F.lit("country").alias("field"), F.col("sourcecountry").alias("value")),
    )).alias("s")).select("s.*").where(F.col("value").isNotNull())
    counts = long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("field").orderBy(F.desc("n"), F.asc("value"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= k)
            .select("field", "rank", "value", "n"))


def peak_hours(arts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest hours of the day; the earlier hour wins ties."""
    t = arts.where(F.col("time").isNotNull())
    c = t.groupBy(F.hour("time").cast("long").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    top = c.orderBy(F.desc("n"), F.asc("hour")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("hour"))).cast("long")) \
              .select("rank", "hour", "n")


def extreme_tone_articles(arts: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest and ``k`` lowest tones; the lower ingest_seq wins ties."""
    t = arts.where(F.col("tone_value").isNotNull()).select(
        "article_id", F.col("tone_value").alias("tone"), "title", "url", "ingest_seq")
    hi = t.orderBy(F.desc("tone"), F.asc("ingest_seq")).limit(k).withColumn("kind", F.lit("highest"))
    lo = t.orderBy(F.asc("tone"), F.asc("ingest_seq")).limit(k).withColumn("kind", F.lit("lowest"))
    both = hi.unionByName(lo)
    sign = F.when(F.col("kind") == "highest", -F.col("tone")).otherwise(F.col("tone"))
    w = Window.partitionBy("kind").orderBy(sign, F.asc("ingest_seq"))
    return both.withColumn("rank", F.row_number().over(w).cast("long")).select(
        "kind", "rank", "article_id", "tone", "title", "url")


def top_shocks(arts: DataFrame, k: int = 20, window_hours: int = 1) -> DataFrame:
    """The ``k`` strongest shock hours; shock_total counts all shocks."""
    s = hourly_shocks(arts, window_hours)
    top = s.orderBy(F.desc("z"), F.asc("hour")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("z"), F.asc("hour"))).cast("long")) \
              .select("rank", "hour", "n", "z", "shock_total")
