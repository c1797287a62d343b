"""Price export jobs: scan raw lines, clean into one table, profile tickers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import strip_ws
from tidemark.operators import prices as pr
from tidemark.session import configure, new_output_dir
from tidemark.sinks.files import stored, write_csv, write_parquet
from tidemark.sources.prices import RECORD_FIELDS, header_records, three_row_records
from tidemark.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "price_lines")


def _normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.normalize(header_records(_lines(spark, data_dir)))


def mixed_header_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return header_records(_lines(spark, data_dir)).select("file_name", "line_no", *RECORD_FIELDS)


def price_history_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    recs = three_row_records(_lines(spark, data_dir))
    t = recs.withColumns({
        "date": F.try_to_date(strip_ws(F.col("date")), "yyyy-MM-dd"),
        "series_label": F.lit("unspecified"),
        **{c: pr.finite_number(F.col(c)) for c in ["open", "high", "low", "close", "volume"]},
    })
    return t.select("file_name", "line_no", "date", "ticker", "series_label", "open", "high", "low", "close", "volume")


def price_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalized(spark, data_dir).select("file_name", "line_no", "date", "ticker", "series_label", *pr.NUMBERS)


def price_primary_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.primary_value(_normalized(spark, data_dir)).select("file_name", "line_no", "primary_value", "value_source")


def _flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.quality_flags(pr.primary_value(_normalized(spark, data_dir)))


def price_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flagged(spark, data_dir).select("file_name", "line_no", "dataset_type", "quality_notes")


def price_dedup_best(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.dedup_best(_flagged(spark, data_dir)).select("ticker", "date", "series_label", "file_name", "line_no")


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean price table of every family, computed without writing."""
    lines = _lines(spark, data_dir)
    return pr.clean_prices(header_records(lines), three_row_records(lines))


def write_clean_csv(clean: DataFrame, path: str) -> None:
    """12-column CSV: dates yyyy-MM-dd, NULL empty, numbers in fixed format."""
    write_csv(clean.select(*pr.formatted_columns(clean)), path)


def price_clean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_dir(spark, "price_clean_job")
    clean = clean_table(spark, data_dir)
    schema = clean.schema
    write_parquet(clean, f"{out}/clean")
    written = spark.read.schema(schema).parquet(f"{out}/clean")
    write_clean_csv(written, f"{out}/clean_csv")
    return written


def clean_price_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_output_dir(spark, "clean_price_csv_sink")
    clean = stored(clean_table(spark, data_dir), "clean_prices")
    lines = pr.clean_price_lines(clean)
    write_clean_csv(clean, out)
    return lines


def _profile_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.profile_records(header_records(_lines(spark, data_dir)))


def ticker_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.ticker_profile(_profile_recs(spark, data_dir))


def ticker_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.ticker_histograms(_profile_recs(spark, data_dir))


def ticker_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.ticker_missing_fields(_profile_recs(spark, data_dir))


PROFILE_COLUMNS = [
    "ticker", "row_count", "first_date", "last_date", "value_non_null", "value_avg", "value_min", "value_max",
    "volume_non_null", "volume_avg", "volume_min", "volume_max", "series_labels", "value_sources", "missing_fields",
]


def price_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = pr.price_profile(_profile_recs(spark, data_dir))
    out = new_output_dir(spark, "price_profile_job")
    write_parquet(prof, f"{out}/profile")
    written = spark.read.schema(prof.schema).parquet(f"{out}/profile")
    pr.profile_json_line(written).select("line").write.mode("overwrite").text(f"{out}/profile_json")
    return written.select(*PROFILE_COLUMNS)


def profile_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    prof = pr.price_profile(_profile_recs(spark, data_dir))
    lines = pr.profile_json_line(prof)
    out = new_output_dir(spark, "profile_json_sink")
    lines.select("line").write.mode("overwrite").text(out)
    text = spark.read.text(out)
    return text.select(F.substring_index("value", "\t", 1).alias("ticker"), F.col("value").alias("line"))


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    norm = pr.normalize(header_records(lines))
    eq = norm.where(pr.dataset_type(F.col("names")) == "equity")
    hist = pr.three_row_typed(three_row_records(lines))
    cols = ["file_name", "line_no", "date_text", "ticker", "series_label", "open", "high", "low", "close",
            "adj_close", "volume"]
    both = eq.select(*cols).unionByName(hist.select(*cols))
    bar_time = strip_ws(F.col("date_text")).try_cast("timestamp")
    return both.select("file_name", "line_no", bar_time.alias("bar_time"), *cols[3:])


def intraday_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose date cell holds a time of day, with the columns that rank records of one time."""
    lines = _lines(spark, data_dir)
    cols = ["file_name", "line_no", "names", "date_text", "ticker", *pr.NUMBERS]
    norm = pr.normalize(header_records(lines))
    both = norm.where(pr.dataset_type(F.col("names")) == "equity").select(*cols).unionByName(
        pr.three_row_typed(three_row_records(lines)).select(*cols))
    timed = both.where(F.col("date_text").rlike(r"^\s*[0-9-]+[T ]\s*[0-9]{1,2}:[0-9]{2}"))
    bars = pr.with_rank_columns(pr.quality_flags(pr.primary_value(timed)))
    return bars.withColumn("bar_time", strip_ws(F.col("date_text")).try_cast("timestamp"))


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bars(spark, data_dir)


def rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    norm = _normalized(spark, data_dir)
    rates = norm.where(pr.dataset_type(F.col("names")) == "rate")
    return rates.select("file_name", "line_no", "date", "ticker", "series_label", "value")


def feed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate and bar rows appended by column name; absent columns NULL."""
    rates = rate_series(spark, data_dir)
    bars = price_bars(spark, data_dir)
    return rates.unionByName(bars, allowMissingColumns=True).select("file_name", "line_no", "ticker", "value", "close")


