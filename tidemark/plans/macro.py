"""Macro jobs: typed observations, the interest-rate subtree and its exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators import macro as mc
from tidemark.operators.dedup import first_per_key
from tidemark.session import configure, new_output_dir
from tidemark.sinks.files import read_csv, spread_by_partition, stored, write_csv, write_small_csv
from tidemark.sources.tables import read_table

RATES_ROOT = 22


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, name)


def observations(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """One row per (series_id, date, realtime_start), optionally date-bounded.

    Conflicting rows under one key keep the smaller value (NULL last).
    """
    obs = mc.typed_observations(_t(spark, data_dir, "macro_observations"))
    obs = first_per_key(obs, ["series_id", "date", "realtime_start"], [F.asc_nulls_last("value")])
    return mc.in_date_range(obs, start, end).select("series_id", "date", "value", "realtime_start")


def macro_observations_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return observations(spark, data_dir)


def category_series_closure(spark: SparkSession, data_dir: str, root: int = RATES_ROOT) -> DataFrame:
    return mc.category_series(_t(spark, data_dir, "macro_categories"), _t(spark, data_dir, "macro_series"), root)


def rates_observations(spark: SparkSession, data_dir: str, root: int = RATES_ROOT) -> DataFrame:
    """Latest-vintage observations of every series in the root's subtree."""
    ids = category_series_closure(spark, data_dir, root)
    return mc.series_observations(_t(spark, data_dir, "macro_observations"), ids)


OBS_SCHEMA = schemas._struct(("series_id", schemas.S), ("date", schemas.T.DateType()), ("value", schemas.D))


def macro_export_job(spark: SparkSession, data_dir: str, root: int = RATES_ROOT) -> DataFrame:
    """Observations of the subtree: one CSV set per file-safe series id and
    one consolidated tab-separated file (missing values empty). Inputs are
    only read, never removed."""
    obs = rates_observations(spark, data_dir, root)
    out = new_output_dir(spark, "macro_export_job")
    keyed = mc.with_file_key(obs)
    write_csv(spread_by_partition(keyed, ["file_key"]), f"{out}/by_series", ["file_key"])
    back = read_csv(spark, f"{out}/by_series", schemas.T.StructType(OBS_SCHEMA.fields + [
        schemas.T.StructField("file_key", schemas.S)]))
    # One file by design; the shuffle keeps the read parallel up to the writer.
    write_csv(back.select("series_id", "date", "value").repartition(1), f"{out}/consolidated", sep="\t")
    return back.select("series_id", "date", "value")


CONSOLIDATED_SCHEMA = schemas._struct(("series_id", schemas.S), ("date", schemas.T.DateType()),
                                      ("value", schemas.D), ("realtime_start", schemas.S))


def macro_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All observations, distinct after parsing, as one tab-separated file.

    One task writes the file; the returned rows are read from a copy in many parts.
    """
    obs = mc.typed_observations(_t(spark, data_dir, "macro_observations")).select(
        "series_id", "date", "value", "realtime_start").distinct()
    obs = stored(obs, "macro_observations")
    out = new_output_dir(spark, "macro_consolidate")
    write_csv(obs.coalesce(1), out, sep="\t")
    return obs


def keyed_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations written as one CSV set per file-safe series id, counted back."""
    obs = mc.with_file_key(observations(spark, data_dir))
    out = new_output_dir(spark, "keyed_csv_sink")
    write_small_csv(obs, out, ["file_key"])  # a folder for each series, most of them of a few hundred rows
    schema = schemas.T.StructType(CONSOLIDATED_SCHEMA.fields + [schemas.T.StructField("file_key", schemas.S)])
    back = read_csv(spark, out, schema)
    return back.groupBy("file_key").agg(F.count(F.lit(1)).alias("n"))


def _keyed_csv_sink_sql() -> str:
    from tidemark.plans import reference_sql
    return (
        "SELECT regexp_replace(series_id, '[^\\p{L}\\p{N}_-]', '_', 'g') AS file_key, count(*) AS n\n"
        f"FROM (\n{reference_sql('macro_observations_scan')}\n)\nGROUP BY 1"
    )


# DuckDB statement of keyed_csv_sink: rows per file-safe series key.
KEYED_CSV_SINK_SQL = _keyed_csv_sink_sql()
