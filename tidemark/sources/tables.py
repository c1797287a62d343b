"""Typed scans of the landed tables, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``data_dir`` with its declared schema.

    The explicit schema skips inference, keeps types stable across loads and
    lets Catalyst prune columns and push filters into the Parquet scan.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))
