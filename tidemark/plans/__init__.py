"""Composed jobs and the query functions that run them on a table folder.

Every query function takes ``(spark, data_dir)``: it reads the landed
tables under ``data_dir``, runs its operators and returns a DataFrame.
Jobs that have write duties write under the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The DuckDB reference query for ``name`` (views named after the tables)."""
    return (SQL_DIR / f"{name}.sql").read_text()
