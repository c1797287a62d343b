"""File writers shared by the jobs.

CSV is written RFC 4180 style (quote and escape are both ``"``) with
white space kept, so titles with commas, quotes, newlines and padding
survive a round trip; it is read back with ``multiLine``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import new_output_dir

CSV_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}

_CSV_LINE = {k: v for k, v in CSV_WRITE.items() if k not in ("header", "encoding")}  # for a single line

# On read, an unquoted empty field is NULL and a quoted one ("") the empty
# string. The null marker must differ from "" for the two to stay apart: a
# field equal to the marker is NULL, and "" is then left as text.
CSV_READ = {
    "header": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite",
              sep: str = ",", dynamic: bool = False) -> None:
    """Write ``df`` as CSV, optionally one folder per partition value."""
    w = df.write.mode(mode).options(**CSV_WRITE).option("sep", sep)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def _folder(names: list[str], values: tuple) -> str:
    """The folder of one set of partition values, as Spark names it."""
    return "/".join(
        f"{n}=" + (re.sub(r"[\x00-\x1f\x7f\"#%'*/:=?\\{\[\]^]", lambda m: f"%{ord(m[0]):02X}", str(v)) if v not in (None, "")
                   else "__HIVE_DEFAULT_PARTITION__") for n, v in zip(names, values))


def write_small_csv(df: DataFrame, path: str, partition_by: list[str], order: list | None = None) -> None:
    """What ``write_csv`` writes with ``partition_by``, for very many folders of few rows each.

    Spark's writer spends far longer on opening a file and moving it into place than on
    a few rows. Here Spark lays out, sorts (by ``order`` within a folder) and formats the
    rows, and each task writes its lines straight to the files. Their names depend on
    the task alone, so a task that runs twice writes the same ones again.
    """
    columns = [c for c in df.columns if c not in partition_by]
    [header] = df.sparkSession.range(1).select(F.to_csv(F.struct(*[F.lit(c).alias(c) for c in columns]), _CSV_LINE)).first()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, place = pafs.FileSystem.from_uri(path)
        name = f"part-{TaskContext.get().partitionId():05d}.csv"
        current, out, files = None, None, 0
        for batch in batches:
            keys = zip(*(batch[c].to_pylist() for c in partition_by))
            for key, rows in groupby(zip(keys, batch["_line"].to_pylist()), lambda row: row[0]):
                if key != current:
                    if out:
                        out.close()
                    folder = f"{place}/{_folder(partition_by, key)}"
                    fs.create_dir(folder, recursive=True)
                    current, out, files = key, fs.open_output_stream(f"{folder}/{name}"), files + 1
                    out.write(f"{header}\n".encode())
                out.write("".join(f"{line}\n" for _, line in rows).encode())
        if out:
            out.close()
        yield pa.RecordBatch.from_pydict({"files": [files]})

    write_csv(df.limit(0), path, partition_by)  # replaces what was there
    # Rows with an empty text and rows with NULL share a folder, so they have to share a key.
    df = df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in partition_by if dict(df.dtypes)[c] == "string"})
    laid = spread_by_partition(df, partition_by).sortWithinPartitions(*partition_by, *(order or []))
    lines = laid.select(*[F.col(c).cast("string").alias(c) for c in partition_by], F.to_csv(F.struct(*columns), _CSV_LINE).alias("_line"))
    lines.mapInArrow(write, "files long").agg(F.sum("files")).collect()


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read CSV written by :func:`write_csv` with an explicit schema."""
    return spark.read.schema(schema).options(**CSV_READ).option("sep", sep).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite",
                  dynamic: bool = False) -> None:
    """Snappy Parquet; with ``dynamic`` only the partitions present are replaced."""
    w = df.write.mode(mode).option("compression", "snappy")
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_small_parquet(df: DataFrame, path: str, partition_by: list[str], name_by: str) -> None:
    """One Parquet file for each value of ``partition_by`` and ``name_by``, which names it; one of the same name is replaced.

    For very many files of few rows each, which tasks write faster themselves than through
    Spark's writer. The rows of one file have to fit in memory.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, place = pafs.FileSystem.from_uri(path)
        current, held, files = None, [], 0

        def close() -> None:
            folder = f"{place}/{_folder(partition_by, current[:-1])}"
            fs.create_dir(folder, recursive=True)
            with fs.open_output_stream(f"{folder}/{name_by}-{current[-1]}.parquet") as out:
                pq.write_table(pa.Table.from_batches(held).drop_columns(partition_by), out)

        for batch in batches:
            first = 0
            for key, rows in groupby(zip(*(batch[c].to_pylist() for c in [*partition_by, name_by]))):
                n = sum(1 for _ in rows)
                if key != current:
                    if held:
                        close()
                    current, held, files = key, [], files + 1
                held.append(batch.slice(first, n))
                first += n
        if held:
            close()
        yield pa.RecordBatch.from_pydict({"files": [files]})

    fs, place = pafs.FileSystem.from_uri(path)
    fs.create_dir(place, recursive=True)
    keys = [*partition_by, name_by]
    df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(write, "files long").agg(F.sum("files")).collect()


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet in a new folder of the shared folder, and read back.

    Like a checkpoint, this cuts the lineage, so a lost executor costs no second
    computation. Its readers prune columns, and Spark knows its size in bytes, by
    which it decides whether a join may broadcast it.
    """
    path = new_output_dir(df.sparkSession, job)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread_by_partition(df: DataFrame, cols: list[str]) -> DataFrame:
    """Lay out rows for a write partitioned by ``cols``.

    Rows are hash-distributed by ``cols`` through a rebalance, which AQE
    re-plans from the shuffle's measured sizes: a partition value holding far
    more than the advisory partition size (one source with a third of the
    rows) is split over several tasks and files, and many small values are
    packed into one task. This needs no extra pass over the data to measure
    the values first.
    """
    return df.hint("rebalance", *cols)
