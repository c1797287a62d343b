"""Price exports landed as CSV text lines (file name, line number, text).

A file may repeat its header in mid-file, start with comments, or carry
three header rows. Each data line belongs to the header line that precedes it
in its file. Files are cut into blocks of lines: a window finds the header
within the block, and the last header of each block is carried to the next
ones, so a file with most of the rows still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import strip_ws
from tidemark.operators.joins import broadcast_if_small

# A cell after its comma: quoted, with "" for a quote inside, or plain.
_CELL = r',("(?:[^"]++|"")*+"?[^,]*|[^,]*)'
_QUOTED = r'(?s)^"((?:[^"]++|"")*+)"?'
BLOCK_LINES = 50_000

RECORD_FIELDS = ["date", "ticker", "series_label", "open", "high", "low", "close", "adj_close", "volume", "value"]

# Files with three header rows in a broadcast side, measured before it is chosen.
BROADCAST_HEADER_LIMIT = 100_000


def with_cells(df: DataFrame, line_col: str = "line", out: str = "cells") -> DataFrame:
    """Add all CSV cells of ``line_col`` (double-quote quoting), each stripped."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), F.col(line_col)), F.lit(_CELL), F.lit(1))
    return df.withColumn(out, F.transform(cells, _plain_cell))


def _plain_cell(cell: F.Column) -> F.Column:
    """A cell without its quotes and outer white space."""
    inner = F.replace(F.regexp_replace(cell, _QUOTED, "$1"), F.lit('""'), F.lit('"'))
    return strip_ws(F.when(cell.startswith('"'), inner).otherwise(cell))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Lines with their cells and a header flag (first cell is 'date', any case).

    The flag needs the first cell alone, so a reader that leaves the cells out
    doesn't pay for them.
    """
    first = F.regexp_extract(F.concat(F.lit(","), F.col("line")), _CELL, 1)
    p = with_cells(lines.select("file_name", "line_no", "line"))
    return p.withColumns({
        "blank": strip_ws(F.col("line")) == "",
        "is_header": F.lower(_plain_cell(first)) == "date",
    })


def attach_headers(parsed: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Each data line with the names of the header that precedes it.

    Lines before a file's first header, header lines and blank lines are dropped. Only
    header lines are parsed before the shuffle; all others travel as text and are
    parsed once their header is known.
    """
    names = F.when(F.col("is_header"), F.transform("cells", lambda c: F.lower(c)))
    p = parsed.withColumns({"names": names, "block": F.floor(F.col("line_no") / block_lines)}).drop("cells")
    blocks = p.groupBy("file_name", "block").agg(
        F.max_by("names", F.when(F.col("is_header"), F.col("line_no"))).alias("last_names"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("file_name", "block", F.last("last_names", ignorenulls=True).over(earlier).alias("carried"))
    so_far = Window.partitionBy("file_name", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    p = p.withColumn("names", F.last("names", ignorenulls=True).over(so_far)).join(carried, ["file_name", "block"])
    p = p.withColumn("names", F.coalesce("names", "carried")).where(~F.col("is_header") & ~F.col("blank") & F.col("names").isNotNull())
    return with_cells(p).select("file_name", "line_no", "line", "cells", "names")


def named_cell(name: str) -> F.Column:
    """The cell under ``name`` in the governing header; "" past the row's end."""
    pos = F.array_position(F.col("names"), F.lit(name))
    return F.when(pos > 0, F.coalesce(F.try_element_at(F.col("cells"), pos.cast("int")), F.lit("")))


def header_records(lines: DataFrame) -> DataFrame:
    """Records of every data line under its file's governing header line.

    Output keeps ``names`` (the header) and the stripped ``cells`` for
    callers that classify records or inspect raw cells.
    """
    joined = attach_headers(parse_lines(lines))
    return joined.select("file_name", "line_no", "names", "cells", *[named_cell(c).alias(c) for c in RECORD_FIELDS])


def snake(col: F.Column) -> F.Column:
    """Field names to snake case: 'Adj Close' -> 'adj_close'."""
    return F.regexp_replace(F.lower(strip_ws(col)), r"[\s]+", "_")


def three_row_records(lines: DataFrame) -> DataFrame:
    """Records of three-row-header exports (first line starts with 'Price,').

    Line 1 names the fields after the first cell, line 2 gives the ticker
    of each field and line 3 is the date header. Each later non-blank line
    yields a record for each ticker: the first cell is the date, the rest the
    fields. A field without a ticker belongs to the file's first one.
    """
    firsts = with_cells(lines.where((F.col("line_no") == 1) & F.col("line").startswith("Price,"))).select(
        "file_name", F.transform(F.col("cells"), snake).alias("fields"))
    tickers = with_cells(lines.where(F.col("line_no") == 2), out="tk").select("file_name", "tk")
    given = F.array_distinct(F.filter(F.expr("slice(tk, 2, greatest(size(tk) - 1, 0))"), lambda c: c != ""))
    meta = firsts.join(tickers, "file_name").withColumn("given", given)
    meta = meta.withColumn("first", F.try_element_at("given", F.lit(1))).select(
        "file_name", "fields", F.explode_outer("given").alias("ticker"),
        F.transform("fields", lambda name, i: F.coalesce(F.nullif(F.get("tk", i), F.lit("")), F.col("first"), F.lit(""))).alias("owners"))
    owned = F.zip_with("fields", "owners", lambda name, owner: F.when(owner == F.coalesce("ticker", F.lit("")), name).otherwise(""))
    side = broadcast_if_small(meta.withColumn("own", owned).drop("owners"), BROADCAST_HEADER_LIMIT, materialize=True)
    body = lines.where((F.col("line_no") > 3) & (strip_ws(F.col("line")) != ""))
    j = with_cells(body.join(side, "file_name"))

    def field(name: str) -> F.Column:
        pos = F.array_position(F.col("own"), F.lit(name))
        cell = F.coalesce(F.try_element_at(F.col("cells"), pos.cast("int")), F.lit(""))
        return F.when(pos > 1, cell)

    return j.select(
        "file_name", "line_no",
        F.col("cells")[0].alias("date"), "ticker",
        *[field(c).alias(c) for c in ["open", "high", "low", "close", "adj_close", "volume"]],
        "fields",
    )
