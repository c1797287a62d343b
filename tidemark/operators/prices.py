"""Price record operators: typing, primary value, quality flags, dedup, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import (
    MISSING_SENTINELS,
    finite_number,
    lenient_date,
    lenient_number,
    plain_number_text,
    strip_ws,
)
from tidemark.operators.dedup import first_per_key

NUMBERS = ["open", "high", "low", "close", "adj_close", "volume", "value"]
# Order in which a record's primary value is taken.
VALUE_ORDER = ["close", "value", "adj_close", "open", "high", "low"]
OHLC = ["open", "high", "low", "close"]

CLEAN_COLUMNS = [
    "date", "ticker", "series_label", "dataset_type", "value", "open", "high", "low", "close",
    "adj_close", "volume", "quality_notes",
]


def dataset_type(names: F.Column) -> F.Column:
    """'equity' if the header names all of OHLC; 'rate' if value and no open."""
    def has(n: str) -> F.Column:
        return F.array_contains(names, F.lit(n))

    equity = has("open") & has("high") & has("low") & has("close")
    return F.when(equity, F.lit("equity")).when(has("value") & ~has("open"), F.lit("rate")).otherwise(F.lit("generic"))


def normalize(records: DataFrame, drop_commas: bool = True) -> DataFrame:
    """Typed records: valid date, upper-case ticker, default label, lenient numbers.

    Records with a blank ticker or a date whose first ten characters are
    not year-month-day are dropped.
    """
    r = records.withColumns({
        "_date": lenient_date(F.col("date")),
        "ticker": F.upper(strip_ws(F.coalesce(F.col("ticker"), F.lit("")))),
    }).where((F.col("ticker") != "") & F.col("_date").isNotNull())
    label = strip_ws(F.coalesce(F.col("series_label"), F.lit("")))
    r = r.withColumns({
        "date_text": F.col("date"),
        "date": F.col("_date"),
        "series_label": F.when(label == "", F.lit("unspecified")).otherwise(label),
        **{c: lenient_number(F.col(c), drop_commas) for c in NUMBERS},
    }).drop("_date")
    return r


def primary_value(records: DataFrame) -> DataFrame:
    """First non-NULL of close, value, adj_close, open, high, low, and its column."""
    src = F.lit(None).cast("string")
    for c in reversed(VALUE_ORDER):
        src = F.when(F.col(c).isNotNull(), F.lit(c)).otherwise(src)
    return records.withColumns({
        "primary_value": F.coalesce(*[F.col(c) for c in VALUE_ORDER]),
        "value_source": src,
    })


def quality_flags(records: DataFrame) -> DataFrame:
    """Dataset type from the header, and sorted ';'-joined notes or 'ok'."""
    r = records.withColumn("dataset_type", dataset_type(F.col("names")))
    notes = [F.when(F.col("primary_value").isNull(), F.lit("missing_primary_value"))]
    notes += [F.when((F.col("dataset_type") == "equity") & F.col(c).isNull(), F.lit(f"missing_{c}")) for c in OHLC]
    joined = F.array_join(F.array_sort(F.array_compact(F.array(*notes))), ";")
    return r.withColumn("quality_notes", F.when(joined == "", F.lit("ok")).otherwise(joined))


def filled_count(cols: list[str]) -> F.Column:
    return sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))


def best_record() -> list[F.Column]:
    """Order of records for one key: quality 'ok' first, then the most numbers, then the lowest source position."""
    return [F.desc("_ok"), F.desc("_fill"), F.asc("file_name"), F.asc("line_no")]


def with_rank_columns(records: DataFrame, value_col: str = "primary_value") -> DataFrame:
    """Add the columns that ``best_record`` sorts by."""
    fill = filled_count([value_col, "open", "high", "low", "close", "adj_close", "volume"])
    return records.withColumns({"_ok": (F.col("quality_notes") == "ok").cast("int"), "_fill": fill})


def dedup_best(records: DataFrame, value_col: str = "primary_value") -> DataFrame:
    """Best record per (ticker, date, series_label)."""
    best = first_per_key(with_rank_columns(records, value_col), ["ticker", "date", "series_label"], best_record())
    return best.drop("_ok", "_fill")


def three_row_typed(records: DataFrame, drop_commas: bool = True) -> DataFrame:
    """Typed three-row-header records with an equity header and no label."""
    r = records.withColumns({
        "date_text": F.col("date"),
        "date": lenient_date(F.col("date")),
        "ticker": F.upper(strip_ws(F.coalesce(F.col("ticker"), F.lit("")))),
        "series_label": F.lit("unspecified"),
        "value": F.lit(None).cast("double"),
        **{c: lenient_number(F.col(c), drop_commas) for c in ["open", "high", "low", "close", "adj_close", "volume"]},
        "names": F.col("fields"),
    })
    return r.where((F.col("ticker") != "") & F.col("date").isNotNull())


def clean_prices(header_recs: DataFrame, three_row_recs: DataFrame) -> DataFrame:
    """All price families to one clean table: one best row per ticker, date, label."""
    cols = ["file_name", "line_no", "names", "date", "ticker", "series_label", *NUMBERS]
    a = normalize(header_recs).select(*cols)
    b = three_row_typed(three_row_recs).select(*cols)
    r = quality_flags(primary_value(a.unionByName(b)))
    best = dedup_best(r)
    return best.withColumn("value", F.col("primary_value")).select(*CLEAN_COLUMNS)


# ---------------------------------------------------------------- profiles

def _is_sentinel(col: F.Column) -> F.Column:
    return F.lower(strip_ws(F.coalesce(col, F.lit("")))).isin(*MISSING_SENTINELS)


def _profile_number(col: F.Column) -> F.Column:
    # Profiles read numbers as written: a thousands comma makes text unparseable.
    return F.when(~_is_sentinel(col), finite_number(col))


def profile_records(header_recs: DataFrame) -> DataFrame:
    """Raw records the profile counts: stripped ticker and valid date, no dedup."""
    r = header_recs.withColumns({
        "ticker": strip_ws(F.coalesce(F.col("ticker"), F.lit(""))),
        "_date": lenient_date(F.col("date")),
    }).where((F.col("ticker") != "") & F.col("_date").isNotNull())
    src = F.lit(None).cast("string")
    for c in reversed(VALUE_ORDER):
        src = F.when(_profile_number(F.col(c)).isNotNull(), F.lit(c)).otherwise(src)
    label = F.coalesce(F.col("series_label"), F.lit(""))
    return r.withColumns({
        "pvalue": F.coalesce(*[_profile_number(F.col(c)) for c in VALUE_ORDER]),
        "pvolume": _profile_number(F.col("volume")),
        "value_source": src,
        "label": F.when(strip_ws(label) == "", F.lit("unspecified")).otherwise(label),
    })


def ticker_profile(recs: DataFrame) -> DataFrame:
    """Per ticker: rows, date range, and value and volume count/mean/min/max."""
    return recs.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("_date").alias("first_date"),
        F.max("_date").alias("last_date"),
        F.count("pvalue").alias("value_non_null"),
        F.bround(F.avg("pvalue"), 6).alias("value_avg"),
        F.min("pvalue").alias("value_min"),
        F.max("pvalue").alias("value_max"),
        F.count("pvolume").alias("volume_non_null"),
        F.bround(F.avg("pvolume"), 6).alias("volume_avg"),
        F.min("pvolume").alias("volume_min"),
        F.max("pvolume").alias("volume_max"),
    )


def ticker_histograms(recs: DataFrame) -> DataFrame:
    """Per ticker: records by series label and by the column supplying the value."""
    kinds = recs.select("ticker", F.explode(F.array(
        F.struct(F.lit("label").alias("kind"), F.col("label").alias("name")),
        F.struct(F.lit("source").alias("kind"), F.col("value_source").alias("name")),
    )).alias("k")).select("ticker", "k.*").where(F.col("name").isNotNull())
    return kinds.groupBy("ticker", "kind", "name").agg(F.count(F.lit(1)).alias("n"))


def ticker_missing_fields(recs: DataFrame) -> DataFrame:
    """Per ticker and header column: cells holding a missing-value sentinel.

    Text that merely fails to parse ('abc', 'nan', '1,234.5') is not missing;
    zero counts never appear.
    """
    exploded = recs.select("ticker", F.posexplode("names").alias("_pos", "column_name"), "cells") \
        .where(F.col("column_name") != "")
    cell = F.coalesce(F.try_element_at(F.col("cells"), (F.col("_pos") + 1).cast("int")), F.lit(""))
    missing = exploded.where(_is_sentinel(cell))
    return missing.groupBy("ticker", "column_name").agg(F.count(F.lit(1)).alias("n"))


def _counts_text(kind: str | None, col_key: str) -> F.Column:
    items = F.collect_list(F.when(F.col("kind") == kind, F.struct(F.col(col_key).alias("k"), F.col("n").alias("n"))))
    return F.array_join(F.transform(F.array_sort(items), lambda x: F.concat(x["k"], F.lit(":"), x["n"].cast("string"))), ";")


def price_profile(recs: DataFrame) -> DataFrame:
    """Full ticker profile: statistics plus label, source and missing-cell counts.

    The histograms are small per ticker (a few labels, six sources, nine
    columns), so each is gathered per ticker after its counts are aggregated.
    """
    prof = ticker_profile(recs)
    hist = ticker_histograms(recs).select("ticker", "kind", "name", "n")
    miss = ticker_missing_fields(recs).select("ticker", F.lit("missing").alias("kind"),
                                               F.col("column_name").alias("name"), "n")
    counts = hist.unionByName(miss).groupBy("ticker").agg(
        _counts_text("label", "name").alias("series_labels"),
        _counts_text("source", "name").alias("value_sources"),
        _counts_text("missing", "name").alias("missing_fields"),
        F.map_from_entries(F.collect_list(F.when(F.col("kind") == "label", F.struct("name", "n")))).alias("label_map"),
        F.map_from_entries(F.collect_list(F.when(F.col("kind") == "source", F.struct("name", "n")))).alias("source_map"),
        F.map_from_entries(F.collect_list(F.when(F.col("kind") == "missing", F.struct("name", "n")))).alias("missing_map"),
    )
    return prof.join(counts, "ticker", "left")


def profile_json_line(prof: DataFrame) -> DataFrame:
    """Each profile as ``ticker<TAB>compact JSON`` with NULLs written as null."""
    def stats(p: str) -> F.Column:
        return F.struct(
            F.col(f"{p}_non_null").alias("non_null"), F.col(f"{p}_avg").alias("avg"),
            F.col(f"{p}_min").alias("min"), F.col(f"{p}_max").alias("max"))

    empty = F.create_map().cast("map<string,bigint>")
    body = F.struct(
        "ticker", "row_count",
        F.date_format("first_date", "yyyy-MM-dd").alias("first_date"),
        F.date_format("last_date", "yyyy-MM-dd").alias("last_date"),
        stats("value").alias("value"), stats("volume").alias("volume"),
        F.coalesce(F.col("label_map"), empty).alias("series_labels"),
        F.coalesce(F.col("source_map"), empty).alias("value_sources"),
        F.coalesce(F.col("missing_map"), empty).alias("missing_fields"),
    )
    js = F.to_json(body, {"ignoreNullFields": "false"})
    return prof.select("ticker", F.concat(F.col("ticker"), F.lit("\t"), js).alias("line"))


# ---------------------------------------------------------------- CSV text

def _csv_cell(col: F.Column) -> F.Column:
    needs = col.rlike('[",\\r\\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(col, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(col), F.lit(""))


def formatted_columns(clean: DataFrame) -> list[F.Column]:
    """The 12 clean columns as text: yyyy-MM-dd dates, fixed number format."""
    out = []
    for c in CLEAN_COLUMNS:
        if c == "date":
            out.append(F.date_format("date", "yyyy-MM-dd").alias(c))
        elif c in NUMBERS:
            out.append(plain_number_text(F.col(c)).alias(c))
        else:
            out.append(F.col(c).alias(c))
    return out


def clean_price_lines(clean: DataFrame) -> DataFrame:
    """One CSV text line per clean row: quoted only when needed, NULL empty."""
    text = clean.select("ticker", "date", "series_label", *[f.alias(f"_t{i}") for i, f in enumerate(formatted_columns(clean))])
    line = F.concat_ws(",", *[_csv_cell(F.col(f"_t{i}")) for i in range(len(CLEAN_COLUMNS))])
    return text.select("ticker", "date", "series_label", line.alias("line"))
