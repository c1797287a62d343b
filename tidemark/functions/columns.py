"""Scalar column helpers.

Each helper returns a Spark ``Column`` built from built-in functions, so it
stays inside whole-stage code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's ``str.strip`` sees it: Unicode white space plus the
# ASCII information separators U+001C..U+001F (all lie below U+3001).
WHITE_SPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())

# A finite plain decimal: optional sign, digits with an optional point, and an
# optional exponent. Rejects nan, inf, hex floats, 1_000 and suffixes like 1d.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Text that means "no value" in price and macro exports (compared lower-cased).
MISSING_SENTINELS = ["", "na", "n/a", "null", "none", "."]

# The compact search-API time stamp, e.g. 20241215T143052Z.
COMPACT_TIME_FORMAT = "yyyyMMdd'T'HHmmss'Z'"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove Unicode white space (tabs included) at both ends."""
    return F.btrim(_c(col), F.lit(WHITE_SPACE))


def blank_to_null(col: Column | str) -> Column:
    """NULL for text that is empty or only white space; other text unchanged."""
    c = _c(col)
    return F.when(strip_ws(c) != "", c)


def finite_number(col: Column | str) -> Column:
    """Stripped text read as a finite decimal number, else NULL."""
    s = strip_ws(_c(col))
    v = F.when(s.rlike(_DECIMAL), s.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def lenient_number(col: Column | str, drop_commas: bool = True) -> Column:
    """Price-export number: stripped, thousands commas removed, sentinels NULL."""
    s = strip_ws(_c(col))
    if drop_commas:
        s = F.regexp_replace(s, ",", "")
    return finite_number(s)


def lenient_date(col: Column | str) -> Column:
    """Date from the first 10 characters as year-month-day (1- or 2-digit parts)."""
    head = F.substring(_c(col), 1, 10)
    return F.when(
        head.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
        F.try_to_date(head, "yyyy-M-d"),
    )


def compact_utc_time(col: Column | str) -> Column:
    """Parse ``yyyyMMdd'T'HHmmss'Z'`` strictly as a UTC instant, else NULL."""
    c = _c(col)
    return F.when(
        c.rlike(r"^[0-9]{8}T[0-9]{6}Z$"),
        F.try_to_timestamp(c, F.lit(COMPACT_TIME_FORMAT)),
    )


def iso_instant(col: Column | str) -> Column:
    """ISO 8601 instant with ``Z`` or an offset and up to six fraction digits."""
    c = _c(col)
    pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$"
    return F.when(c.rlike(pattern), c.try_cast("timestamp"))


def new_york_time(col: Column | str) -> Column:
    """America/New_York wall-clock time of a UTC instant, as timestamp_ntz."""
    return F.convert_timezone(F.lit("UTC"), F.lit("America/New_York"), _c(col).cast("timestamp_ntz"))


def md5_id(*parts: Column | str, length: int = 16, sep: str = "|") -> Column:
    """First ``length`` hex digits of the MD5 of the parts joined by ``sep``."""
    cols = [F.coalesce(_c(p), F.lit("")) for p in parts]
    return F.substring(F.md5(F.concat_ws(sep, *cols)), 1, length)


def bucket_floor(col: Column | str, minutes: int) -> Column:
    """Floor a timestamp to a multiple of ``minutes`` since the epoch."""
    step = minutes * 60 * 1_000_000
    micros = F.unix_micros(_c(col))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def ymd(col: Column | str) -> Column:
    return F.date_format(_c(col), "yyyy-MM-dd")


def two_digit_hour(col: Column | str) -> Column:
    return F.date_format(_c(col), "HH")


def file_safe_key(col: Column | str) -> Column:
    """Replace anything but letters, digits, '-' and '_' with '_'."""
    return F.regexp_replace(_c(col), r"[^\p{L}\p{N}_-]", "_")


def plain_number_text(col: Column | str) -> Column:
    """Number as text: no point for whole values, else at most 8 decimals.

    Rounds half to even and drops trailing zeros; NULL stays NULL.
    """
    return F.call_function("format_number", _c(col).cast("double"), F.lit("0.########"))
