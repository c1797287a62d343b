"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from tidemark.functions.columns import (
    MISSING_SENTINELS,
    blank_to_null,
    bucket_floor,
    compact_utc_time,
    file_safe_key,
    finite_number,
    iso_instant,
    lenient_date,
    lenient_number,
    md5_id,
    new_york_time,
    plain_number_text,
    strip_ws,
    two_digit_hour,
    ymd,
)

__all__ = [
    "MISSING_SENTINELS",
    "blank_to_null",
    "bucket_floor",
    "compact_utc_time",
    "file_safe_key",
    "finite_number",
    "iso_instant",
    "lenient_date",
    "lenient_number",
    "md5_id",
    "new_york_time",
    "plain_number_text",
    "strip_ws",
    "two_digit_hour",
    "ymd",
]
