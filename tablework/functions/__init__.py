"""Scalar Column helpers; all compile to built-in Spark expressions."""

from tablework.functions.scalar import (
    add_days,
    delimited_part,
    fill_missing,
    nan_to_null,
    parse_month_day_year,
    percent,
    round_half_even,
    safe_ratio,
    text_prefix,
    to_int64,
    trim_spaces,
)
