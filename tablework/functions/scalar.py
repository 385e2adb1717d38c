"""Scalar Column helpers.

Every helper returns a Column built from built-in Spark functions, so it stays
inside whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# A sale date written month/day/year with one- or two-digit month and day.
MONTH_DAY_YEAR_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(num: ColumnLike, den: ColumnLike) -> Column:
    """``num / den`` as a double; NULL when either side is NULL or ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def percent(num: ColumnLike, den: ColumnLike) -> Column:
    """``num / den * 100`` as a double; NULL on a NULL operand or a zero divisor."""
    return safe_ratio(num, den) * F.lit(100.0)


def add_days(date: ColumnLike, days: int) -> Column:
    """The date ``days`` days after ``date``."""
    return F.date_add(_col(date), days)


def parse_month_day_year(text: ColumnLike) -> Column:
    """The date written in ``text`` as month/day/year, or NULL.

    Only text matching one or two digits, '/', one or two digits, '/', four
    digits is read, and impossible calendar dates give NULL.
    """
    t = _col(text)
    return F.when(t.rlike(MONTH_DAY_YEAR_PATTERN), F.try_to_date(t, "M/d/yyyy"))


def trim_spaces(text: ColumnLike) -> Column:
    """``text`` without leading and trailing space characters (tabs are kept)."""
    return F.trim(_col(text))


def delimited_part(text: ColumnLike, sep: str, count: int) -> Column:
    """Text before the ``count``-th ``sep``; from the right when ``count`` < 0.

    With fewer separators than asked for the whole text is returned.
    """
    return F.substring_index(_col(text), sep, count)


def text_prefix(c: ColumnLike, n: int, missing: str = "nan") -> Column:
    """The first ``n`` characters of ``c`` as text; ``missing`` when ``c`` is NULL."""
    return F.coalesce(F.substring(_col(c).cast("string"), 1, n), F.lit(missing))


def nan_to_null(c: ColumnLike) -> Column:
    """A floating column with NaN turned into NULL."""
    x = _col(c)
    return F.nanvl(x, F.lit(None).cast("double"))


def fill_missing(c: ColumnLike, value: float) -> Column:
    """Replace NULL and NaN in a floating column with ``value``."""
    return F.coalesce(nan_to_null(c), F.lit(value))


def to_int64(c: ColumnLike) -> Column:
    """Truncate toward zero to a 64-bit integer; NULL stays NULL."""
    return _col(c).cast("long")


def round_half_even(c: ColumnLike, scale: int = 0) -> Column:
    """Round half to even, as Python's ``round`` does."""
    return F.bround(_col(c), scale)
