"""Scalar column expressions: rounding, ratios, buckets and labels.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedpulse.functions.timeframe import BUCKET_MINUTES

# Labels of the gender codes as the slice table stores them (the first spelling is kept as is).
GENDER_LABELS = {0: "famale", 1: "male"}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Scale, round to the nearest integer with ties to even, unscale.

    This is the float rounding of NumPy and ClickHouse (``rint(x * 10^d) / 10^d``);
    ``+ 0.0`` turns a rounded ``-0.0`` into ``0.0``.
    """
    scale = float(10 ** digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def rounded_ratio_sql(num: str, den: str, factor: int = 1, digits: int = 2) -> str:
    """SQL: ``factor * num / den`` of two counts, rounded with exact halves to even.

    The count is scaled before the one division, so a quotient that ends in an exact half
    stays one (for scaled counts below 2^52). NULL when ``den`` is 0 or NULL.
    """
    scale = 10**digits
    return f"rint(try_divide({num} * {factor * scale}.0D, CAST({den} AS DOUBLE))) / {scale}.0D + 0.0D"


def ctr_pct(likes: str, views: str) -> Column:
    """Likes over views as a percentage, rounded to 2 places, NULL without views."""
    return F.expr(rounded_ratio_sql(likes, views, factor=100))


def bucket_start(time_col: str | Column, minutes: int = BUCKET_MINUTES) -> Column:
    """Start of the tumbling bucket holding the event (same type as the input)."""
    return F.window(col(time_col), f"{minutes} minutes").start


def slot_sql(ts: str) -> str:
    """SQL: time of day of a bucket as ``HH:mm``.

    Built from ``hour`` and ``minute``, which read a zone-less time as it is;
    ``date_format`` would pass it through the session time zone and relabel buckets
    inside a daylight-saving gap.
    """
    return f"format_string('%02d:%02d', hour({ts}), minute({ts}))"


def slot_label(ts_col: str) -> Column:
    """Time of day of a bucket as ``HH:mm``."""
    return F.expr(slot_sql(ts_col))


def iso_midnight_text(day_col: str) -> Column:
    """A date as ISO-8601 text at midnight: ``YYYY-MM-DDT00:00:00`` (no time zone involved)."""
    return F.expr(f"concat(CAST({day_col} AS STRING), 'T00:00:00')")


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
