"""The run clock (``as_of``) and the half-open time frames derived from it.

Every job takes one explicit ``as_of`` instead of reading the wall clock, so one run
never straddles a boundary and any past day can be recomputed. Frames are half-open
``[start, end)`` intervals on the raw event time, which Spark pushes into the Parquet
scan as ``PushedFilters``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_MINUTES = 15
# Name under which a loader keeps the log's day-partition column (the event date of
# ``time``), so that frames also prune partition folders.
DAY_COLUMN = "_day"
LOOKBACK_DAYS = 8
WEEK_DAYS = 7


def parse_as_of(as_of: str | dt.datetime | dt.date) -> dt.datetime:
    """Return ``as_of`` as a naive datetime (wall-clock time, no zone)."""
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=None)
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day)
    return dt.datetime.fromisoformat(str(as_of).strip().replace("T", " ")).replace(tzinfo=None)


def run_date(as_of) -> dt.date:
    """The calendar date of the run."""
    return parse_as_of(as_of).date()


def yesterday(as_of) -> dt.date:
    """The last complete day before the run's date."""
    return run_date(as_of) - dt.timedelta(days=1)


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def day_frame(day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """``[day 00:00, day + 1 00:00)``."""
    start = midnight(day)
    return start, start + dt.timedelta(days=1)


def yesterday_frame(as_of) -> tuple[dt.datetime, dt.datetime]:
    return day_frame(yesterday(as_of))


def week_frame(as_of, days: int = WEEK_DAYS) -> tuple[dt.datetime, dt.datetime]:
    """The ``days`` complete days before the run's date."""
    end = midnight(run_date(as_of))
    return end - dt.timedelta(days=days), end


def floor_bucket(ts, minutes: int = BUCKET_MINUTES) -> dt.datetime:
    """Start of the ``minutes``-wide bucket holding ``ts`` (buckets align to midnight)."""
    ts = parse_as_of(ts)
    day = midnight(ts.date())
    step = dt.timedelta(minutes=minutes)
    return day + ((ts - day) // step) * step


def lookback_frame(as_of, days: int = LOOKBACK_DAYS, minutes: int = BUCKET_MINUTES) -> tuple[dt.datetime, dt.datetime]:
    """Closed buckets from midnight ``days`` days before the run's date up to the open bucket."""
    start = midnight(run_date(as_of)) - dt.timedelta(days=days)
    return start, floor_bucket(as_of, minutes)


def ntz(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal, foldable so that comparisons reach the scan."""
    if not isinstance(value, dt.datetime):
        value = midnight(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def in_frame(col: str | Column, frame: tuple[dt.datetime, dt.datetime]) -> Column:
    """``start <= col < end`` on the raw time column."""
    if isinstance(col, str):
        start, end = (sql_ts(v) for v in frame)
        return F.expr(f"`{col}` >= TIMESTAMP_NTZ '{start}' AND `{col}` < TIMESTAMP_NTZ '{end}'")
    return (col >= ntz(frame[0])) & (col < ntz(frame[1]))


def sql_ts(value: dt.datetime | dt.date) -> str:
    """Text form used in SQL literals: ``YYYY-MM-DD HH:MM:SS[.ffffff]``."""
    if not isinstance(value, dt.datetime):
        value = midnight(value)
    return value.isoformat(sep=" ")


def within(log, frame: tuple[dt.datetime, dt.datetime], time_col: str = "time"):
    """Rows of ``log`` with ``time_col`` in ``frame``.

    When the log carries the day-partition column :data:`DAY_COLUMN`, the frame's days
    are also required there, which prunes whole partition folders before any file is
    opened; the ``time`` bounds still reach the Parquet row-group statistics.
    """
    cond = in_frame(time_col, frame)
    if DAY_COLUMN in log.columns:
        start, end = frame
        last = (end - dt.timedelta(microseconds=1)).date()
        cond = cond & F.expr(f"`{DAY_COLUMN}` BETWEEN DATE '{start.date()}' AND DATE '{last}'")
    return log.where(cond)


def within_days(log, days, time_col: str = "time"):
    """Rows of ``log`` on any of ``days`` (dates), pruning day partitions when present."""
    cond = None
    for d in days:
        start, end = day_frame(d)
        c = in_frame(time_col, (start, end))
        cond = c if cond is None else cond | c
    if cond is None:
        return log.where(F.lit(False))
    if DAY_COLUMN in log.columns:
        cond = cond & F.col(DAY_COLUMN).isin([date_lit(d) for d in days])
    return log.where(cond)


def wall_clock_instant(col: str) -> str:
    """SQL: a zone-less wall-clock time as the instant with the same UTC wall clock.

    Streaming watermarks and windows need zoned timestamps; this conversion uses no
    time zone, so windows align to wall-clock midnight whatever the session zone.
    """
    return (
        f"timestamp_micros(unix_date(to_date({col})) * 86400000000L + hour({col}) * 3600000000L"
        f" + minute({col}) * 60000000L + CAST(extract(SECOND FROM {col}) * 1000000 AS BIGINT))"
    )


def instant_wall_clock(col: str) -> str:
    """SQL: the inverse of :func:`wall_clock_instant`, back to a zone-less time."""
    return f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, CAST(unix_micros({col}) AS DECIMAL(18, 0)) / 1000000)"
