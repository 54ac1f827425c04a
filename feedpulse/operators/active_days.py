"""Active users of any window of days, from one stored set of users per day.

A day's users are bitmaps: one bit per user id, in parts of 32,768 ids. A user of several days sets
the same bit in each, so the bits of a window's days, combined by "or", count every user once,
and no window needs the log again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.timeframe import date_lit

WINDOWS = (1, 7, 28)


def daily_user_sets(feed: DataFrame) -> DataFrame:
    """``event_day, part, users``: the users of each day with a feed row, as bitmaps.

    Rows without a user leave a part without bits, so their day is known too.
    """
    users = feed.select(F.to_date("time").alias("event_day"), "user_id").distinct()
    return users.groupBy("event_day", F.bitmap_bucket_number("user_id").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("users")
    )


def rolling_users(stored: DataFrame, windows: tuple[int, ...] = WINDOWS, since: dt.date | None = None) -> DataFrame:
    """``event_day, window_days, active_users`` of every date between the first and last stored day.

    A window ends with its ``event_day``; days before the first one add nothing. With ``since``,
    only dates from then on are answered, and only the days that their windows hold are read.
    """
    bounds = stored.agg(F.min("event_day").alias("first"), F.max("event_day").alias("last"))
    dates = bounds.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("event_day"))
    if since is not None:
        dates = dates.where(F.col("event_day") >= date_lit(since))
        stored = stored.where(F.col("event_day") > date_lit(since - dt.timedelta(days=max(windows))))
    lengths = F.explode(F.array(*map(F.lit, windows))).alias("window_days")
    counted = (
        stored.select("event_day", "part", "users", lengths)
        .select("part", "users", "window_days", F.expr("explode(sequence(event_day, date_add(event_day, window_days - 1))) AS event_day"))
        .groupBy("event_day", "window_days", "part")
        .agg(F.bitmap_count(F.bitmap_or_agg("users")).alias("n"))
        .groupBy("event_day", "window_days")
        .agg(F.sum("n").alias("active_users"))
    )
    # A row per date and window: as small as the calendar, whatever the number of users.
    return dates.select("event_day", lengths).join(counted, ["event_day", "window_days"], "left").select(
        "event_day", "window_days", F.coalesce("active_users", F.lit(0)).alias("active_users")
    )
