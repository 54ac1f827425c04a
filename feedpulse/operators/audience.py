"""Who uses the app over time: retention of first-day cohorts, and weekly growth.

A user is active on a date with any feed row or sent message of theirs; receiving a message
is no activity. Events are first reduced to one row per user and period, combined before the
shuffle, so an account with a tenth of all events weighs as much as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _active(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """``user_id``, ``day`` and ``in_feed`` of every event with a user."""
    logs = [log.selectExpr("user_id", "to_date(time) AS day", f"{flag} AS in_feed") for log, flag in ((feed, "true"), (messages, "false"))]
    return logs[0].unionByName(logs[1]).where("user_id IS NOT NULL")


def retention(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """How many users of each first active day are active ``day_n`` days later.

    One row per ``cohort_day`` and ``day_n`` with an active user; ``retention`` is their share
    of the cohort, not rounded.
    """
    days = _active(feed, messages).select("user_id", "day").distinct()
    first = F.min("day").over(Window.partitionBy("user_id"))
    counts = (
        days.select(first.alias("cohort_day"), "day")
        .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_n"))
        .agg(F.count("*").alias("active_users"))
    )
    size = F.max(F.when(F.col("day_n") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_day"))
    return counts.withColumn("cohort_size", size).selectExpr(
        "cohort_day", "day_n", "cohort_size", "active_users", "active_users / cohort_size AS retention"
    )


def weekly_growth(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Users of each week (Monday to Sunday) by product, and how they came and went.

    Every user of a week is new, stayed from the week before, or returned after a break;
    ``left_users`` were active the week before only.
    """
    weeks = (
        _active(feed, messages)
        .groupBy("user_id", F.trunc("day", "week").alias("week_start"))
        .agg(F.bool_or("in_feed").alias("feed"), F.bool_or(~F.col("in_feed")).alias("messenger"))
    )
    before = F.lag("week_start").over(Window.partitionBy("user_id").orderBy("week_start"))
    totals = (
        weeks.withColumn("gap", F.date_diff("week_start", before))
        .groupBy("week_start")
        .agg(
            F.count("*").alias("users"),
            F.expr("count_if(feed AND NOT messenger) AS feed_only"),
            F.expr("count_if(messenger AND NOT feed) AS messenger_only"),
            F.expr("count_if(feed AND messenger) AS both_products"),
            F.expr("count_if(gap IS NULL) AS new_users"),
            F.expr("count_if(gap = 7) AS stayed_users"),
            F.expr("count_if(gap > 7) AS returned_users"),
        )
    )
    # One row per week is left, so a window over all of them is small.
    week_before = Window.orderBy(F.unix_date("week_start")).rangeBetween(-7, -7)
    return totals.withColumn("left_users", F.coalesce(F.sum("users").over(week_before), F.lit(0)) - F.col("stayed_users"))
