"""How likely users are to come back next week, learned from how earlier weeks went on.

Users who were active last week are described by three traits: their active days in that week, the
days since the latest one, and their active days in the week before. For users with the same traits
in earlier weeks it is known who came back. Their share is the forecast; groups with few examples
lean on the share of all users with as many active days, and that on the share of all users.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.timeframe import date_lit, midnight, within

WEEK = 7
TRAITS = ("days", "since", "days_before")
PRIOR_EXAMPLES = 20  # how many examples the wider group's share weighs
PAST_WEEKS = 8


def _week_rows(active: DataFrame, today: dt.date, weeks: int) -> DataFrame:
    """``user_id``, ``week`` (0 for the one before ``today``, 1 before that), active ``days`` and days ``since``."""
    ago = F.date_diff(date_lit(today), "day") - 1
    return (
        active.select("user_id", F.floor(ago / WEEK).cast("int").alias("week"), (ago % WEEK).alias("ago"))
        .where(F.col("week") < weeks)
        .groupBy("user_id", "week")
        .agg(F.count("*").alias("days"), F.min("ago").alias("since"))
    )


def return_chances(feed: DataFrame, messages: DataFrame, today: dt.date, past_weeks: int = PAST_WEEKS) -> DataFrame:
    """``user_id, p_return`` of every user active in the seven days before ``today``.

    Only rows before ``today`` are read, of at most ``past_weeks`` weeks. Without an earlier week to
    learn from, everyone gets one half.
    """
    frame = midnight(today - dt.timedelta(days=WEEK * past_weeks)), midnight(today)
    days = [within(log, frame).select("user_id", F.to_date("time").alias("day")) for log in (feed, messages)]
    active = days[0].unionByName(days[1]).where("user_id IS NOT NULL").distinct()
    weeks = _week_rows(active, today, past_weeks)
    # Each week with the one before it and the one after it, which tells who came back.
    known = F.map_from_entries(F.collect_list(F.struct("week", F.struct("days", "since"))))
    users = weeks.groupBy("user_id").agg(known.alias("weeks"))
    traits = users.select("user_id", "weeks", F.explode("weeks").alias("week", "now")).select(
        "user_id",
        "week",
        "now.*",
        F.coalesce(F.try_element_at("weeks", F.col("week") + 1)["days"], F.lit(0)).alias("days_before"),
        F.try_element_at("weeks", F.col("week") - 1).isNotNull().alias("returned"),
    )
    shares = _shares(traits.where("week > 0"))
    # At most 7 x 7 x 8 groups of traits, however many users.
    return (
        traits.where("week = 0").join(F.broadcast(_shares(traits)), list(TRAITS)).select("user_id", "p_return")
    )


def _shares(traits: DataFrame) -> DataFrame:
    """The share of users of earlier weeks that returned (``p_return``), for every group of traits."""

    def leaning(returned: Column, n: Column, wider: str) -> Column:
        return (returned + PRIOR_EXAMPLES * F.col(wider)) / (n + PRIOR_EXAMPLES)

    groups = traits.groupBy(*TRAITS).agg(
        F.count_if(F.col("week") > 0).alias("n"), F.count_if((F.col("week") > 0) & F.col("returned")).alias("back")
    )
    everyone, same_days = Window.partitionBy(), Window.partitionBy("days")
    return (
        groups.withColumn("p_all", F.coalesce(F.try_divide(F.sum("back").over(everyone), F.sum("n").over(everyone)), F.lit(0.5)))
        .withColumn("p_days", leaning(F.sum("back").over(same_days), F.sum("n").over(same_days), "p_all"))
        .select(*TRAITS, leaning(F.col("back"), F.col("n"), "p_days").alias("p_return"))
    )
