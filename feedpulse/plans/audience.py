"""Audience runs: active users, visits, profiles, retention, growth, return forecast and the engagement of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedpulse.functions.timeframe import run_date
from feedpulse.operators import active_days, audience, forecast, posts, profiles, sessions
from feedpulse.plans.clock import resolve_as_of
from feedpulse.session import run_folder
from feedpulse.sources.logs import feed_from_dir, messages_from_dir
from feedpulse.sources.tables import read_days, replace_days

USER_SETS = "event_day date, part bigint, users binary"


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each first active day come back, by days since."""
    return audience.retention(feed_from_dir(spark, data_dir), messages_from_dir(spark, data_dir))


def audience_growth_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly users by product, and how many are new, stayed, returned or left."""
    return audience.weekly_growth(feed_from_dir(spark, data_dir), messages_from_dir(spark, data_dir))


def weekly_post_engagement(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Reach and engagement of every post over the last seven complete days."""
    return posts.weekly_engagement(feed_from_dir(spark, data_dir), resolve_as_of(spark, as_of))


def rolling_active_users(
    spark: SparkSession, data_dir: str, windows: tuple[int, ...] = active_days.WINDOWS, *, store: str | None = None
) -> DataFrame:
    """Exact active feed users of every date's last day, week and four weeks.

    Stores each day's users at ``store`` and answers all windows from there. A daily schedule
    passes a log with the rows of the days that changed to :func:`store_active_days` instead.
    """
    store = store or f"{run_folder(spark, 'active_users')}/days"
    store_active_days(feed_from_dir(spark, data_dir), store)
    return active_days.rolling_users(read_active_days(spark, store), windows)


def store_active_days(feed: DataFrame, store: str) -> None:
    """Store the users of each day that ``feed`` has rows of, in place of what was stored for it."""
    replace_days(active_days.daily_user_sets(feed), store, "event_day")


def read_active_days(spark: SparkSession, store: str) -> DataFrame:
    return read_days(spark, store, T.StructType.fromDDL(USER_SETS))


def user_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = sessions.GAP_MINUTES) -> DataFrame:
    """Every visit to the app: when it began and ended, and what the user did."""
    return sessions.user_sessions(feed_from_dir(spark, data_dir), messages_from_dir(spark, data_dir), gap_minutes)


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's gender, age, system and city, with the dates from and to which they held."""
    return profiles.profile_history(feed_from_dir(spark, data_dir), messages_from_dir(spark, data_dir))


def user_return_forecast(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The chance that each user of the past week comes back in the next one."""
    today = run_date(resolve_as_of(spark, as_of))
    return forecast.return_chances(feed_from_dir(spark, data_dir), messages_from_dir(spark, data_dir), today)
