"""Daily ETL runs: per-user activity and its age, gender and OS slices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.functions.timeframe import yesterday
from feedpulse.operators import activity, slices
from feedpulse.plans.clock import resolve_as_of
from feedpulse.sources.logs import feed_from_dir, messages_from_dir


def user_feed_activity(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return activity.user_feed_activity(feed_from_dir(spark, data_dir), resolve_as_of(spark, as_of))


def user_messages_sent(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return activity.user_messages_sent(messages_from_dir(spark, data_dir), resolve_as_of(spark, as_of))


def user_messages_received(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return activity.user_messages_received(messages_from_dir(spark, data_dir), resolve_as_of(spark, as_of))


def user_messages_received_distinct_senders(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return activity.user_messages_received(
        messages_from_dir(spark, data_dir), resolve_as_of(spark, as_of), distinct_senders=True
    )


def user_message_activity(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return activity.user_message_activity(messages_from_dir(spark, data_dir), resolve_as_of(spark, as_of))


def _activity(spark, data_dir, as_of, **options) -> DataFrame:
    return activity.user_activity(feed_from_dir(spark, data_dir), messages_from_dir(spark, data_dir), as_of, **options)


def user_activity(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _activity(spark, data_dir, resolve_as_of(spark, as_of))


def user_activity_keep_receivers(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _activity(spark, data_dir, resolve_as_of(spark, as_of), keep_receivers=True)


def user_activity_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-day activity for every date of either log, in one pass."""
    return _activity(spark, data_dir, None)


def slice_by_age(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return slices.slice_by(user_activity(spark, data_dir, as_of), "age")


def slice_by_gender(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return slices.slice_by(user_activity(spark, data_dir, as_of), "gender")


def slice_by_os(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return slices.slice_by(user_activity(spark, data_dir, as_of), "os")


def daily_slices_with_dimension(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return slices.slices(user_activity(spark, data_dir, as_of))


def daily_slices(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The three slices in one table, the day as ISO text, as the ETL stores them."""
    return slices.as_iso_text(daily_slices_with_dimension(spark, data_dir, as_of))


def stored_slices(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Yesterday's slices in the typed layout of the slice table."""
    return slices.as_stored(daily_slices_with_dimension(spark, data_dir, as_of))


def daily_slices_corrected(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Slices with distinct senders as users received, receivers kept and the dimension named."""
    act = _activity(spark, data_dir, resolve_as_of(spark, as_of), distinct_senders=True, keep_receivers=True)
    return slices.slices(act)


def daily_slices_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored slice table for every date of either log, as one job."""
    return slices.as_stored(slices.slices(user_activity_all_days(spark, data_dir)))


def slice_totals_check(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Totals per dimension of yesterday's slices and the user-day rows each leaves out."""
    as_of = resolve_as_of(spark, as_of)
    return slices.totals_check(user_activity(spark, data_dir, as_of), yesterday(as_of))
