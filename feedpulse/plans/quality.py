"""Data-quality runs over both raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.functions.timeframe import DAY_COLUMN, within_days
from feedpulse.operators import quality
from feedpulse.sources.logs import feed_from_dir, messages_from_dir


def user_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with more than one attribute set in a day, per log."""
    feed = quality.attribute_conflicts(feed_from_dir(spark, data_dir), "feed")
    messages = quality.attribute_conflicts(messages_from_dir(spark, data_dir), "message")
    return feed.unionByName(messages)


def log_quality_daily(spark: SparkSession, data_dir: str, days=None) -> DataFrame:
    """Rows, repeats, NULL users, unusable rows and late arrivals per log and date.

    Counting repeats exactly shuffles every row once (grouped by all columns), so a
    daily run should pass ``days`` (the new dates) rather than rescan the whole log.
    """
    feed, messages = feed_from_dir(spark, data_dir), messages_from_dir(spark, data_dir)
    if days is not None:
        feed, messages = within_days(feed, days), within_days(messages, days)
    f = quality.daily_quality(feed.drop(DAY_COLUMN), "feed", quality.FEED_INVALID)
    m = quality.daily_quality(messages.drop(DAY_COLUMN), "message", quality.MESSAGE_INVALID)
    return f.unionByName(m)
