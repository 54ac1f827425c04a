"""Daily report runs: yesterday's KPIs, the summary text and the seven-day series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import kpis, notifications
from feedpulse.plans.clock import resolve_as_of
from feedpulse.sources.logs import feed_from_dir, messages_from_dir


def daily_kpis(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Yesterday's DAU, views, likes and CTR percentage (one row)."""
    return kpis.daily_kpis(feed_from_dir(spark, data_dir), resolve_as_of(spark, as_of))


def daily_kpis_approx(spark: SparkSession, data_dir: str, as_of=None, lg_k: int = 14) -> DataFrame:
    """As :func:`daily_kpis` with an HLL-sketch estimate of DAU."""
    return kpis.daily_kpis(feed_from_dir(spark, data_dir), resolve_as_of(spark, as_of), approx=True, lg_k=lg_k)


def daily_report_message(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Yesterday's four-line summary text."""
    return notifications.report_text(daily_kpis(spark, data_dir, as_of))


def weekly_dau(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return kpis.weekly_dau(feed_from_dir(spark, data_dir), resolve_as_of(spark, as_of)).orderBy("event_day")


def weekly_dau_approx(spark: SparkSession, data_dir: str, as_of=None, lg_k: int = 14) -> DataFrame:
    return kpis.weekly_dau(feed_from_dir(spark, data_dir), resolve_as_of(spark, as_of), approx=True, lg_k=lg_k)


def weekly_views(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return kpis.weekly_views(feed_from_dir(spark, data_dir), resolve_as_of(spark, as_of)).orderBy("event_day")


def weekly_likes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return kpis.weekly_likes(feed_from_dir(spark, data_dir), resolve_as_of(spark, as_of)).orderBy("event_day")


def weekly_ctr(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return kpis.weekly_ctr(feed_from_dir(spark, data_dir), resolve_as_of(spark, as_of)).orderBy("event_day")


def weekly_chart_series(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return kpis.weekly_chart_series(feed_from_dir(spark, data_dir), resolve_as_of(spark, as_of))


def daily_kpis_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary for every date of the feed log, in one aggregate."""
    return kpis.kpis_by_day(feed_from_dir(spark, data_dir))


def weekly_active_users(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """WAU over the last seven complete days, average DAU and stickiness (DAU/WAU)."""
    return kpis.weekly_active_users(feed_from_dir(spark, data_dir), resolve_as_of(spark, as_of))


def messenger_daily_kpis(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Yesterday's senders, receivers, messages and messages per sender."""
    return kpis.messenger_daily_kpis(messages_from_dir(spark, data_dir), resolve_as_of(spark, as_of))
