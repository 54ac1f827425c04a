"""Anomaly runs: the 15-minute series, verdicts, outbox texts, backtests and fences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.functions.timeframe import lookback_frame, midnight, parse_as_of, run_date
from feedpulse.operators import anomaly, breakdown, notifications, series
from feedpulse.plans.clock import resolve_as_of
from feedpulse.session import checkpointed
from feedpulse.sources.logs import feed_from_dir, messages_from_dir, rules_from_dir


def _logs(spark, data_dir, metrics):
    feed = feed_from_dir(spark, data_dir) if any(m in series.FEED_METRICS for m in metrics) else None
    messages = messages_from_dir(spark, data_dir) if any(m in series.MESSAGE_METRICS for m in metrics) else None
    return feed, messages


def lookback_series(spark: SparkSession, data_dir: str, as_of=None, metrics=series.METRICS) -> DataFrame:
    """The long series of ``metrics`` over the alert lookback of ``as_of``."""
    frame = lookback_frame(resolve_as_of(spark, as_of))
    feed, messages = _logs(spark, data_dir, metrics)
    return series.metric_series(feed, messages, frame, metrics)


def metric_series_long(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """All six series of the lookback, ordered by metric and bucket (at most 6 x 96 x 9 rows)."""
    return lookback_series(spark, data_dir, as_of).orderBy("metric", "ts")


def _one(spark, data_dir, as_of, metric) -> DataFrame:
    return series.one_series(lookback_series(spark, data_dir, as_of, (metric,)), metric).orderBy("ts")


def series_feed_users(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _one(spark, data_dir, as_of, "feed_users")


def series_message_users(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _one(spark, data_dir, as_of, "message_users")


def series_views(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _one(spark, data_dir, as_of, "views")


def series_likes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _one(spark, data_dir, as_of, "likes")


def series_ctr(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _one(spark, data_dir, as_of, "ctr")


def series_messages(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _one(spark, data_dir, as_of, "messages")


def metric_series_filled(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The six series on the complete bucket grid of the lookback; empty buckets are 0."""
    as_of = resolve_as_of(spark, as_of)
    return series.filled_series(lookback_series(spark, data_dir, as_of), spark, lookback_frame(as_of))


def series_users_approx(spark: SparkSession, data_dir: str, as_of=None, lg_k: int = 14) -> DataFrame:
    frame = lookback_frame(resolve_as_of(spark, as_of))
    return series.users_approx(feed_from_dir(spark, data_dir), messages_from_dir(spark, data_dir), frame, lg_k=lg_k)


def _single_alert(spark, data_dir, as_of, metric) -> DataFrame:
    long = lookback_series(spark, data_dir, as_of, (metric,))
    return anomaly.judge_latest(long, anomaly.default_rules(spark, (metric,)))


def alert_feed_users(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _single_alert(spark, data_dir, as_of, "feed_users")


def alert_message_users(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _single_alert(spark, data_dir, as_of, "message_users")


def alert_views(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _single_alert(spark, data_dir, as_of, "views")


def alert_likes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _single_alert(spark, data_dir, as_of, "likes")


def alert_ctr(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _single_alert(spark, data_dir, as_of, "ctr")


def alert_messages(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return _single_alert(spark, data_dir, as_of, "messages")


def alert_scan(spark: SparkSession, data_dir: str, as_of=None, min_history: int = 1) -> DataFrame:
    """Verdicts of every rule's metric on its latest bucket of the lookback."""
    rules = rules_from_dir(spark, data_dir)
    return anomaly.judge_latest(lookback_series(spark, data_dir, as_of), rules, min_history=min_history)


def alert_scan_min_history(spark: SparkSession, data_dir: str, as_of=None, min_history: int = 3) -> DataFrame:
    """:func:`alert_scan` that stays silent until a history has ``min_history`` points."""
    return alert_scan(spark, data_dir, as_of, min_history=min_history)


def alert_scan_fill_gaps(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Verdicts on the last grid bucket, empty buckets judged as zero."""
    rules = rules_from_dir(spark, data_dir)
    return anomaly.judge_latest(metric_series_filled(spark, data_dir, as_of), rules)


def alert_outbox(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The alert and link texts of every anomalous verdict of one check."""
    rules = rules_from_dir(spark, data_dir)
    return notifications.alert_outbox(alert_scan(spark, data_dir, as_of), rules)


def full_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.metric_series(feed_from_dir(spark, data_dir), messages_from_dir(spark, data_dir))


def alert_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bucket of the whole logs judged against its slot on the 8 preceding dates."""
    return anomaly.judge_every_bucket(full_series(spark, data_dir), rules_from_dir(spark, data_dir))


def alert_multiplier_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric and candidate multiplier: buckets the backtest would flag, to tune the rules."""
    return anomaly.multiplier_sweep(full_series(spark, data_dir), rules_from_dir(spark, data_dir))


def alert_backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per metric and date: buckets, judged buckets, low and high anomalies, worst deviation."""
    bt = alert_backtest(spark, data_dir)
    return bt.groupBy("metric", F.to_date("ts").alias("event_day")).agg(
        F.count(F.lit(1)).cast("long").alias("n_buckets"),
        F.count_if((F.col("n_history") > 0) & F.col("value").isNotNull()).cast("long").alias("n_judged"),
        F.count_if(F.col("direction") == "low").cast("long").alias("n_low"),
        F.count_if(F.col("direction") == "high").cast("long").alias("n_high"),
        F.max("deviation").alias("max_deviation"),
    )


def anomaly_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every anomaly of the backtest per gender, age, system and city, against the segment's usual value."""
    long = checkpointed(full_series(spark, data_dir))  # one row per metric and bucket
    anomalies = anomaly.judge_every_bucket(long, rules_from_dir(spark, data_dir)).where("is_anomaly")
    feed, messages = feed_from_dir(spark, data_dir), messages_from_dir(spark, data_dir)
    return breakdown.explain_anomalies(checkpointed(anomalies), long, feed, messages)


def alert_thresholds(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Today's fences for every rule's metric and each of the 96 slots."""
    as_of = resolve_as_of(spark, as_of)
    today = midnight(run_date(as_of))
    frame = (today - dt.timedelta(days=anomaly.HISTORY_DAYS), today)
    rules = rules_from_dir(spark, data_dir)
    long = series.metric_series(feed_from_dir(spark, data_dir), messages_from_dir(spark, data_dir), frame)
    return anomaly.thresholds(long, rules)


def replay_as_ofs(day) -> list[dt.datetime]:
    """The 96 check times of a day: 00:15, 00:30, ..., 24:00."""
    start = midnight(parse_as_of(day).date())
    return [start + dt.timedelta(minutes=15 * (i + 1)) for i in range(96)]
