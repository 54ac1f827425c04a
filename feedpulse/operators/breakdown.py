"""What moved behind an anomaly: each metric counted per gender, age, system and city.

Every anomaly is compared with its own history: the buckets of the same time of day that its
fences came from. Only rows of the log in one of these buckets are read on, and they are added
up per bucket, user and attribute set before they are counted once for each dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import bucket_start
from feedpulse.operators.anomaly import HISTORY_DAYS
from feedpulse.operators.series import FEED_METRICS, FEED_POINTS, MESSAGE_POINTS
from feedpulse.operators.slices import dimension_value

DIMENSIONS = ("gender", "age", "os", "city")


def anomaly_buckets(anomalies: DataFrame, series: DataFrame, days: int = HISTORY_DAYS) -> DataFrame:
    """``metric, ts, bucket`` for each anomaly's own bucket and every bucket of its history."""
    past = series.where("value IS NOT NULL").select("metric", "hm", F.col("ts").alias("bucket"))
    same_slot = anomalies.select("metric", "ts").join(series.select("metric", "ts", "hm"), ["metric", "ts"]).join(past, ["metric", "hm"])
    return same_slot.where(
        f"bucket = ts OR to_date(bucket) BETWEEN date_sub(to_date(ts), {days}) AND date_sub(to_date(ts), 1)"
    ).select("metric", "ts", "bucket")


def segment_counts(log: DataFrame, buckets: DataFrame, points) -> DataFrame:
    """``bucket, dimension, segment, metric, figure``: the metrics of ``points`` over each segment's rows.

    ``buckets`` (at most 96 a day of the log) names the buckets wanted.
    """
    action = "action" if "action" in log.columns else "CAST(NULL AS STRING)"
    rows = log.select(bucket_start("time").alias("bucket"), "user_id", F.expr(f"{action} AS action"), *DIMENSIONS)
    by_user = (
        rows.join(F.broadcast(buckets.select("bucket").distinct()), "bucket", "left_semi")
        .groupBy("bucket", "user_id", *DIMENSIONS)
        .agg(
            F.expr("count(user_id) AS n"),
            F.expr("count(CASE WHEN action = 'view' THEN user_id END) AS views"),
            F.expr("count(CASE WHEN action = 'like' THEN user_id END) AS likes"),
        )
    )
    values = ", ".join(f"named_struct('dimension', '{d}', 'segment', {dimension_value(d)})" for d in DIMENSIONS)
    counted = (
        by_user.selectExpr("bucket", "user_id", "n", "views", "likes", f"explode(array({values})) AS d")
        .groupBy("bucket", "d.dimension", "d.segment")
        .agg(
            F.expr("count(DISTINCT user_id) AS users"),
            F.expr("sum(n) AS messages"),
            F.expr("sum(views) AS views"),
            F.expr("sum(likes) AS likes"),
        )
    )
    figures = ", ".join(f"'{metric}', CAST({value} AS DOUBLE)" for metric, value, _ in points)
    return counted.selectExpr("bucket", "dimension", "segment", f"explode(map({figures})) AS (metric, figure)")


def explain_anomalies(anomalies: DataFrame, series: DataFrame, feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per anomaly, dimension and segment: ``value`` now, ``usual`` before, and the ``change``.

    ``anomalies`` are verdicts, ``series`` the long series they were judged on. A segment is any
    value, null included, on a row of the metric's log in the anomaly's buckets. Where a segment
    has no rows its counts are 0, also in the median over the history; a ratio is null there and
    stays out of the median.
    """
    buckets = anomaly_buckets(anomalies, series)
    counts = None
    for log, points in ((feed, FEED_POINTS), (messages, MESSAGE_POINTS)):
        is_feed = F.col("metric").isin(*FEED_METRICS)
        of_log = segment_counts(log, buckets.where(is_feed if points is FEED_POINTS else ~is_feed), points)
        counts = of_log if counts is None else counts.unionByName(of_log)
    sizes = buckets.groupBy("metric", "ts").agg(F.count_if(F.col("bucket") != F.col("ts")).cast("int").alias("n_history"))
    found = (
        buckets.join(counts, ["metric", "bucket"])
        .groupBy("metric", "ts", "dimension", "segment")
        .agg(
            F.expr("max(CASE WHEN bucket = ts THEN figure END) AS value"),
            F.expr("collect_list(CASE WHEN bucket <> ts THEN figure END) AS known"),
        )
        .join(sizes, ["metric", "ts"])
    )
    # At most eight values each; buckets without rows of the segment count as 0.
    history = "array_sort(concat(known, CASE WHEN metric = 'ctr' THEN array() ELSE array_repeat(0.0D, n_history - size(known)) END))"
    middle = "(history[(size(history) - 1) div 2] + history[size(history) div 2]) / 2"
    return (
        found.selectExpr(
            "metric", "ts", "dimension", "segment", "CASE WHEN metric = 'ctr' THEN value ELSE coalesce(value, 0.0D) END AS value",
            f"{history} AS history",
        )
        .selectExpr("metric", "ts", "dimension", "segment", "value", f"CASE WHEN size(history) > 0 THEN {middle} END AS usual")
        .selectExpr("*", "round(value - usual, 3) AS change")
    )
