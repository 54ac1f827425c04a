"""The six monitored 15-minute series.

One scan and one bucket aggregate per log computes every metric of that log, then the
buckets are unpivoted into the long form ``(metric, ts, date, hm, value)``. Each
metric keeps its own buckets (gaps are not zeros):

* ``feed_users``, ``ctr``: every bucket with a feed row; ``ctr`` is NULL without views.
* ``views`` / ``likes``: buckets holding a row of that action; only rows with a user count.
* ``message_users``, ``messages``: every bucket with a message row.

The time frame is applied to the raw ``time`` column (pushed into the scan); because
both frame bounds sit on bucket boundaries this equals filtering on the bucket start.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import bucket_start, rounded_ratio_sql, slot_label, slot_sql
from feedpulse.functions.timeframe import BUCKET_MINUTES, sql_ts, within

FEED_METRICS = ("feed_users", "views", "likes", "ctr")
MESSAGE_METRICS = ("message_users", "messages")
METRICS = ("feed_users", "message_users", "views", "likes", "ctr", "messages")
ACTIONS = {"views": "view", "likes": "like"}


def _framed(log: DataFrame, frame) -> DataFrame:
    return log if frame is None else within(log, frame)


def _users(approx: bool, lg_k: int) -> Column:
    """Exact distinct users, or a DataSketches HLL estimate (exact for small sets)."""
    users = f"hll_sketch_estimate(hll_sketch_agg(user_id, {int(lg_k)}))" if approx else "count(DISTINCT user_id)"
    return F.expr(f"CAST({users} AS BIGINT) AS users")


def _bucketed(log: DataFrame, frame, columns: str) -> DataFrame:
    return _framed(log, frame).select(bucket_start("time").alias("ts"), *columns.split())


def feed_buckets(
    feed: DataFrame, frame=None, *, metrics=FEED_METRICS, approx: bool = False, lg_k: int = 14
) -> DataFrame:
    """Per feed bucket: distinct users, view/like rows and view/like rows with a user.

    Users are only counted where ``metrics`` asks for them: a distinct count shuffles a row
    per bucket and user, the other counts a row per bucket. For views or likes alone, only
    rows of that action are read.
    """
    rows = _bucketed(feed, frame, "user_id action")
    if set(metrics) <= set(ACTIONS):
        rows = rows.where(F.col("action").isin(*(ACTIONS[m] for m in metrics)))
    return (
        rows.groupBy("ts")
        .agg(
            *([_users(approx, lg_k)] if "feed_users" in metrics else []),
            F.expr("count_if(coalesce(action = 'view', false)) AS view_rows"),
            F.expr("count(CASE WHEN action = 'view' THEN user_id END) AS views"),
            F.expr("count_if(coalesce(action = 'like', false)) AS like_rows"),
            F.expr("count(CASE WHEN action = 'like' THEN user_id END) AS likes"),
        )
    )


def message_buckets(
    messages: DataFrame, frame=None, *, metrics=MESSAGE_METRICS, approx: bool = False, lg_k: int = 14
) -> DataFrame:
    """Per message bucket: distinct senders (if ``metrics`` asks for them) and messages with a sender."""
    return (
        _bucketed(messages, frame, "user_id")
        .groupBy("ts")
        .agg(*([_users(approx, lg_k)] if "message_users" in metrics else []), F.expr("count(user_id) AS messages"))
    )


# Per metric: its value from the bucket aggregate and whether the bucket belongs to
# its series (views and likes only where a row of that action exists).
FEED_POINTS = (
    ("feed_users", "users", "true"),
    ("views", "views", "view_rows > 0"),
    ("likes", "likes", "like_rows > 0"),
    ("ctr", rounded_ratio_sql("likes", "views"), "true"),
)
MESSAGE_POINTS = (("message_users", "users", "true"), ("messages", "messages", "true"))


def _points_expr(points) -> str:
    structs = ", ".join(
        f"named_struct('metric', '{m}', 'value', CAST({v} AS DOUBLE), 'present', {p})" for m, v, p in points
    )
    return f"explode(array({structs})) AS p"


def feed_points(buckets: DataFrame, metrics=FEED_METRICS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Unpivot feed buckets into the feed metrics asked for, each with its own buckets.

    ``keep`` names further bucket columns carried onto every point.
    """
    return _long(buckets, FEED_POINTS, metrics, keep)


def message_points(buckets: DataFrame, metrics=MESSAGE_METRICS, keep: tuple[str, ...] = ()) -> DataFrame:
    return _long(buckets, MESSAGE_POINTS, metrics, keep)


def _long(buckets: DataFrame, points, metrics, keep) -> DataFrame:
    return (
        buckets.selectExpr("ts", *keep, _points_expr([p for p in points if p[0] in metrics]))
        .where("p.present")
        .selectExpr("p.metric AS metric", "ts", "to_date(ts) AS date", f"{slot_sql('ts')} AS hm", "p.value AS value", *keep)
    )


def metric_series(feed: DataFrame | None, messages: DataFrame | None, frame=None, metrics=METRICS) -> DataFrame:
    """The series of ``metrics`` in long form over ``frame`` (or the whole logs when None)."""
    parts = []
    if feed is not None:
        wanted = [m for m in FEED_METRICS if m in metrics]
        parts.append(feed_points(feed_buckets(feed, frame, metrics=wanted), wanted))
    if messages is not None:
        wanted = [m for m in MESSAGE_METRICS if m in metrics]
        parts.append(message_points(message_buckets(messages, frame, metrics=wanted), wanted))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def one_series(long: DataFrame, metric: str) -> DataFrame:
    """A single metric's rows ``(ts, date, hm, value)``; counts come back as bigint."""
    rows = long.where(F.col("metric") == metric)
    value = F.col("value") if metric == "ctr" else F.col("value").cast("long")
    return rows.select("ts", "date", "hm", value.alias("value"))


def users_approx(feed: DataFrame, messages: DataFrame, frame=None, *, lg_k: int = 14) -> DataFrame:
    """Approximate distinct feed users and senders per bucket (HLL sketches)."""
    f = feed_buckets(feed, frame, approx=True, lg_k=lg_k).select(F.lit("feed_users").alias("metric"), "ts", "users")
    m = message_buckets(messages, frame, approx=True, lg_k=lg_k).select(F.lit("message_users").alias("metric"), "ts", "users")
    return f.unionByName(m).select(
        "metric", "ts", F.to_date("ts").alias("date"), slot_label("ts").alias("hm"), F.col("users").alias("value")
    )


def grid(spark, frame, metrics=METRICS, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Every bucket start in ``[frame start, frame end)`` for each metric.

    Its size is fixed by the frame length and bucket width, not by the data.
    """
    start, end = frame
    last = end - dt.timedelta(minutes=minutes)
    if last < start:
        return spark.createDataFrame([], "metric string, ts timestamp_ntz")
    names = ", ".join(f"'{m}'" for m in metrics)
    starts = (
        f"sequence(TIMESTAMP_NTZ '{sql_ts(start)}', TIMESTAMP_NTZ '{sql_ts(last)}', INTERVAL {int(minutes)} MINUTES)"
    )
    return spark.range(1).selectExpr(f"explode(array({names})) AS metric").selectExpr("metric", f"explode({starts}) AS ts")


def filled_series(long: DataFrame, spark, frame, metrics=METRICS) -> DataFrame:
    """The series on the complete bucket grid: missing count buckets become 0.

    A missing ``ctr`` bucket has no feed rows, hence no views, and stays NULL.
    """
    g = F.broadcast(grid(spark, frame, metrics))
    joined = g.join(long.select("metric", "ts", "value"), ["metric", "ts"], "left")
    return joined.selectExpr(
        "metric",
        "ts",
        "to_date(ts) AS date",
        f"{slot_sql('ts')} AS hm",
        "CASE WHEN metric = 'ctr' THEN value ELSE coalesce(value, 0.0) END AS value",
    )
