"""Bucket counts that follow the logs as rows arrive, for several check times at once.

A check sees the rows received before it. Rows are added up by bucket and by the first check
that sees them; the state at a check is the sum of all changes up to it. A late row therefore
changes its own bucket from the next check on, and no earlier check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.columns import bucket_start
from feedpulse.functions.timeframe import BUCKET_MINUTES, LOOKBACK_DAYS, sql_ts
from feedpulse.operators.series import feed_points, message_points

COUNTS = ("users", "view_rows", "views", "like_rows", "likes", "messages")


def _array(checks: list[dt.datetime]) -> str:
    return "array(" + ", ".join(f"TIMESTAMP_NTZ '{sql_ts(c)}'" for c in checks) + ")"


def arrived_by_user(feed: DataFrame, messages: DataFrame, checks: list[dt.datetime]) -> DataFrame:
    """The rows of both logs per ``log``, bucket ``ts``, ``user_id`` and first ``check`` that sees them."""
    parts = [
        rows.select(F.lit(log).alias("log"), bucket_start("time").alias("ts"), "user_id", action.alias("action"), "received_at")
        for log, rows, action in (("feed", feed, F.col("action")), ("message", messages, F.lit(None).cast("string")))
    ]
    seen_by = f"array_min(filter({_array(checks)}, c -> c > received_at)) AS check"
    return (
        parts[0]
        .unionByName(parts[1])
        .selectExpr("log", "ts", "user_id", "action", seen_by)
        .groupBy("log", "ts", "user_id", "check")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(coalesce(action = 'view', false)) AS view_rows"),
            F.expr("count_if(coalesce(action = 'like', false)) AS like_rows"),
        )
    )


def new_users(arrived: DataFrame, stored: DataFrame) -> DataFrame:
    """``log, ts, user_id, check``: users that a bucket did not have before, with their first check."""
    first = arrived.where("user_id IS NOT NULL").groupBy("log", "ts", "user_id").agg(F.min("check").alias("check"))
    return first.join(stored.select("log", "ts", "user_id"), ["log", "ts", "user_id"], "left_anti")


def buckets_at_checks(before: DataFrame, arrived: DataFrame, users: DataFrame, checks: list[dt.datetime]) -> DataFrame:
    """``log, ts, as_of`` and the counts of every bucket that has rows, as each check sees them.

    ``before`` holds the counts that were stored before the first check. The result has a row
    per bucket and check, whatever the size of the logs.
    """
    of_users = "CASE WHEN user_id IS NOT NULL THEN {} ELSE 0 END"
    rows = arrived.groupBy("log", "ts", "check").agg(
        *[F.sum(c).alias(c) for c in ("view_rows", "like_rows")],
        F.expr(f"sum({of_users.format('view_rows')}) AS views"),
        F.expr(f"sum({of_users.format('like_rows')}) AS likes"),
        F.expr(f"sum(CASE WHEN log = 'message' THEN {of_users.format('n')} ELSE 0 END) AS messages"),
    )
    changes = (
        before.withColumn("check", F.expr(f"TIMESTAMP_NTZ '{sql_ts(checks[0])}'"))
        .unionByName(rows, allowMissingColumns=True)
        .unionByName(users.groupBy("log", "ts", "check").agg(F.count("*").alias("users")), allowMissingColumns=True)
    )
    return (
        changes.selectExpr("log", "ts", *COUNTS, f"explode(filter({_array(checks)}, c -> c >= check)) AS as_of")
        .groupBy("log", "ts", "as_of")
        .agg(*[F.expr(f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}") for c in COUNTS])
    )


def series_at_checks(buckets: DataFrame) -> DataFrame:
    """The six series in long form, each ``as_of`` with the closed buckets of its own lookback."""
    closed = buckets.where(
        f"to_date(ts) >= date_sub(to_date(as_of), {LOOKBACK_DAYS}) AND ts + INTERVAL {BUCKET_MINUTES} MINUTES <= as_of"
    )
    feed = feed_points(closed.where("log = 'feed'"), keep=("as_of",))
    return feed.unionByName(message_points(closed.where("log = 'message'"), keep=("as_of",)))
