"""Visits to the app: a user's events with no longer break than the gap between them.

The break before an event decides whether a visit begins. Events of one user in the same stretch
of the clock, no longer than the gap, always belong together, so breaks are only looked for
between such stretches. A user has at most one row per stretch there, however many events, and an
account with a large part of all events stays as light as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.columns import count_where
from feedpulse.functions.timeframe import wall_clock_instant

GAP_MINUTES = 30


def user_sessions(feed: DataFrame, messages: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per visit: its first and last event, and what the user did.

    Feed rows and sent messages with a user are events; one exactly ``gap_minutes`` after the last
    still belongs to the same visit. ``posts`` counts distinct posts.
    """
    stretch = f"unix_micros({wall_clock_instant('time')}) DIV {gap_minutes * 60_000_000} AS stretch"
    events = feed.selectExpr("user_id", "time", stretch, "post_id", "action", "false AS sent").unionByName(
        messages.selectExpr("user_id", "time", stretch, "NULL AS post_id", "NULL AS action", "true AS sent")
    ).where("user_id IS NOT NULL")

    in_order = Window.partitionBy("user_id").orderBy("stretch")
    before = F.lag("last").over(in_order)
    begins = before.isNull() | (F.col("first") > before + F.expr(f"INTERVAL {gap_minutes} MINUTES"))
    visits = (
        events.groupBy("user_id", "stretch")
        .agg(F.min("time").alias("first"), F.max("time").alias("last"))
        .withColumn("begin", F.when(begins, F.col("first")))
        .select("user_id", "stretch", "last", F.last("begin", ignorenulls=True).over(in_order).alias("session_start"))
    )
    per_post = events.groupBy("user_id", "stretch", "post_id").agg(
        count_where(F.col("action") == "view").alias("views"),
        count_where(F.col("action") == "like").alias("likes"),
        count_where(F.col("sent")).alias("messages_sent"),
    )
    totals = [F.sum(c).alias(c) for c in ("views", "likes", "messages_sent")]
    return (
        per_post.join(visits, ["user_id", "stretch"])
        .groupBy("user_id", "session_start", "post_id")
        .agg(F.max("last").alias("last"), *totals)
        .groupBy("user_id", "session_start")
        .agg(F.max("last").alias("session_end"), *totals, F.count("post_id").alias("posts"))
    )
