"""Live 15-minute series and live daily KPIs.

Event time is the log's ``time`` (a wall-clock time, turned into an instant without
any time zone); the watermark trails the largest time seen by the
delay (15 minutes by default), and with two logs the smaller watermark applies.
A window is emitted once, in append mode, when the watermark passes its end; rows
whose window has already ended behind the watermark are dropped as late.

Distinct users are exact without holding a window's users in one state row: a first
windowed aggregate keys state by ``(log, window, user_id)`` (spread over all state
partitions), and a chained second aggregate counts those keys per window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.columns import count_where, ctr_pct, rounded_ratio_sql, slot_label
from feedpulse.functions.timeframe import instant_wall_clock, wall_clock_instant
from feedpulse.streaming import sources

WATERMARK_DELAY = "15 minutes"


def _event_rows(feed: DataFrame | None, messages: DataFrame | None, delay: str) -> DataFrame:
    # Watermarks need a zoned timestamp: the wall clock is read as UTC, without a zone.
    event_time = f"{wall_clock_instant('time')} AS event_time"
    parts = []
    if feed is not None:
        parts.append(
            feed.selectExpr(
                "'feed' AS log", event_time, "user_id", "action = 'view' AS is_view", "action = 'like' AS is_like"
            ).withWatermark("event_time", delay)
        )
    if messages is not None:
        parts.append(
            messages.selectExpr(
                "'message' AS log", event_time, "user_id", "CAST(NULL AS BOOLEAN) AS is_view",
                "CAST(NULL AS BOOLEAN) AS is_like",
            ).withWatermark("event_time", delay)
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def window_totals(events: DataFrame, width: str) -> DataFrame:
    """Per ``(log, window)``: users with an id, rows, view/like rows with and without a user."""
    per_user = events.groupBy("log", F.window("event_time", width).alias("w"), "user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(F.col("is_view")).alias("view_rows"),
        count_where(F.col("is_like")).alias("like_rows"),
    )
    with_user = F.col("user_id").isNotNull()

    def user_sum(c: str) -> Column:
        return F.coalesce(F.sum(F.when(with_user, F.col(c))), F.lit(0)).cast("long")

    return per_user.groupBy("log", "w").agg(
        F.count("user_id").cast("long").alias("users"),
        F.sum("rows").cast("long").alias("rows"),
        user_sum("rows").alias("user_rows"),
        F.sum("view_rows").cast("long").alias("view_rows"),
        user_sum("view_rows").alias("views"),
        F.sum("like_rows").cast("long").alias("like_rows"),
        user_sum("like_rows").alias("likes"),
    )


def metric_stream(
    feed: DataFrame, messages: DataFrame, *, delay: str = WATERMARK_DELAY, minutes: int = 15
) -> DataFrame:
    """The six monitored metrics per closed bucket: ``metric, ts, date, hm, value``."""
    totals = window_totals(_event_rows(feed, messages, delay), f"{minutes} minutes")
    is_feed = F.col("log") == "feed"

    def point(metric: str, value: Column, present: Column) -> Column:
        return F.struct(F.lit(metric).alias("metric"), value.cast("double").alias("value"), present.alias("present"))

    points = F.array(
        point("feed_users", F.col("users"), is_feed),
        point("views", F.col("views"), is_feed & (F.col("view_rows") > 0)),
        point("likes", F.col("likes"), is_feed & (F.col("like_rows") > 0)),
        point("ctr", F.expr(rounded_ratio_sql("likes", "views")), is_feed),
        point("message_users", F.col("users"), ~is_feed),
        point("messages", F.col("user_rows"), ~is_feed),
    )
    ts = F.expr(instant_wall_clock("w.start"))
    return (
        totals.select(ts.alias("ts"), F.explode(points).alias("p"))
        .where("p.present")
        .select(
            F.col("p.metric").alias("metric"),
            "ts",
            F.to_date("ts").alias("date"),
            slot_label("ts").alias("hm"),
            F.col("p.value").alias("value"),
        )
    )


def daily_kpi_stream(feed: DataFrame, *, delay: str = WATERMARK_DELAY) -> DataFrame:
    """DAU, views, likes and CTR percentage per closed day of the feed stream."""
    totals = window_totals(_event_rows(feed, None, delay), "1 day")
    return totals.select(
        F.to_date(F.expr(instant_wall_clock("w.start"))).alias("event_day"),
        F.col("users").alias("dau"),
        F.col("view_rows").alias("views"),
        F.col("like_rows").alias("likes"),
        ctr_pct("like_rows", "view_rows").alias("ctr_pct"),
    )


def write_append(stream: DataFrame, output_path: str, checkpoint_path: str, *, available_now: bool = True,
                 processing_time: str | None = None, state_partitions: int | None = None) -> StreamingQuery:
    """Append the stream to Parquet at ``output_path``; the checkpoint makes it exactly once.

    ``state_partitions`` sets the shuffle and state partitions of a new query.
    """
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    with sources.state_partitions(stream.sparkSession, state_partitions):
        return writer.start(output_path)
