"""Per-user daily activity: the extract half of the daily ETL.

A user-day row is keyed by ``user_id, event_day, gender, age, os``. Attributes ride on
every event, so a user seen with two attribute sets in one day has two rows; keys
compare NULLs as equal (Spark's ``groupBy`` does). On a message the attributes are the
sender's.

With ``as_of`` the operators read yesterday only; with ``as_of=None`` they cover every
date of the logs in the same pass (a backfill), keyed by the event's date.

``user_activity`` groups the feed's rows together with what each key sent, instead of a
full outer join of two aggregates: feed rows are summed before their one shuffle, only
messages are grouped by receiver, and NULL keys compare as equal for free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.functions.timeframe import within, yesterday_frame
from feedpulse.sources.schemas import USER_KEYS



def day_rows(log: DataFrame, as_of=None) -> DataFrame:
    """Rows of yesterday (or of every day when ``as_of`` is None) with ``event_day``."""
    rows = log if as_of is None else within(log, yesterday_frame(as_of))
    return rows.withColumn("event_day", F.to_date("time"))


def user_feed_activity(feed: DataFrame, as_of=None) -> DataFrame:
    """Likes and views per user-day key; other or NULL actions count for neither."""
    return (
        day_rows(feed, as_of)
        .groupBy(*USER_KEYS)
        .agg(
            F.expr("CAST(count_if(coalesce(action = 'like', false)) AS BIGINT) AS likes"),
            F.expr("CAST(count_if(coalesce(action = 'view', false)) AS BIGINT) AS views"),
        )
    )


def user_messages_sent(messages: DataFrame, as_of=None) -> DataFrame:
    """Messages sent (all rows) and distinct non-null recipients per sender key."""
    return (
        day_rows(messages, as_of)
        .groupBy(*USER_KEYS)
        .agg(F.expr("count(*) AS message_sent"), F.expr("count(DISTINCT receiver_id) AS users_sent"))
    )


def user_messages_received(messages: DataFrame, as_of=None, *, distinct_senders: bool = False) -> DataFrame:
    """Messages received per receiver and day (``user_id`` is the receiver).

    By default ``users_received`` counts distinct receivers inside each receiver's
    group, which is always 1; ``distinct_senders=True`` counts the distinct non-null
    senders instead.
    """
    rows = day_rows(messages, as_of).where("receiver_id IS NOT NULL")
    users = "count(DISTINCT user_id)" if distinct_senders else "1"
    return (
        rows.groupBy(F.col("receiver_id").alias("user_id"), "event_day")
        .agg(F.expr("count(*) AS messages_received"), F.expr(f"CAST({users} AS BIGINT) AS users_received"))
    )


def user_message_activity(messages: DataFrame, as_of=None, *, distinct_senders: bool = False) -> DataFrame:
    """Senders with what they sent and received; receivers who sent nothing are absent.

    A sender with two attribute sets in a day gets the same received totals on both rows.
    """
    sent = user_messages_sent(messages, as_of)
    received = user_messages_received(messages, as_of, distinct_senders=distinct_senders)
    joined = sent.join(received, ["user_id", "event_day"], "left")
    return joined.selectExpr(
        *USER_KEYS,
        "message_sent",
        "users_sent",
        "coalesce(messages_received, 0) AS messages_received",
        "coalesce(users_received, 0) AS users_received",
    )


def user_activity(
    feed: DataFrame,
    messages: DataFrame,
    as_of=None,
    *,
    distinct_senders: bool = False,
    keep_receivers: bool = False,
) -> DataFrame:
    """Feed and messenger activity per user-day key, six nullable measures.

    ``likes``/``views`` are NULL for a key without feed rows and the four message
    measures are NULL for a key without sent messages. ``keep_receivers=True`` keeps
    the received totals of users who received but sent nothing that day: they go onto
    each of the user's feed rows (with 0 sent), or onto one new row with NULL attributes.
    """
    feed_rows = day_rows(feed, as_of).selectExpr(
        *USER_KEYS,
        "true AS is_feed",
        "coalesce(action = 'like', false) AS is_like",
        "coalesce(action = 'view', false) AS is_view",
        "0L AS message_sent",
        "0L AS users_sent",
    )
    sent = user_messages_sent(messages, as_of).selectExpr(
        *USER_KEYS, "false AS is_feed", "false AS is_like", "false AS is_view", "message_sent", "users_sent"
    )
    per_key = (
        feed_rows.unionByName(sent)
        .groupBy(*USER_KEYS)
        .agg(
            F.expr("count_if(is_feed) AS feed_rows"),
            F.expr("count_if(is_like) AS likes"),
            F.expr("count_if(is_view) AS views"),
            F.expr("sum(message_sent) AS message_sent"),
            F.expr("sum(users_sent) AS users_sent"),
        )
    )
    received = user_messages_received(messages, as_of, distinct_senders=distinct_senders).withColumnsRenamed(
        {"messages_received": "r_messages", "users_received": "r_users"}
    )
    if not keep_receivers:
        joined = per_key.join(received, ["user_id", "event_day"], "left")
        return joined.selectExpr(
            *USER_KEYS,
            "CASE WHEN feed_rows > 0 THEN likes END AS likes",
            "CASE WHEN feed_rows > 0 THEN views END AS views",
            "CASE WHEN message_sent > 0 THEN message_sent END AS message_sent",
            "CASE WHEN message_sent > 0 THEN users_sent END AS users_sent",
            "CASE WHEN message_sent > 0 THEN coalesce(r_messages, 0) END AS messages_received",
            "CASE WHEN message_sent > 0 THEN coalesce(r_users, 0) END AS users_received",
        )

    # Full join: receivers without any row of their own come through with NULL attributes.
    joined = per_key.join(received, ["user_id", "event_day"], "full")
    sent_that_day = F.max(F.expr("coalesce(message_sent > 0, false)")).over(Window.partitionBy("user_id", "event_day"))
    joined = joined.withColumn("sent_that_day", sent_that_day)
    kept = "(r_messages IS NOT NULL AND NOT sent_that_day)"
    return joined.selectExpr(
        *USER_KEYS,
        "CASE WHEN feed_rows > 0 THEN likes END AS likes",
        "CASE WHEN feed_rows > 0 THEN views END AS views",
        f"CASE WHEN message_sent > 0 THEN message_sent WHEN {kept} THEN 0 END AS message_sent",
        f"CASE WHEN message_sent > 0 THEN users_sent WHEN {kept} THEN 0 END AS users_sent",
        f"CASE WHEN message_sent > 0 THEN coalesce(r_messages, 0) WHEN {kept} THEN r_messages END AS messages_received",
        f"CASE WHEN message_sent > 0 THEN coalesce(r_users, 0) WHEN {kept} THEN r_users END AS users_received",
    )
