"""Declared schemas of the two logs, the rule table and the slice table."""

from __future__ import annotations

from pyspark.sql import types as T

FEED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("os", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

# Messages: the sender's attributes ride on each row. The receiver column is
# spelled ``reciever_id`` in the raw log; it is loaded as ``receiver_id``.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("os", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

RECEIVER_SPELLINGS = ("reciever_id", "receiver_id")

RULES_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("source_log", T.StringType()),
        T.StructField("k_low", T.DoubleType()),
        T.StructField("k_high", T.DoubleType()),
        T.StructField("fence_digits", T.IntegerType()),
        T.StructField("chart_urls", T.ArrayType(T.StringType())),
        T.StructField("dashboard_url", T.StringType()),
        T.StructField("channel", T.StringType()),
    ]
)

MEASURES = ("likes", "views", "message_sent", "users_sent", "messages_received", "users_received")

SLICE_TABLE_SCHEMA = T.StructType(
    [T.StructField("metric", T.StringType()), T.StructField("event_day", T.TimestampNTZType())]
    + [T.StructField(m, T.LongType()) for m in MEASURES]
)

USER_KEYS = ("user_id", "event_day", "gender", "age", "os")

VERDICT_COLUMNS = (
    "metric", "ts", "value", "n_history", "q1", "median", "q3",
    "lower", "upper", "direction", "is_anomaly", "deviation",
)

OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)
OUTBOX_KEYS = ("channel", "metric", "ts", "seq")
