"""One table of all actions of both logs, fed with each day's arrivals and free of repeated deliveries.

The table is divided by ``event_day``. A run reads the rows received on one date and appends the
actions that are not stored yet. Nothing is ever written over, so a failed run leaves what was
there, and repeating a run adds only what is missing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.lookup import among
from feedpulse.functions.timeframe import day_frame, in_frame
from feedpulse.session import run_folder
from feedpulse.sources.logs import feed_from_dir, messages_from_dir
from feedpulse.sources.tables import read_or_empty

ACTION_KEY = ("log", "user_id", "post_id", "receiver_id", "action", "time", "gender", "age", "os", "city")
COLUMNS = (*ACTION_KEY, "received_at", "event_day")
SCHEMA = (
    "log string, user_id bigint, post_id bigint, receiver_id bigint, action string, time timestamp_ntz, gender int, age int,"
    " os string, city string, received_at timestamp_ntz, event_day date"
)


def read_events(spark: SparkSession, store: str) -> DataFrame:
    """All stored actions, each once, with the time of its earliest delivery."""
    return read_or_empty(spark, store, T.StructType.fromDDL(SCHEMA)).select(*COLUMNS)


def _actions(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """The rows of both logs in one layout, with their ``log``."""
    return feed.withColumn("log", F.lit("feed")).unionByName(messages.withColumn("log", F.lit("message")), allowMissingColumns=True)


def distinct_actions(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """The actions in both logs. Rows that differ in ``received_at`` only are one action; nulls are equal."""
    return (
        _actions(feed, messages)
        .groupBy(*ACTION_KEY)
        .agg(F.min("received_at").alias("received_at"))
        .withColumn("event_day", F.to_date("time"))
    )


def add_arrivals(feed: DataFrame, messages: DataFrame, store: str) -> None:
    """Append the actions of these rows that the table at ``store`` lacks; one writer at a time.

    Only the stored days that the rows belong to are read, and of these only actions at the time
    of a new row are grouped with the new rows. So each row is shuffled once, when it arrives.
    """
    arrived = _actions(feed, messages)
    rows = arrived.withColumn("known", F.lit(False))
    days = [row["day"] for row in arrived.select(F.to_date("time").alias("day")).distinct().collect()]
    stored = read_events(feed.sparkSession, store).where(F.col("event_day").isin(days))
    stored_days = [row["event_day"] for row in stored.select("event_day").distinct().collect()]
    if stored_days:
        times = arrived.where(F.to_date("time").isin(stored_days)).select(F.xxhash64("time").alias("at"))
        same_time = stored.withColumn("at", F.xxhash64("time")).join(*among(times, "at"), "left_semi")
        rows = rows.unionByName(same_time.drop("event_day", "at").withColumn("known", F.lit(True)))
    fresh = (
        rows.groupBy(*ACTION_KEY)
        .agg(F.min("received_at").alias("received_at"), F.max("known").alias("known"))
        .where("NOT known")
        .select(*ACTION_KEY, "received_at", F.to_date("time").alias("event_day"))
    )
    fresh.write.mode("append").partitionBy("event_day").parquet(store)


def event_store_job(spark: SparkSession, data_dir: str, received_days: list[dt.date] | None = None, *, store: str | None = None) -> DataFrame:
    """Feed the store with the arrivals of each date in turn, and return all it holds.

    A daily schedule passes the one date that has ended; without ``received_days`` all dates with
    arrivals are caught up on.
    """
    store = store or f"{run_folder(spark, 'event_store')}/events"
    logs = feed_from_dir(spark, data_dir), messages_from_dir(spark, data_dir)
    if received_days is None:
        dates = [log.select(F.to_date("received_at").alias("day")) for log in logs]
        received_days = [row["day"] for row in dates[0].unionByName(dates[1]).distinct().orderBy("day").collect()]
    for day in received_days:
        add_arrivals(*(log.where(in_frame("received_at", day_frame(day))) for log in logs), store)
    return read_events(spark, store)
