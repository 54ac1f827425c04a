"""Live outage alerts: a log that falls silent when its users are normally active.

A silent log sends no rows, so its own rows cannot close its 15-minute buckets. The clock is
the latest ``received_at`` of either log: once it is 15 minutes past a bucket's end, the bucket
closes for both, with 0 users if nobody was seen. An outage is a run of such zeros. It is
reported once, from the first bucket whose lower fence (over the same time of day on the 8 dates
before, days without users counting as 0) lies above zero.

Each micro-batch reads the state that the one before left and writes its own: the users of open
buckets, the last days' closed buckets, and how far the clock came. Two folders take turns, so the
state stays small and a repeated batch finds what it started from. The tables belong to one
checkpoint: start both anew or neither.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.columns import bucket_start
from feedpulse.functions.timeframe import BUCKET_MINUTES, floor_bucket, midnight, ntz
from feedpulse.operators import anomaly, notifications, series
from feedpulse.sources.schemas import OUTBOX_KEYS, OUTBOX_SCHEMA
from feedpulse.sources.tables import append_new, read_or_empty
from feedpulse.streaming import sources

METRICS = ("feed_users", "message_users")
BUCKET = dt.timedelta(minutes=BUCKET_MINUTES)
DELAY = dt.timedelta(minutes=15)
OUTAGES = "metric string, ts timestamp_ntz, silent_since timestamp_ntz, lower double"
STATE = {
    "users": "metric string, ts timestamp_ntz, user_id bigint",
    "closed": "metric string, ts timestamp_ntz, value double",
    # Clock, first open bucket, and since when each silent log is silent.
    "progress": "clock timestamp_ntz, first_open timestamp_ntz, silent map<string, timestamp_ntz>",
}


def arrivals(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """The rows of both logs as ``metric, ts, user_id, received_at``, with the bucket of each."""
    parts = [
        log.select(F.lit(metric).alias("metric"), bucket_start("time").alias("ts"), "user_id", "received_at")
        for metric, log in zip(METRICS, (feed, messages), strict=True)
    ]
    return parts[0].unionByName(parts[1])


def silent_runs(closed: DataFrame, silent: dict[str, dt.datetime]) -> DataFrame:
    """The buckets without users, each with the start of its run in ``silent_since``.

    ``silent`` names the start of runs that were under way before the first bucket.
    """
    in_order = Window.partitionBy("metric").orderBy("ts")
    since = F.lit(None).cast("timestamp_ntz")
    for metric, start in silent.items():
        since = F.when(F.col("metric") == metric, ntz(start)).otherwise(since)
    former = F.lag("value").over(in_order)
    start = F.when(former.isNull(), F.coalesce(since, F.col("ts"))).when(former > 0, F.col("ts"))
    zeros = closed.withColumn("start", F.when(F.col("value") == 0, start))
    return zeros.withColumn("silent_since", F.last("start", ignorenulls=True).over(in_order)).where("value = 0").drop("start")


def find_outages(silent: DataFrame, history: DataFrame, rules: DataFrame) -> DataFrame:
    """``metric, ts, silent_since, lower`` of each run's first bucket with a lower fence above zero."""
    current = silent.select(
        "metric", "silent_since", F.col("ts").alias("bucket"), F.col("ts").alias("cur_ts"), F.col("hm").alias("cur_hm"), "value",
        F.date_sub(F.to_date("ts"), anomaly.HISTORY_DAYS).cast("timestamp_ntz").alias("frame_start"),
    )
    judged = anomaly.judge_current(current, history, rules, ("metric", "silent_since", "bucket")).where("lower > 0")
    first = judged.groupBy("metric", "silent_since").agg(F.min(F.struct("ts", "lower")).alias("first"))
    return first.select("metric", "first.ts", "silent_since", "first.lower")


def handle_batch(batch: DataFrame, batch_id: int, rules: DataFrame, tables_dir: str) -> None:
    spark = batch.sparkSession

    def state(table: str, of: int) -> str:
        return f"{tables_dir}/state/{of % 2}/{table}"

    def former(table: str) -> DataFrame:
        schema = T.StructType.fromDDL(STATE[table])
        return spark.createDataFrame([], schema) if batch_id == 0 else spark.read.schema(schema).parquet(state(table, batch_id - 1))

    clock, first_open, silent = former("progress").first() or (None, None, {})
    seen = batch.agg(F.max("received_at"), F.min("ts")).first()
    clock = max((t for t in (clock, seen[0]) if t is not None), default=None)
    first_open = first_open or seen[1]
    still_open = first_open and max(first_open, floor_bucket(clock - DELAY))

    in_time = batch.where("user_id IS NOT NULL").where(F.col("received_at") < F.col("ts") + F.lit(BUCKET + DELAY))
    if first_open is not None:
        in_time = in_time.where(F.col("ts") >= ntz(first_open))
    users = in_time.select("metric", "ts", "user_id").unionByName(former("users")).distinct().persist()
    closed = former("closed")
    if still_open != first_open:
        counts = users.where(F.col("ts") < ntz(still_open)).groupBy("metric", "ts").agg(F.count("*").cast("double").alias("value"))
        start = midnight(first_open.date() - dt.timedelta(days=anomaly.HISTORY_DAYS))
        closed = closed.unionByName(counts).where(F.col("ts") >= ntz(start)).persist()
        history = series.filled_series(closed, spark, (start, still_open), METRICS)
        runs = silent_runs(history.where(F.col("ts") >= ntz(first_open)), silent).persist()
        append_new(find_outages(runs, history, rules), f"{tables_dir}/outages", ("metric", "silent_since"), T.StructType.fromDDL(OUTAGES))
        found = read_outages(spark, tables_dir).where(F.col("ts") >= ntz(first_open))
        verdicts = found.selectExpr("metric", "ts", "0D AS value", "1D AS deviation", "true AS is_anomaly")
        append_new(notifications.alert_outbox(verdicts, rules), f"{tables_dir}/outbox", OUTBOX_KEYS, OUTBOX_SCHEMA)
        silent = {r["metric"]: r["silent_since"] for r in runs.where(F.col("ts") == ntz(still_open - BUCKET)).collect()}
        runs.unpersist()
        first_open = still_open

    still = users if first_open is None else users.where(F.col("ts") >= ntz(first_open))
    still.write.mode("overwrite").parquet(state("users", batch_id))
    closed.coalesce(1).write.mode("overwrite").parquet(state("closed", batch_id))
    progress = spark.createDataFrame([(clock, first_open, silent)], T.StructType.fromDDL(STATE["progress"]))
    progress.coalesce(1).write.mode("overwrite").parquet(state("progress", batch_id))
    users.unpersist()
    closed.unpersist()


def start(
    feed: DataFrame, messages: DataFrame, rules: DataFrame, tables_dir: str, checkpoint_path: str, *,
    available_now: bool = True, processing_time: str = "1 minute", state_partitions: int | None = None,
) -> StreamingQuery:
    """Watch both logs; each micro-batch should hold what both received in the same stretch of time."""
    writer = (
        arrivals(feed, messages)
        .writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda df, batch_id: handle_batch(df, batch_id, rules, tables_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    with sources.state_partitions(feed.sparkSession, state_partitions):
        return writer.start()


def read_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_or_empty(spark, f"{tables_dir}/outages", T.StructType.fromDDL(OUTAGES))


def read_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_or_empty(spark, f"{tables_dir}/outbox", OUTBOX_SCHEMA)
