"""Live quality of a log per hour of arrival, with repeated deliveries recognised while they are recent.

Arrival time is the stream's clock. A row is looked at in a window of its hour and the 15 minutes
before it, so an action that is delivered again early in an hour meets its first delivery. Each hour
is emitted once, when the clock has passed its end by the delay.

:func:`start` runs this as a job. Most rows of a large batch belong to hours that close within it, so
they are counted at once and never stored. Only rows that a later batch needs are staged, each of
them once, under ``hour=<hour>/batch=<id>``. A repeated batch overwrites what it wrote before. The
tables belong to one checkpoint: start both anew or neither.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedpulse.functions.timeframe import floor_bucket, in_frame, instant_wall_clock, ntz, wall_clock_instant
from feedpulse.operators.quality import LATE_AFTER_MINUTES
from feedpulse.sources import tables
from feedpulse.streaming.metrics import WATERMARK_DELAY

DELAY = dt.timedelta(minutes=15)
LOOK_BACK = dt.timedelta(minutes=15)
ROWS_PER_TASK = 200_000  # rows that a task compares with each other
REDELIVERED_WITHIN = "15 minutes"
WINDOW, EVERY, FIRST = "75 minutes", "60 minutes", "45 minutes"


COUNTS = {
    "n_rows": "n", "repeated_rows": "repeated", "redelivered_rows": "redelivered", "null_user": "no_user",
    "invalid_rows": "invalid", "late_rows": "late",
}


def hourly_quality(log: DataFrame, log_name: str, invalid: str, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Rows, repeats, redeliveries, missing users, unusable and late rows per hour of ``received_at``.

    ``invalid`` is a SQL condition on the row. Rows that agree in all columns but ``received_at``
    are deliveries of one action; all but an action's first delivery within 15 minutes are redelivered.
    ``log`` is a stream or a table of rows; only the stream has a ``delay``.
    """
    per_action = _live_deliveries(log, invalid, delay) if log.isStreaming else _deliveries(log, invalid)
    hours = per_action.groupBy("w").agg(*[F.sum(c).alias(name) for name, c in COUNTS.items()]).where("n_rows > 0")
    start = instant_wall_clock(f"(w.start + INTERVAL {REDELIVERED_WITHIN})") if log.isStreaming else "w.start"
    return hours.selectExpr(f"'{log_name}' AS log", f"{start} AS received_hour", *COUNTS)


def _deliveries(log: DataFrame, invalid: str) -> DataFrame:
    """Counts of equal rows, each compared with the delivery of its action before it."""
    action = [c for c in log.columns if c != "received_at"]
    before = F.lag("received_at").over(Window.partitionBy(*action).orderBy("received_at"))
    equal_rows = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("n")).withColumn("before", before)
    return equal_rows.select(
        F.window("received_at", "1 hour").alias("w"),
        "n",
        F.expr("n - 1 AS repeated"),
        F.expr(f"CASE WHEN received_at <= before + INTERVAL {REDELIVERED_WITHIN} THEN n ELSE 0 END AS redelivered"),
        F.expr("CASE WHEN user_id IS NULL THEN n ELSE 0 END AS no_user"),
        F.expr(f"CASE WHEN {invalid} THEN n ELSE 0 END AS invalid"),
        F.expr(f"CASE WHEN received_at > time + INTERVAL {LATE_AFTER_MINUTES} MINUTES THEN n ELSE 0 END AS late"),
    )


def _live_deliveries(log: DataFrame, invalid: str, delay: str) -> DataFrame:
    """Counts per action and window, from a state that holds the arrivals of open windows."""
    action = [c for c in log.columns if c != "received_at"]
    deliveries = (
        log.selectExpr(*action, f"{wall_clock_instant('received_at')} AS arrival")
        .withWatermark("arrival", delay)
        .groupBy(F.window("arrival", WINDOW, EVERY, FIRST).alias("w"), *action)
        .agg(F.collect_list("arrival").alias("arrivals"))
    )
    in_hour = f"filter(arrivals, a -> a >= w.start + INTERVAL {REDELIVERED_WITHIN})"
    again = f"exists(arrivals, b -> b < a AND b >= a - INTERVAL {REDELIVERED_WITHIN})"
    late = f"a > {wall_clock_instant('time')} + INTERVAL {LATE_AFTER_MINUTES} MINUTES"
    return deliveries.selectExpr("*", f"{in_hour} AS own").selectExpr(
        "w",
        "size(own) AS n",
        "size(own) - size(array_distinct(own)) AS repeated",
        f"size(filter(own, a -> {again})) AS redelivered",
        "CASE WHEN user_id IS NULL THEN size(own) ELSE 0 END AS no_user",
        f"CASE WHEN {invalid} THEN size(own) ELSE 0 END AS invalid",
        f"size(filter(own, a -> {late})) AS late",
    )


HOURS_SCHEMA = T.StructType(
    [T.StructField("log", T.StringType()), T.StructField("received_hour", T.TimestampNTZType())]
    + [T.StructField(c, T.LongType()) for c in ("n_rows", "repeated_rows", "redelivered_rows", "null_user", "invalid_rows", "late_rows")]
)
PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("latest", T.TimestampNTZType()),
        T.StructField("first_open", T.TimestampNTZType()),
        T.StructField("staged_hours", T.ArrayType(T.StringType())),
    ]
)
# No row seen, no hour closed and none staged.
NO_PROGRESS = (dt.datetime(1, 1, 2), dt.datetime(1, 1, 2), [])


def _hour_text(time: dt.datetime) -> str:
    return time.isoformat()[:13]


def handle_batch(batch: DataFrame, batch_id: int, log_name: str, invalid: str, tables_dir: str, delay: dt.timedelta = DELAY) -> None:
    """Write the hours that ``batch`` closes, and stage its rows that later hours need."""
    spark = batch.sparkSession
    staged, progress = f"{tables_dir}/staged", f"{tables_dir}/progress"
    latest, first_open, staged_hours = NO_PROGRESS
    if batch_id > 0:
        latest, first_open, staged_hours = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{progress}/batch={batch_id - 1}").first()

    rows = batch.where(F.col("received_at") >= ntz(first_open - LOOK_BACK))
    hour = F.expr("replace(left(CAST(received_at AS STRING), 13), ' ', 'T')")
    seen = rows.groupBy(hour.alias("hour")).agg(F.max("received_at").alias("latest"), F.count(F.lit(1)).alias("n")).collect()
    latest = max([latest, *(r["latest"] for r in seen)])
    still_open = max(first_open, floor_bucket(max(latest - delay, first_open), 60))
    needed = still_open - LOOK_BACK

    if still_open > first_open:
        closing = rows
        if staged_hours:
            schema = T.StructType([*batch.schema.fields, T.StructField("batch", T.LongType())])
            folders = [f"{staged}/hour={h}" for h in staged_hours]
            earlier = spark.read.schema(schema).option("basePath", staged).parquet(*folders).where(F.col("batch") < int(batch_id))
            closing = rows.unionByName(earlier.select(*batch.columns))
        closing = closing.where(in_frame("received_at", (first_open - LOOK_BACK, still_open)))
        # Deliveries of one action meet in one task; the more rows, the more tasks.
        action = [c for c in batch.columns if c != "received_at"]
        closing = closing.repartition(sum(r["n"] for r in seen) // ROWS_PER_TASK + 1, *action)
        hours = hourly_quality(closing, log_name, invalid).where(F.col("received_hour") >= ntz(first_open))
        hours.coalesce(1).write.mode("overwrite").parquet(f"{tables_dir}/hours/batch={batch_id}")

    kept = {r["hour"] for r in seen if r["latest"] >= needed}
    if kept:
        later = rows.where(F.col("received_at") >= ntz(needed)).withColumns({"hour": hour, "batch": F.lit(int(batch_id))})
        later.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour", "batch").parquet(staged)
    staged_hours = sorted(h for h in {*staged_hours, *kept} if h >= _hour_text(needed))
    spark.createDataFrame([(latest, still_open, staged_hours)], PROGRESS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        f"{progress}/batch={batch_id}"
    )


def start(log: DataFrame, log_name: str, invalid: str, tables_dir: str, checkpoint_path: str, *,
          available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Run :func:`hourly_quality` on arriving rows of one log; :func:`read_hours` gives its closed hours."""
    writer = log.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda df, batch_id: handle_batch(df, batch_id, log_name, invalid, tables_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_or_empty(spark, f"{tables_dir}/hours", HOURS_SCHEMA).select(*HOURS_SCHEMA.fieldNames())
