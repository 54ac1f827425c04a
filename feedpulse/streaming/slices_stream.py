"""Live daily ETL: the slice table, written for each day once the day closes.

Each micro-batch of raw rows from both logs is handled in idempotent steps:

1. the watermark is the smaller of the two logs' largest times, minus the delay; rows of days
   that closed before the batch change nothing any more;
2. rows of days that stay open are staged under ``day=<date>/batch=<id>`` (a replayed batch
   overwrites its own partitions);
3. every day that ended at or before the watermark is closed: computed from its rows in this
   batch and those staged before, with the batch ETL operators, and written as its partition of
   the slice table;
4. the largest times, the days still open and the first day that is not closed are stored as
   the batch's progress, from which the next batch goes on.

A batch reads the progress of the one before and the rows of the days it closes, however long
the stream has run. The tables belong to one checkpoint: start both anew or neither.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedpulse.operators import activity, slices
from feedpulse.sources import tables
from feedpulse.sources.schemas import SLICE_TABLE_SCHEMA
from feedpulse.streaming import sources

DELAY = dt.timedelta(minutes=15)
ROW_SCHEMA = T.StructType(
    [
        T.StructField("log", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("os", T.StringType()),
    ]
)

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("feed_time", T.TimestampNTZType()),
        T.StructField("message_time", T.TimestampNTZType()),
        T.StructField("open_days", T.ArrayType(T.StringType())),
        T.StructField("first_open", T.StringType()),
    ]
)
# No log seen, no day staged and none closed.
NO_PROGRESS = (None, None, [], "0001-01-01")


def _paths(tables_dir: str) -> dict[str, str]:
    return {k: f"{tables_dir}/{k}" for k in ("staged", "progress", "slices")}


def combined_rows(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Both logs in one row layout (``log`` tells them apart)."""
    f = feed.select(F.lit("feed").alias("log"), "user_id", F.lit(None).cast("long").alias("receiver_id"), "action",
                    "time", "gender", "age", "os")
    m = messages.select(F.lit("message").alias("log"), "user_id", "receiver_id", F.lit(None).cast("string").alias("action"),
                        "time", "gender", "age", "os")
    return f.unionByName(m)


def _latest(*times: dt.datetime | None) -> dt.datetime | None:
    return max((t for t in times if t is not None), default=None)


def handle_batch(batch: DataFrame, batch_id: int, tables_dir: str, delay: dt.timedelta = DELAY) -> None:
    spark = batch.sparkSession
    p = _paths(tables_dir)
    before = NO_PROGRESS
    if batch_id > 0:
        before = spark.read.schema(PROGRESS_SCHEMA).parquet(f"{p['progress']}/batch={batch_id - 1}").first()
    feed_time, message_time, open_days, published = before

    day = F.to_date("time").cast("string")
    rows = batch.select(*ROW_SCHEMA.fieldNames()).where(F.col("time") >= F.lit(published).cast("timestamp_ntz"))
    seen = rows.agg(
        F.max(F.when(F.col("log") == "feed", F.col("time"))),
        F.max(F.when(F.col("log") == "message", F.col("time"))),
        F.collect_set(day),
    ).first()
    feed_time, message_time = _latest(feed_time, seen[0]), _latest(message_time, seen[1])
    first_open = published
    if feed_time and message_time:
        first_open = max(published, (min(feed_time, message_time) - delay).date().isoformat())
    still_open = F.col("time") >= F.lit(first_open).cast("timestamp_ntz")

    if any(d >= first_open for d in seen[2]):
        later = rows.where(still_open).withColumns({"day": day, "batch": F.lit(int(batch_id))})
        later.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(p["staged"])
    if any(d < first_open for d in {*open_days, *seen[2]}):
        closing = rows.where(~still_open)
        folders = [f"{p['staged']}/day={d}" for d in open_days if d < first_open]
        if folders:
            schema = T.StructType([*ROW_SCHEMA.fields, T.StructField("batch", T.LongType())])
            earlier = spark.read.schema(schema).option("basePath", p["staged"]).parquet(*folders).where(F.col("batch") < int(batch_id))
            closing = closing.unionByName(earlier.select(*ROW_SCHEMA.fieldNames()))
        act = activity.user_activity(closing.where("log = 'feed'"), closing.where("log = 'message'"), None)
        tables.replace_days(slices.as_stored(slices.slices(act)), p["slices"], "event_day")
    open_days = sorted({*open_days, *seen[2]})
    progress = (feed_time, message_time, [d for d in open_days if d >= first_open], first_open)
    spark.createDataFrame([progress], PROGRESS_SCHEMA).write.mode("overwrite").parquet(f"{p['progress']}/batch={batch_id}")


def start(feed: DataFrame, messages: DataFrame, tables_dir: str, checkpoint_path: str, *,
          available_now: bool = True, processing_time: str = "1 minute",
          state_partitions: int | None = None) -> StreamingQuery:
    writer = (
        combined_rows(feed, messages)
        .writeStream.option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda df, batch_id: handle_batch(df, batch_id, tables_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    with sources.state_partitions(feed.sparkSession, state_partitions):
        return writer.start()


def read_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_days(spark, _paths(tables_dir)["slices"], SLICE_TABLE_SCHEMA)
