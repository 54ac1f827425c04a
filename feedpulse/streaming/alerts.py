"""Live alerts: judge each closed stream bucket against stored same-slot history.

Every micro-batch of closed buckets is handled in three idempotent steps, so a
replayed batch (after a failure or restart) changes nothing:

1. store its buckets in the bucket table, each ``(metric, ts)`` once;
2. judge each of its buckets against the stored non-NULL values of the same metric
   and slot on the 8 preceding dates, with the rule table's multipliers and rounding;
3. append the outbox rows of anomalous buckets whose key is not in the outbox yet.

The bucket table holds one row per metric and bucket (576 a day), so it stays small
whatever the event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedpulse.operators import anomaly, notifications
from feedpulse.sources import tables
from feedpulse.sources.schemas import OUTBOX_KEYS, OUTBOX_SCHEMA
from feedpulse.streaming import sources

BUCKET_SCHEMA = T.StructType(
    [
        T.StructField("metric", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("date", T.DateType()),
        T.StructField("hm", T.StringType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def bucket_path(tables_dir: str) -> str:
    return f"{tables_dir}/buckets"


def outbox_path(tables_dir: str) -> str:
    return f"{tables_dir}/outbox"


def judge_batch(batch: DataFrame, stored: DataFrame, rules: DataFrame, days: int = anomaly.HISTORY_DAYS) -> DataFrame:
    """Verdicts of ``batch`` buckets against ``stored`` buckets of the ``days`` preceding dates."""
    current = batch.select(
        "metric",
        F.col("ts").alias("bucket_ts"),
        F.col("ts").alias("cur_ts"),
        F.col("hm").alias("cur_hm"),
        "value",
        F.date_sub(F.col("date"), days).cast("timestamp_ntz").alias("frame_start"),
    )
    verdicts = anomaly.judge_current(current, stored, rules, ("metric", "bucket_ts"))
    return verdicts.drop("bucket_ts")


def handle_batch(batch: DataFrame, rules: DataFrame, tables_dir: str) -> None:
    spark = batch.sparkSession
    buckets = batch.select(*BUCKET_SCHEMA.fieldNames()).persist()
    try:
        tables.append_new(buckets, bucket_path(tables_dir), ("metric", "ts"), BUCKET_SCHEMA)
        lo = buckets.agg(F.min("date")).first()[0]
        if lo is None:
            return
        stored = tables.read_or_empty(spark, bucket_path(tables_dir), BUCKET_SCHEMA).where(
            F.col("date") >= F.date_sub(F.lit(lo), anomaly.HISTORY_DAYS)
        )
        verdicts = judge_batch(buckets, stored, rules)
        tables.append_new(notifications.alert_outbox(verdicts, rules), outbox_path(tables_dir), OUTBOX_KEYS, OUTBOX_SCHEMA)
    finally:
        buckets.unpersist()


def start(
    bucket_stream: DataFrame,
    rules: DataFrame,
    tables_dir: str,
    checkpoint_path: str,
    *,
    available_now: bool = True,
    processing_time: str = "1 minute",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Run :func:`handle_batch` on every micro-batch of the closed-bucket stream."""
    writer = (
        bucket_stream.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(lambda df, batch_id: handle_batch(df, rules, tables_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    with sources.state_partitions(bucket_stream.sparkSession, state_partitions):
        return writer.start()


def read_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_or_empty(spark, outbox_path(tables_dir), OUTBOX_SCHEMA)


def read_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_or_empty(spark, bucket_path(tables_dir), BUCKET_SCHEMA)
