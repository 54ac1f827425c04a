"""Streaming reads of the raw logs with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedpulse.sources.logs import conform_feed, conform_messages
from feedpulse.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA


def raw_message_schema(receiver_column: str = "reciever_id") -> T.StructType:
    """The message log's file schema, with the receiver column under its raw spelling."""
    return T.StructType(
        [T.StructField(receiver_column, f.dataType) if f.name == "receiver_id" else f for f in MESSAGE_SCHEMA.fields]
    )


def _reader(spark: SparkSession, schema: T.StructType, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of the feed log under ``path``, conformed to the declared schema."""
    return conform_feed(_reader(spark, FEED_SCHEMA, max_files_per_trigger).parquet(path))


def read_message_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, receiver_column: str = "reciever_id"
) -> DataFrame:
    """New Parquet files of the message log under ``path``, receiver as ``receiver_id``."""
    schema = raw_message_schema(receiver_column)
    return conform_messages(_reader(spark, schema, max_files_per_trigger).parquet(path))


@contextmanager
def state_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Start a stream with ``n`` shuffle (and so state-store) partitions.

    A streaming query keeps the partition count it first ran with, taken from the
    session when it starts; the session setting is restored right after.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(int(n)))
    try:
        yield
    finally:
        spark.conf.set(key, old)
