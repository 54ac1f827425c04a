"""Load runs: validate a raw log against its declared schema and publish it atomically.

A load reads the log with its declared schema (failing on a missing, doubled or
mistyped column before any job runs), replaces the target table by its unchanged
rows, and returns the table. Values that do not fit a declared type fail the write job,
which then leaves the last good rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.functions.timeframe import DAY_COLUMN
from feedpulse.session import run_folder
from feedpulse.sources import tables
from feedpulse.sources.logs import feed_from_dir, messages_from_dir
from feedpulse.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA


def load_feed_actions(spark: SparkSession, data_dir: str, *, target: str | None = None) -> DataFrame:
    """Replace the table at ``target`` by the feed log of ``data_dir``; return it."""
    target = target or f"{run_folder(spark, 'load_feed_actions')}/feed_actions"
    tables.replace_table(feed_from_dir(spark, data_dir).drop(DAY_COLUMN), target)
    return tables.read_table(spark, target, FEED_SCHEMA)


def load_message_actions(spark: SparkSession, data_dir: str, *, target: str | None = None) -> DataFrame:
    """Replace the table at ``target`` by the message log (receiver as ``receiver_id``)."""
    target = target or f"{run_folder(spark, 'load_message_actions')}/message_actions"
    tables.replace_table(messages_from_dir(spark, data_dir).drop(DAY_COLUMN), target)
    return tables.read_table(spark, target, MESSAGE_SCHEMA)
