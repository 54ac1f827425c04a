"""Load the raw logs and the rule table with their declared schemas.

A load checks the file schema against the declaration before any job runs: a missing
column, a doubled receiver column or a type that cannot hold the declared values
raises :class:`SchemaMismatch`. Lossless widenings (``int`` to ``bigint``) are cast;
everything else must match exactly. Values are never trimmed, recoded or deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedpulse.functions.timeframe import DAY_COLUMN
from feedpulse.sources.schemas import (
    FEED_SCHEMA,
    MESSAGE_SCHEMA,
    RECEIVER_SPELLINGS,
    RULES_SCHEMA,
)


DAY_PARTITION_SETTING = "feedpulse.day_partition"


class SchemaMismatch(ValueError):
    """The source does not carry the declared columns and types."""


_INTEGRAL_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


def _fits(source: T.DataType, target: T.DataType) -> bool:
    if source == target:
        return True
    s, t = type(source), type(target)
    if s in _INTEGRAL_WIDTH and t in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[s] <= _INTEGRAL_WIDTH[t]
    if s is T.FloatType and t is T.DoubleType:
        return True
    if isinstance(source, T.ArrayType) and isinstance(target, T.ArrayType):
        return _fits(source.elementType, target.elementType)
    return False


def conform(
    df: DataFrame, schema: T.StructType, renames: dict[str, str] | None = None, day_partition: str | None = None
) -> DataFrame:
    """Select the declared columns of ``df`` in order, renamed and cast losslessly.

    ``renames`` maps a source name to its declared name. Extra source columns are
    dropped, except ``day_partition`` (a column holding the event date of ``time``,
    usually the folder partition), which is kept as :data:`DAY_COLUMN` for pruning.
    """
    renames = renames or {}
    by_name = {f.name: f for f in df.schema.fields}
    exprs = []
    problems = []
    for field in schema.fields:
        source_name = next((s for s, d in renames.items() if d == field.name and s in by_name), field.name)
        src = by_name.get(source_name)
        if src is None:
            problems.append(f"missing column {field.name!r}")
            continue
        if not _fits(src.dataType, field.dataType):
            problems.append(
                f"column {source_name!r} is {src.dataType.simpleString()}, declared {field.dataType.simpleString()}"
            )
            continue
        ref = f"`{source_name}`"
        if src.dataType != field.dataType:
            ref = f"CAST({ref} AS {field.dataType.simpleString()})"
        exprs.append(f"{ref} AS `{field.name}`")
    if problems:
        raise SchemaMismatch("; ".join(problems))
    if day_partition and day_partition in by_name:
        exprs.append(f"CAST(`{day_partition}` AS DATE) AS `{DAY_COLUMN}`")
    # One expression list: a single call builds the whole projection.
    return df.selectExpr(*exprs)


def conform_feed(df: DataFrame, day_partition: str | None = None) -> DataFrame:
    """Conform a raw feed DataFrame (batch or stream) to :data:`FEED_SCHEMA`."""
    return conform(df, FEED_SCHEMA, day_partition=day_partition)


def conform_messages(df: DataFrame, day_partition: str | None = None) -> DataFrame:
    """Conform a raw message DataFrame, accepting either spelling of the receiver column."""
    present = [s for s in RECEIVER_SPELLINGS if s in df.columns]
    if len(present) > 1:
        raise SchemaMismatch(f"both receiver columns present: {present}")
    renames = {present[0]: "receiver_id"} if present else {}
    return conform(df, MESSAGE_SCHEMA, renames, day_partition)


def day_partition_setting(spark: SparkSession) -> str | None:
    """The log's day-partition column, from the session setting ``feedpulse.day_partition``."""
    return spark.conf.get(DAY_PARTITION_SETTING, None) or None


def read_feed_actions(spark: SparkSession, path: str, day_partition: str | None = None) -> DataFrame:
    """The feed log at ``path`` (Parquet), conformed to the declared schema."""
    return conform_feed(spark.read.parquet(path), day_partition or day_partition_setting(spark))


def read_message_actions(spark: SparkSession, path: str, day_partition: str | None = None) -> DataFrame:
    """The message log at ``path`` (Parquet), with the receiver as ``receiver_id``."""
    return conform_messages(spark.read.parquet(path), day_partition or day_partition_setting(spark))


def read_alert_rules(spark: SparkSession, path: str) -> DataFrame:
    """The rule table: one row per monitored metric."""
    return conform(spark.read.parquet(path), RULES_SCHEMA)


def table_path(data_dir: str, name: str) -> str:
    """A table of a data folder: ``<data_dir>/<name>.parquet`` (a file or a partitioned folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def feed_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_actions(spark, table_path(data_dir, "feed_actions"))


def messages_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_message_actions(spark, table_path(data_dir, "message_actions"))


def rules_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_alert_rules(spark, table_path(data_dir, "alert_rules"))
