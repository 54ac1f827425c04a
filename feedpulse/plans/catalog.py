"""The daily ETL between tables of the session's catalog, all given by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedpulse.operators import activity, slices
from feedpulse.plans.clock import resolve_as_of
from feedpulse.sources.logs import conform_feed, conform_messages, day_partition_setting


def daily_slices_between_tables(
    spark: SparkSession, feed_table: str, message_table: str, target_table: str, as_of=None
) -> DataFrame:
    """Create or replace ``target_table`` with yesterday's slices; return it as read back.

    Names may carry a database. The rows are written to a table of their own (``<target>_next``),
    which takes the target's name once it is complete. A failure before that leaves the target as
    it was; readers may briefly find no table, never a part of one.
    """
    partition = day_partition_setting(spark)
    feed = conform_feed(spark.table(feed_table), partition)
    messages = conform_messages(spark.table(message_table), partition)
    rows = slices.as_stored(slices.slices(activity.user_activity(feed, messages, resolve_as_of(spark, as_of))))
    rows.write.format("parquet").mode("overwrite").saveAsTable(f"{target_table}_next")
    spark.sql(f"DROP TABLE IF EXISTS {target_table}")
    spark.sql(f"ALTER TABLE {target_table}_next RENAME TO {target_table}")
    return spark.table(target_table)
