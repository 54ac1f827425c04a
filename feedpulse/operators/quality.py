"""Data-quality views of the raw logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATE_AFTER_MINUTES = 15
ROWS_PER_TASK = 1_000_000  # whole rows that a task holds in memory to find equal ones


def attribute_conflicts(log: DataFrame, log_name: str) -> DataFrame:
    """Users whose rows of one day carry more than one ``(gender, age, os)`` set.

    Two grouped aggregates: first per user, day and attribute set (NULLs count as
    values), then per user and day.
    """
    per_set = (
        log.where(F.col("user_id").isNotNull())
        .groupBy("user_id", F.to_date("time").alias("event_day"), "gender", "age", "os")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_set.groupBy("user_id", "event_day")
        .agg(F.count(F.lit(1)).cast("long").alias("n_sets"), F.sum("n").cast("long").alias("n_rows"))
        .where(F.col("n_sets") > 1)
        .select(F.lit(log_name).alias("log"), "user_id", "event_day", "n_sets", "n_rows")
    )


def daily_quality(log: DataFrame, log_name: str, invalid: str) -> DataFrame:
    """Rows, repeated rows, NULL users, unusable rows and late arrivals per date.

    Identical rows are collapsed by one group-by on every column (NULLs equal); the
    per-date counts are sums over those groups. ``invalid`` is a SQL condition.

    Most rows are distinct, so grouping them before the shuffle would only fill memory with a
    whole input split. They are dealt out first, to more tasks the more rows there are.
    """
    late = f"received_at > time + INTERVAL {LATE_AFTER_MINUTES} MINUTES"
    parts = log.count() // ROWS_PER_TASK + 1
    distinct_rows = log.repartition(parts, *log.columns).groupBy(*log.columns).agg(F.expr("count(*) AS n"))
    return (
        distinct_rows.groupBy(F.expr("to_date(time) AS event_day"))
        .agg(
            F.expr("CAST(sum(n) AS BIGINT) AS n_rows"),
            F.expr("CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows"),
            F.expr("CAST(coalesce(sum(CASE WHEN user_id IS NULL THEN n END), 0) AS BIGINT) AS null_user"),
            F.expr(f"CAST(coalesce(sum(CASE WHEN {invalid} THEN n END), 0) AS BIGINT) AS invalid_rows"),
            F.expr(f"CAST(coalesce(sum(CASE WHEN {late} THEN n END), 0) AS BIGINT) AS late_rows"),
        )
        .selectExpr(f"'{log_name}' AS log", "event_day", "n_rows", "repeated_rows", "null_user", "invalid_rows", "late_rows")
    )


# A feed row is unusable when its action is neither exactly ``view`` nor ``like``.
FEED_INVALID = "NOT coalesce(action IN ('view', 'like'), false)"
# A message row is unusable without a receiver.
MESSAGE_INVALID = "receiver_id IS NULL"
