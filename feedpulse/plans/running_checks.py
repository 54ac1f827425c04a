"""Anomaly checks from a running store: each reads what arrived since the last one, not eight days of logs.

The store is a folder with four tables, each divided by the check time ``until`` which a run ends at:

* ``users``: the users of each bucket, added by the run that saw them first, so a late row of a
  user who was there already counts once;
* ``verdicts``: what each check found; later rows never change it;
* ``series``: the buckets of the lookback as ``(metric, ts, value)``;
* ``buckets``: the counts behind them. It is written last and completes the run.

A run starts from the last completed one before it and replaces its own parts only, so a failed
run can be repeated. Parts older than the lookback are not read any more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.timeframe import lookback_frame, ntz, parse_as_of
from feedpulse.operators import anomaly, arrivals
from feedpulse.plans.alerts import replay_as_ofs
from feedpulse.plans.clock import DEFAULT_REPLAY_DAY
from feedpulse.session import checkpointed, run_folder
from feedpulse.sources.logs import feed_from_dir, messages_from_dir, rules_from_dir
from feedpulse.sources.schemas import VERDICT_COLUMNS
from feedpulse.sources.tables import read_or_empty

_BUCKET = "log string, ts timestamp_ntz"
SCHEMAS = {
    "users": f"{_BUCKET}, user_id bigint, check timestamp_ntz, until string, day date",
    "buckets": f"{_BUCKET}, {', '.join(f'{c} bigint' for c in arrivals.COUNTS)}, until string",
    "series": "metric string, ts timestamp_ntz, value double, until string",
    "verdicts": "as_of timestamp_ntz, metric string, ts timestamp_ntz, value double, n_history bigint, q1 double, median double,"
    " q3 double, lower double, upper double, direction string, is_anomaly boolean, deviation double, until string",
}
CHECKS_AT_ONCE = 24


def _key(as_of: dt.datetime) -> str:
    return as_of.strftime("%Y%m%dT%H%M%S%f")


def read_store(spark: SparkSession, store: str, table: str) -> DataFrame:
    """A table of the store with the end of the run that wrote each row (``until``)."""
    return read_or_empty(spark, f"{store}/{table}", T.StructType.fromDDL(SCHEMAS[table]))


def current_series(spark: SparkSession, store: str) -> DataFrame:
    """``metric, ts, value`` of the lookback as the last run left it."""
    rows = read_store(spark, store, "series")
    last = rows.agg(F.max("until")).first()[0]
    return rows.where(F.col("until") == last).select("metric", "ts", "value")


def run_checks(
    feed: DataFrame, messages: DataFrame, rules: DataFrame, store: str, as_ofs: list[dt.datetime]
) -> None:
    """Run the checks at ``as_ofs`` on the rows received before each, and bring ``store`` up to date.

    A schedule passes one check time; a replay can pass many, which gives the same verdicts in
    one go. An empty store first takes up the whole lookback.
    """
    spark = rules.sparkSession
    checks = sorted(parse_as_of(t) for t in as_ofs)
    start, until = lookback_frame(checks[0])[0], _key(checks[-1])
    before = read_store(spark, store, "buckets").where(F.col("until") < _key(checks[0]))
    known = before.agg(F.max("until")).first()[0]

    def arrived(log: DataFrame) -> DataFrame:
        rows = log.where((F.col("received_at") < ntz(checks[-1])) & (F.col("time") >= ntz(start)))
        return rows if known is None else rows.where(F.col("received_at") >= ntz(dt.datetime.strptime(known, "%Y%m%dT%H%M%S%f")))

    rows = checkpointed(arrivals.arrived_by_user(arrived(feed), arrived(messages), checks))
    # Stored users are read for the buckets that got rows: at most 96 a day of the lookback.
    touched = [r["ts"] for r in rows.select("ts").distinct().collect()]
    stored = read_store(spark, store, "users").where(
        (F.col("until") <= (known or "")) & F.col("ts").isin(touched) & F.col("day").isin({t.date() for t in touched})
    )
    found = arrivals.new_users(rows, stored).withColumn("day", F.to_date("ts"))
    found.write.mode("overwrite").partitionBy("day").parquet(f"{store}/users/until={until}")
    users = read_store(spark, store, "users").where(F.col("until") == until)

    last_state = before.where((F.col("until") == known) & (F.col("ts") >= ntz(start))).drop("until")
    buckets = checkpointed(arrivals.buckets_at_checks(last_state, rows, users, checks))
    series = checkpointed(arrivals.series_at_checks(buckets))
    verdicts = anomaly.judge_latest(series, rules, keys=("as_of", "metric")).select("as_of", *VERDICT_COLUMNS)
    at_end = F.col("as_of") == ntz(checks[-1])
    for table, part in (
        ("verdicts", verdicts),
        ("series", series.where(at_end).select("metric", "ts", "value")),
        ("buckets", buckets.where(at_end).drop("as_of")),
    ):
        part.coalesce(1).write.mode("overwrite").parquet(f"{store}/{table}/until={until}")


def alert_checks_as_received(
    spark: SparkSession, data_dir: str, day=None, *, store: str | None = None, checks_at_once: int = CHECKS_AT_ONCE
) -> DataFrame:
    """The verdicts of a day's 96 checks (00:15 to 24:00), each on the rows received by then.

    ``store`` carries the buckets from run to run; without it a new one is made. Every run takes
    ``checks_at_once`` checks.
    """
    store = store or f"{run_folder(spark, 'running_checks')}/store"
    feed, messages, rules = feed_from_dir(spark, data_dir), messages_from_dir(spark, data_dir), rules_from_dir(spark, data_dir)
    checks = replay_as_ofs(DEFAULT_REPLAY_DAY if day is None else day)
    for i in range(0, len(checks), checks_at_once):
        run_checks(feed, messages, rules, store, checks[i : i + checks_at_once])
    mine = (F.col("as_of") >= ntz(checks[0])) & (F.col("as_of") <= ntz(checks[-1]))
    return read_store(spark, store, "verdicts").where(mine).drop("until")
