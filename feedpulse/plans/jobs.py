"""Scheduled jobs with side outputs: report delivery, slice-table loads and alert checks.

Each job returns its main result as a DataFrame and writes its tables under folders
the caller names. Reruns are idempotent: outboxes append only new keys, tables are
replaced whole or per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedpulse.functions.timeframe import floor_bucket, lookback_frame, ntz, within_days, yesterday
from feedpulse.operators import activity, anomaly, kpis, notifications, series, slices
from feedpulse.plans import alerts
from feedpulse.plans.clock import DEFAULT_REPLAY_DAY, resolve_as_of
from feedpulse.session import run_folder, shared_root
from feedpulse.sources import tables
from feedpulse.sources.logs import feed_from_dir, messages_from_dir, rules_from_dir
from feedpulse.sources.schemas import OUTBOX_KEYS, OUTBOX_SCHEMA, SLICE_TABLE_SCHEMA

REPORT_CHANNEL = "daily-report"
CHART_SCHEMA = T.StructType(
    [
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("series", T.StringType()),
        T.StructField("event_day", T.DateType()),
        T.StructField("value", T.DoubleType()),
    ]
)
RUN_PARTITION = "run"
RUN_INTERVAL = dt.timedelta(hours=24)


def _run_key(as_of: dt.datetime) -> str:
    return as_of.strftime("%Y%m%dT%H%M%S%f")


def daily_report_job(
    spark: SparkSession,
    data_dir: str,
    as_of=None,
    *,
    outbox_path: str | None = None,
    chart_path: str | None = None,
    channel: str = REPORT_CHANNEL,
) -> DataFrame:
    """Yesterday's KPIs (one row, zeros on an empty day).

    Side outputs: the summary text appended to the outbox once per day, and this
    ``as_of``'s seven-day chart series replacing its earlier rows in the chart table.
    Without paths, both tables go to a new run folder under the shared root.
    """
    as_of = resolve_as_of(spark, as_of)
    if outbox_path is None or chart_path is None:
        folder = run_folder(spark, "daily_report")
        outbox_path = outbox_path or f"{folder}/outbox"
        chart_path = chart_path or f"{folder}/charts"
    # One scan of the week feeds both outputs: its per-day aggregate (at most 7 rows)
    # is materialized once, then the summary and the chart series are read from it.
    shared_root(spark)
    counts = kpis.weekly_counts(feed_from_dir(spark, data_dir), as_of).checkpoint(eager=True)
    summary = kpis.summary_from_counts(counts, as_of)
    text = notifications.report_text(summary).select(
        F.lit(channel).alias("channel"),
        F.lit("daily_report").alias("metric"),
        F.col("event_day").cast("timestamp_ntz").alias("ts"),
        F.lit(1).alias("seq"),
        "text",
    )
    tables.append_new(text, outbox_path, OUTBOX_KEYS, OUTBOX_SCHEMA)
    chart = kpis.chart_series(counts).select(ntz(as_of).alias("as_of"), "series", "event_day", "value")
    # The run's own partition is replaced even when there are no points.
    chart.write.mode("overwrite").parquet(f"{chart_path}/{RUN_PARTITION}={_run_key(as_of)}")
    return summary


def read_chart_table(spark: SparkSession, chart_path: str) -> DataFrame:
    full = T.StructType(list(CHART_SCHEMA.fields) + [T.StructField(RUN_PARTITION, T.StringType())])
    return tables.read_or_empty(spark, chart_path, full).drop(RUN_PARTITION)


def daily_slices_table(spark: SparkSession, data_dir: str, as_of=None, *, target: str | None = None) -> DataFrame:
    """Replace the slice table at ``target`` with yesterday's slices; return it as read back."""
    as_of = resolve_as_of(spark, as_of)
    target = target or f"{run_folder(spark, 'daily_slices')}/table"
    act = activity.user_activity(feed_from_dir(spark, data_dir), messages_from_dir(spark, data_dir), as_of)
    shared_root(spark)
    tables.replace_table(slices.as_stored(slices.slices(act)).checkpoint(eager=True), target)
    return tables.read_table(spark, target, SLICE_TABLE_SCHEMA)


def backfill_as_ofs(spark: SparkSession) -> list[dt.datetime]:
    """A backfill list around the run clock: three days, one repeated, out of order."""
    base = resolve_as_of(spark)
    return [base, base - dt.timedelta(days=2), base - dt.timedelta(days=1), base]


def daily_slices_history(
    spark: SparkSession, data_dir: str, as_ofs=None, *, target: str | None = None
) -> DataFrame:
    """Upsert the slice table per day for every run in ``as_ofs`` (any order, repeats allowed).

    All runs are computed in one job over the union of their days; each day's
    partition is then replaced (a day without log rows is left empty), so other days
    stay as they are.
    """
    as_ofs = backfill_as_ofs(spark) if as_ofs is None else as_ofs
    target = target or f"{run_folder(spark, 'slice_history')}/table"
    days = sorted({yesterday(resolve_as_of(spark, a)) for a in as_ofs})
    feed, messages = feed_from_dir(spark, data_dir), messages_from_dir(spark, data_dir)
    if days:
        act = activity.user_activity(within_days(feed, days), within_days(messages, days), None)
        shared_root(spark)
        tables.replace_days(slices.as_stored(slices.slices(act)), target, "event_day", days)
    return tables.read_days(spark, target, SLICE_TABLE_SCHEMA)


def read_slices(spark: SparkSession, target: str) -> DataFrame:
    """The rows of a slice table that is kept by day."""
    return tables.read_days(spark, target, SLICE_TABLE_SCHEMA)


def daily_slices_restate(
    spark: SparkSession, data_dir: str, as_of=None, *, target: str | None = None, since_last_run: dt.timedelta = RUN_INTERVAL
) -> DataFrame:
    """Publish yesterday's slices and once more every earlier day that got rows since the last run.

    The run sees the rows received before ``as_of``. It first looks through the arrivals of
    ``since_last_run`` for the dates they belong to, then computes these dates from all their
    rows, and replaces them in the slice table at ``target``; other days stay as they are. A
    rerun changes nothing. Returns the rows of the days it published.
    """
    as_of = resolve_as_of(spark, as_of)
    target = target or f"{run_folder(spark, 'restate')}/table"
    feed, messages = (
        log.where(F.col("received_at") < ntz(as_of)) for log in (feed_from_dir(spark, data_dir), messages_from_dir(spark, data_dir))
    )
    arrived = [
        log.where((F.col("received_at") >= ntz(as_of - since_last_run)) & (F.col("time") < ntz(yesterday(as_of)))).select("time")
        for log in (feed, messages)
    ]
    late = arrived[0].unionByName(arrived[1]).select(F.to_date("time").alias("day")).distinct().collect()
    days = sorted({yesterday(as_of), *(row["day"] for row in late)})
    act = activity.user_activity(within_days(feed, days), within_days(messages, days), None)
    shared_root(spark)
    tables.replace_days(slices.as_stored(slices.slices(act)), target, "event_day", days)
    return read_slices(spark, target).where(F.to_date("event_day").isin(days))


def alert_check_job(spark: SparkSession, data_dir: str, as_of=None, *, outbox_path: str | None = None) -> DataFrame:
    """One 15-minute check: verdicts per metric; anomaly texts appended to the outbox once."""
    as_of = resolve_as_of(spark, as_of)
    outbox_path = outbox_path or f"{run_folder(spark, 'alert_check')}/outbox"
    shared_root(spark)
    verdicts = alerts.alert_scan(spark, data_dir, as_of).checkpoint(eager=True)
    rules = rules_from_dir(spark, data_dir)
    tables.append_new(notifications.alert_outbox(verdicts, rules), outbox_path, OUTBOX_KEYS, OUTBOX_SCHEMA)
    return verdicts


def read_outbox(spark: SparkSession, outbox_path: str) -> DataFrame:
    return tables.read_or_empty(spark, outbox_path, OUTBOX_SCHEMA)


def replay_outbox(long: DataFrame, rules: DataFrame, as_ofs: list[dt.datetime]) -> DataFrame:
    """Outbox rows of the checks at ``as_ofs``, each key once with its first run's text.

    All checks are evaluated in one job. Each run's current bucket per metric is the
    last series bucket before the run's open bucket (an as-of lookup done with a
    window over the metric's series, which spans only the replayed frames); its
    history is the same-slot buckets inside that run's lookback frame.
    """
    spark = long.sparkSession
    runs = spark.createDataFrame(
        [(floor_bucket(t), lookback_frame(t)[0]) for t in as_ofs], "run_ts timestamp_ntz, frame_start timestamp_ntz"
    ).select("*", F.explode(F.array(*[F.lit(m) for m in series.METRICS])).alias("metric"))
    marks = runs.select(
        "metric", F.col("run_ts").alias("ts"), F.lit(0).alias("kind"), F.lit(None).cast("struct<ts:timestamp_ntz,hm:string,value:double>").alias("point"), "run_ts", "frame_start"
    )
    points = long.select(
        "metric",
        "ts",
        F.lit(1).alias("kind"),
        F.struct("ts", "hm", "value").alias("point"),
        F.lit(None).cast("timestamp_ntz").alias("run_ts"),
        F.lit(None).cast("timestamp_ntz").alias("frame_start"),
    )
    before = Window.partitionBy("metric").orderBy("ts", "kind").rowsBetween(Window.unboundedPreceding, -1)
    current = (
        marks.unionByName(points)
        .withColumn("cur", F.last("point", ignorenulls=True).over(before))
        .where((F.col("kind") == 0) & F.col("cur").isNotNull() & (F.col("cur.ts") >= F.col("frame_start")))
        .select(
            "metric",
            "run_ts",
            "frame_start",
            F.col("cur.ts").alias("cur_ts"),
            F.col("cur.hm").alias("cur_hm"),
            F.col("cur.value").alias("value"),
        )
    )
    verdicts = anomaly.judge_current(current, long, rules, ("metric", "run_ts"))
    texts = notifications.alert_outbox(verdicts, rules, keep=("run_ts",))
    first = texts.groupBy(*OUTBOX_KEYS).agg(F.min_by("text", "run_ts").alias("text"))
    return first.select(*OUTBOX_SCHEMA.fieldNames())


def alert_replay(
    spark: SparkSession,
    data_dir: str,
    as_ofs: list,
    outbox_path: str,
    *,
    sequential: bool = False,
) -> DataFrame:
    """Run the checks at ``as_ofs`` (in time order) against the outbox at ``outbox_path``.

    ``sequential=True`` runs :func:`alert_check_job` once per check time; the default
    evaluates all checks in one job and appends each key's first text, which leaves
    the same outbox.
    """
    as_ofs = sorted(resolve_as_of(spark, t) for t in as_ofs)
    if sequential:
        for t in as_ofs:
            alert_check_job(spark, data_dir, t, outbox_path=outbox_path)
        return read_outbox(spark, outbox_path)
    frame = (lookback_frame(as_ofs[0])[0], floor_bucket(as_ofs[-1]))
    # The replayed series is read twice below; it holds one row per metric and bucket
    # of the frame, so it is materialized once in the shared checkpoint folder.
    shared_root(spark)
    long = series.metric_series(feed_from_dir(spark, data_dir), messages_from_dir(spark, data_dir), frame)
    long = long.checkpoint(eager=True)
    rules = rules_from_dir(spark, data_dir)
    tables.append_new(replay_outbox(long, rules, as_ofs), outbox_path, OUTBOX_KEYS, OUTBOX_SCHEMA)
    return read_outbox(spark, outbox_path)


def alert_replay_day(
    spark: SparkSession,
    data_dir: str,
    day=None,
    *,
    outbox_path: str | None = None,
    sequential: bool = False,
) -> DataFrame:
    """Replay the 96 checks of ``day`` (00:15 to 24:00) in order against one empty outbox."""
    day = DEFAULT_REPLAY_DAY if day is None else day
    outbox_path = outbox_path or f"{run_folder(spark, 'alert_replay')}/outbox"
    return alert_replay(spark, data_dir, alerts.replay_as_ofs(day), outbox_path, sequential=sequential)
