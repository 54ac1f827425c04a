"""Run-clock edge cases: just after midnight, empty logs, stale latest buckets."""

import datetime as dt

from pyspark.sql import functions as F

from feedpulse.operators import anomaly, series
from feedpulse.plans import alerts
from feedpulse.sources.logs import feed_from_dir, messages_from_dir


def test_check_just_after_midnight_judges_last_evening(spark, sf001):
    v = {r.metric: r for r in alerts.alert_scan(spark, sf001, "2025-03-28 00:05:00").collect()}
    # the open bucket is 00:00, so each metric's latest bucket is from the evening before,
    # whose same-slot history starts at midnight eight days before the run's date: 7 days
    assert v["feed_users"].ts == dt.datetime(2025, 3, 27, 23, 45)
    assert v["feed_users"].n_history == 7


def test_empty_logs_give_no_verdicts(spark, sf0001):
    feed = feed_from_dir(spark, sf0001).where(F.lit(False))
    msgs = messages_from_dir(spark, sf0001).where(F.lit(False))
    long = series.metric_series(feed, msgs)
    assert anomaly.judge_latest(long, anomaly.default_rules(spark)).count() == 0
    assert alerts.alert_scan(spark, sf0001, "2026-01-01 00:00:00").count() == 0


def test_stale_latest_bucket_is_judged_again(spark, sf0001):
    # with no events after the log's end, later checks keep judging the last bucket
    a = alerts.alert_scan(spark, sf0001, "2025-03-31 01:00:00").orderBy("metric").collect()
    b = alerts.alert_scan(spark, sf0001, "2025-03-31 02:00:00").orderBy("metric").collect()
    assert [r.ts for r in a] == [r.ts for r in b] and all(r.ts < dt.datetime(2025, 3, 31) for r in a)


def test_filled_grid_judges_the_last_grid_bucket(spark, sf0001):
    rows = alerts.alert_scan_fill_gaps(spark, sf0001, "2025-03-31 01:07:00").collect()
    assert {r.ts for r in rows} == {dt.datetime(2025, 3, 31, 0, 45)}
    counts = [r for r in rows if r.metric != "ctr"]
    assert all(r.value == 0.0 for r in counts)
    assert all(r.direction in ("ok", "low") for r in counts)
    assert all(r.deviation == 1.0 for r in counts if r.direction == "low")


def test_sweep_at_the_rule_multiplier_equals_backtest(spark, sf0001):
    sweep = {(r.metric, r.k): r for r in alerts.alert_multiplier_sweep(spark, sf0001).collect()}
    bt = alerts.alert_backtest(spark, sf0001)
    for metric in ("feed_users", "message_users", "ctr", "messages"):
        rows = bt.where(F.col("metric") == metric)
        s = sweep[(metric, 3.0)]
        assert s.n_buckets == rows.count()
        assert s.n_low == rows.where("direction = 'low'").count()
        assert s.n_high == rows.where("direction = 'high'").count()


def test_equal_rows_are_counted_by_more_tasks_the_more_rows_there_are(spark, monkeypatch):
    from feedpulse.operators import quality

    monkeypatch.setattr(quality, "ROWS_PER_TASK", 10)
    rows = spark.range(60).selectExpr(
        "id DIV 2 AS user_id", "'view' AS action", "TIMESTAMP_NTZ '2025-03-05 12:00:00' AS time", "TIMESTAMP_NTZ '2025-03-05 12:00:01' AS received_at"
    )
    found = quality.daily_quality(rows, "feed", quality.FEED_INVALID)
    assert [tuple(r)[2:] for r in found.collect()] == [(60, 30, 0, 0, 0)]
    assert ", 7), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
