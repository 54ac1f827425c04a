"""Plan shape: time frames and columns reach the Parquet scan, no Python in the plans."""

import re

import pytest

from feedpulse.plans import alerts, etl, quality, report


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_yesterday_filter_reaches_scan(spark, sf001):
    p = plan(report.daily_kpis(spark, sf001))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time,2025-03-27T00:00)" in p
    assert "LessThan(time,2025-03-28T00:00)" in p
    assert "ReadSchema: struct<user_id:bigint,action:string,time:timestamp_ntz>" in p


def test_lookback_filter_reaches_scan(spark, sf001):
    p = plan(alerts.metric_series_long(spark, sf001))
    assert "GreaterThanOrEqual(time,2025-03-20T00:00)" in p and "LessThan(time,2025-03-28T11:30)" in p
    assert "post_id" not in p.split("ReadSchema")[1].split("\n")[0]


def test_slices_prune_unused_columns(spark, sf001):
    p = plan(etl.daily_slices(spark, sf001))
    for line in p.split("\n"):
        if "ReadSchema" in line:
            assert "city" not in line and "received_at" not in line and "post_id" not in line


@pytest.mark.parametrize(
    "run",
    [report.daily_kpis, report.weekly_chart_series, etl.user_activity, etl.daily_slices_corrected,
     quality.log_quality_daily, alerts.alert_scan, alerts.alert_backtest, alerts.alert_thresholds],
)
def test_no_python_in_plans(spark, sf001, run):
    p = plan(run(spark, sf001))
    assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_one_exchange_for_user_activity_aggregate(spark, sf001):
    # feed and message rows are aggregated together: no sort-merge full outer join
    p = plan(etl.user_activity(spark, sf001))
    assert "FullOuter" not in p


@pytest.mark.parametrize("run", [alerts.series_views, alerts.series_likes, alerts.series_ctr, alerts.series_messages])
def test_single_series_count_no_users(spark, sf001, run):
    assert "distinct" not in plan(run(spark, sf001)).lower()


def test_single_action_is_filtered_before_grouping(spark, sf001):
    assert re.search(r"Filter .*action#\d+ = view", plan(alerts.series_views(spark, sf001)))
