"""Every batch query against its DuckDB statement, on the sample tables and the odd copy."""

import pytest
from compare import diff, duck, rows_of

from feedpulse.plans import alerts, alerts_sql, audience, audience_sql, etl, etl_sql, event_store, event_store_sql, jobs
from feedpulse.plans import loads, loads_sql, quality, quality_sql, report, report_sql
from feedpulse.plans.clock import DEFAULT_AS_OF, DEFAULT_REPLAY_DAY
from feedpulse.plans.sql_params import render

CASES = {
    "load_feed_actions": (loads.load_feed_actions, loads_sql.LOAD_FEED_ACTIONS_SQL),
    "load_message_actions": (loads.load_message_actions, loads_sql.LOAD_MESSAGE_ACTIONS_SQL),
    "daily_kpis": (report.daily_kpis, report_sql.DAILY_KPIS_SQL),
    "daily_report_message": (report.daily_report_message, report_sql.DAILY_REPORT_MESSAGE_SQL),
    "weekly_dau": (report.weekly_dau, report_sql.WEEKLY_DAU_SQL),
    "weekly_views": (report.weekly_views, report_sql.WEEKLY_VIEWS_SQL),
    "weekly_likes": (report.weekly_likes, report_sql.WEEKLY_LIKES_SQL),
    "weekly_ctr": (report.weekly_ctr, report_sql.WEEKLY_CTR_SQL),
    "weekly_chart_series": (report.weekly_chart_series, report_sql.WEEKLY_CHART_SERIES_SQL),
    "daily_kpis_by_day": (report.daily_kpis_by_day, report_sql.DAILY_KPIS_BY_DAY_SQL),
    "weekly_active_users": (report.weekly_active_users, report_sql.WEEKLY_ACTIVE_USERS_SQL),
    "messenger_daily_kpis": (report.messenger_daily_kpis, report_sql.MESSENGER_DAILY_KPIS_SQL),
    "user_retention": (audience.user_retention, audience_sql.USER_RETENTION_SQL),
    "audience_growth_weekly": (audience.audience_growth_weekly, audience_sql.AUDIENCE_GROWTH_WEEKLY_SQL),
    "weekly_post_engagement": (audience.weekly_post_engagement, audience_sql.WEEKLY_POST_ENGAGEMENT_SQL),
    "rolling_active_users": (audience.rolling_active_users, audience_sql.ROLLING_ACTIVE_USERS_SQL),
    "user_sessions": (audience.user_sessions, audience_sql.USER_SESSIONS_SQL),
    "user_profile_history": (audience.user_profile_history, audience_sql.USER_PROFILE_HISTORY_SQL),
    "event_store_job": (event_store.event_store_job, event_store_sql.EVENT_STORE_SQL),
    "daily_report_job": (jobs.daily_report_job, report_sql.DAILY_KPIS_SQL),
    "user_feed_activity": (etl.user_feed_activity, etl_sql.USER_FEED_ACTIVITY_SQL),
    "user_messages_sent": (etl.user_messages_sent, etl_sql.USER_MESSAGES_SENT_SQL),
    "user_messages_received": (etl.user_messages_received, etl_sql.USER_MESSAGES_RECEIVED_SQL),
    "user_messages_received_distinct_senders": (
        etl.user_messages_received_distinct_senders,
        etl_sql.USER_MESSAGES_RECEIVED_DISTINCT_SENDERS_SQL,
    ),
    "user_message_activity": (etl.user_message_activity, etl_sql.USER_MESSAGE_ACTIVITY_SQL),
    "user_activity": (etl.user_activity, etl_sql.USER_ACTIVITY_SQL),
    "user_activity_keep_receivers": (etl.user_activity_keep_receivers, etl_sql.USER_ACTIVITY_KEEP_RECEIVERS_SQL),
    "user_activity_all_days": (etl.user_activity_all_days, etl_sql.USER_ACTIVITY_ALL_DAYS_SQL),
    "slice_by_age": (etl.slice_by_age, etl_sql.SLICE_BY_AGE_SQL),
    "slice_by_gender": (etl.slice_by_gender, etl_sql.SLICE_BY_GENDER_SQL),
    "slice_by_os": (etl.slice_by_os, etl_sql.SLICE_BY_OS_SQL),
    "daily_slices": (etl.daily_slices, etl_sql.DAILY_SLICES_SQL),
    "daily_slices_with_dimension": (etl.daily_slices_with_dimension, etl_sql.DAILY_SLICES_WITH_DIMENSION_SQL),
    "daily_slices_corrected": (etl.daily_slices_corrected, etl_sql.DAILY_SLICES_CORRECTED_SQL),
    "daily_slices_all_days": (etl.daily_slices_all_days, etl_sql.DAILY_SLICES_ALL_DAYS_SQL),
    "daily_slices_table": (jobs.daily_slices_table, etl_sql.DAILY_SLICES_TABLE_SQL),
    "slice_totals_check": (etl.slice_totals_check, etl_sql.SLICE_TOTALS_CHECK_SQL),
    "user_attribute_conflicts": (quality.user_attribute_conflicts, quality_sql.USER_ATTRIBUTE_CONFLICTS_SQL),
    "log_quality_daily": (quality.log_quality_daily, quality_sql.LOG_QUALITY_DAILY_SQL),
    "series_feed_users": (alerts.series_feed_users, alerts_sql.SERIES_FEED_USERS_SQL),
    "series_message_users": (alerts.series_message_users, alerts_sql.SERIES_MESSAGE_USERS_SQL),
    "series_views": (alerts.series_views, alerts_sql.SERIES_VIEWS_SQL),
    "series_likes": (alerts.series_likes, alerts_sql.SERIES_LIKES_SQL),
    "series_ctr": (alerts.series_ctr, alerts_sql.SERIES_CTR_SQL),
    "series_messages": (alerts.series_messages, alerts_sql.SERIES_MESSAGES_SQL),
    "metric_series_long": (alerts.metric_series_long, alerts_sql.METRIC_SERIES_LONG_SQL),
    "metric_series_filled": (alerts.metric_series_filled, alerts_sql.METRIC_SERIES_FILLED_SQL),
    "alert_feed_users": (alerts.alert_feed_users, alerts_sql.ALERT_FEED_USERS_SQL),
    "alert_message_users": (alerts.alert_message_users, alerts_sql.ALERT_MESSAGE_USERS_SQL),
    "alert_views": (alerts.alert_views, alerts_sql.ALERT_VIEWS_SQL),
    "alert_likes": (alerts.alert_likes, alerts_sql.ALERT_LIKES_SQL),
    "alert_ctr": (alerts.alert_ctr, alerts_sql.ALERT_CTR_SQL),
    "alert_messages": (alerts.alert_messages, alerts_sql.ALERT_MESSAGES_SQL),
    "alert_scan": (alerts.alert_scan, alerts_sql.ALERT_SCAN_SQL),
    "alert_scan_min_history": (alerts.alert_scan_min_history, alerts_sql.ALERT_SCAN_MIN_HISTORY_SQL),
    "alert_scan_fill_gaps": (alerts.alert_scan_fill_gaps, alerts_sql.ALERT_SCAN_FILL_GAPS_SQL),
    "alert_outbox": (alerts.alert_outbox, alerts_sql.ALERT_OUTBOX_SQL),
    "alert_check_job": (jobs.alert_check_job, alerts_sql.ALERT_CHECK_JOB_SQL),
    "alert_backtest": (alerts.alert_backtest, alerts_sql.ALERT_BACKTEST_SQL),
    "alert_backtest_summary": (alerts.alert_backtest_summary, alerts_sql.ALERT_BACKTEST_SUMMARY_SQL),
    "alert_multiplier_sweep": (alerts.alert_multiplier_sweep, alerts_sql.ALERT_MULTIPLIER_SWEEP_SQL),
    "alert_thresholds": (alerts.alert_thresholds, alerts_sql.ALERT_THRESHOLDS_SQL),
    "alert_replay_day": (jobs.alert_replay_day, alerts_sql.ALERT_REPLAY_DAY_SQL),
}


def check(spark, data_dir, name):
    run, sql = CASES[name]
    df = run(spark, data_dir)
    cols, rows = duck(data_dir, render(sql, DEFAULT_AS_OF, DEFAULT_REPLAY_DAY))
    problem = diff(df.columns, rows_of(df), cols, rows)
    assert problem is None, f"{name}: {problem}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, sf001, name):
    check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_on_odd_rows(spark, odd, name):
    check(spark, odd, name)


@pytest.mark.parametrize(
    "name", ["alert_backtest", "alert_thresholds", "daily_slices", "daily_slices_all_days", "series_users_approx"]
)
def test_results_do_not_depend_on_session_time_zone(spark, sf001, name):
    # A zone with a daylight-saving gap inside the sample month (2025-03-09 02:00-03:00).
    if name not in CASES:
        run = getattr(alerts, name)
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        want = sorted(rows_of(run(spark, sf001)), key=repr)
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        try:
            got = sorted(rows_of(run(spark, sf001)), key=repr)
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert got == want
        return
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        check(spark, sf001, name)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
