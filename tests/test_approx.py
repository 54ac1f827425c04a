"""Approximate distinct counts stay within 5% of the exact ones and are 0 only when exact is 0."""

from feedpulse.plans import alerts, report


def within(est, exact):
    return (est == 0) == (exact == 0) and abs(est - exact) <= 0.05 * exact


def test_daily_and_weekly_dau(spark, sf001):
    assert within(report.daily_kpis_approx(spark, sf001).first().dau, report.daily_kpis(spark, sf001).first().dau)
    exact = {r.event_day: r.dau for r in report.weekly_dau(spark, sf001).collect()}
    approx = {r.event_day: r.dau for r in report.weekly_dau_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys() and all(within(approx[d], exact[d]) for d in exact)


def test_bucket_users(spark, sf001):
    approx = {(r.metric, r.ts): r.value for r in alerts.series_users_approx(spark, sf001).collect()}
    exact = {("feed_users", r.ts): r.value for r in alerts.series_feed_users(spark, sf001).collect()}
    exact.update({("message_users", r.ts): r.value for r in alerts.series_message_users(spark, sf001).collect()})
    assert approx.keys() == exact.keys()
    assert all(within(approx[k], exact[k]) for k in exact)
