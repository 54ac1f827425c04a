"""Properties over generated logs: dimension totals agree, slices compose, partitioning is irrelevant."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedpulse.operators import activity, anomaly, series, slices
from feedpulse.sources.schemas import MEASURES

AS_OF = "2025-03-02 12:00:00"
FEED = "user_id bigint, post_id bigint, action string, time timestamp_ntz, gender int, age int, os string, city string, received_at timestamp_ntz"
MSG = "user_id bigint, receiver_id bigint, time timestamp_ntz, gender int, age int, os string, city string, received_at timestamp_ntz"

minute = st.integers(min_value=0, max_value=2 * 24 * 60 - 1)
users = st.integers(min_value=1, max_value=6)
attrs = st.tuples(st.sampled_from([0, 1, 2]), st.sampled_from([18, 30, 45]), st.sampled_from(["iOS", "Android", "android"]))


def at(m):
    return dt.datetime(2025, 3, 1) + dt.timedelta(minutes=m)


feed_rows = st.lists(st.tuples(users, st.sampled_from(["view", "like", "View", None]), minute, attrs), max_size=40)
msg_rows = st.lists(st.tuples(users, st.one_of(st.none(), users), minute, attrs), max_size=30)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def frames(spark, feed, msgs, parts=1):
    f = spark.createDataFrame([(u, 1, a, at(m), *x, "c", at(m)) for u, a, m, x in feed], FEED).repartition(parts)
    g = spark.createDataFrame([(u, r, at(m), *x, "c", at(m)) for u, r, m, x in msgs], MSG).repartition(parts)
    return f, g


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@SETTINGS
@given(feed=feed_rows, msgs=msg_rows)
def test_dimension_totals_agree_without_null_attributes(spark, feed, msgs):
    f, g = frames(spark, feed, msgs)
    sliced = slices.slices(activity.user_activity(f, g, AS_OF))
    totals = {d: [0] * 6 for d in slices.DIMENSIONS}
    for r in sliced.collect():
        totals[r.dimension] = [a + getattr(r, m) for a, m in zip(totals[r.dimension], MEASURES)]
    assert totals["age"] == totals["gender"] == totals["os"]


@SETTINGS
@given(feed=feed_rows, msgs=msg_rows)
def test_all_slices_are_the_three_single_slices(spark, feed, msgs):
    f, g = frames(spark, feed, msgs)
    act = activity.user_activity(f, g, AS_OF)
    together = rows(slices.slices(act).drop("dimension"))
    apart = rows(slices.slice_by(act, "age").unionByName(slices.slice_by(act, "gender")).unionByName(slices.slice_by(act, "os")))
    assert together == apart


@SETTINGS
@given(feed=feed_rows, msgs=msg_rows)
def test_partitioning_does_not_matter(spark, feed, msgs):
    one = frames(spark, feed, msgs, 1)
    many = frames(spark, feed, msgs, 5)
    assert rows(activity.user_activity(*one, AS_OF, keep_receivers=True)) == rows(
        activity.user_activity(*many, AS_OF, keep_receivers=True)
    )
    assert rows(series.metric_series(*one)) == rows(series.metric_series(*many))


@SETTINGS
@given(feed=feed_rows, msgs=msg_rows)
def test_scan_equals_single_metric_checks(spark, feed, msgs):
    f, g = frames(spark, feed, msgs)
    long = series.metric_series(f, g)
    rules = anomaly.default_rules(spark)
    together = rows(anomaly.judge_latest(long, rules))
    apart = []
    for m in series.METRICS:
        apart += anomaly.judge_latest(long.where(long.metric == m), anomaly.default_rules(spark, (m,))).collect()
    assert together == sorted(map(tuple, apart), key=repr)
