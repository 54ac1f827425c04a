"""A hand-worked day of feed and message rows, checked against counts worked by hand."""

import datetime as dt

import pytest

from feedpulse.operators import activity, slices

AS_OF = "2022-05-24 12:00:00"
FEED = "user_id bigint, post_id bigint, action string, time timestamp_ntz, gender int, age int, os string, city string, received_at timestamp_ntz"
MSG = "user_id bigint, receiver_id bigint, time timestamp_ntz, gender int, age int, os string, city string, received_at timestamp_ntz"


def ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture(scope="module")
def logs(spark):
    feed_rows = [
        (1, "2022-05-23 00:00:00", "view", 0, 20, "iOS"),
        (1, "2022-05-23 10:00:00", "view", 0, 20, "iOS"),
        (1, "2022-05-23 10:01:00", "like", 0, 20, "iOS"),
        (2, "2022-05-23 23:59:59", "view", 1, 30, "Android"),
        (4, "2022-05-22 23:59:59", "like", 0, 30, "Android"),
        (2, "2022-05-24 00:00:00", "view", 1, 30, "Android"),
        (2, "2022-05-17 00:00:00", "view", 1, 30, "Android"),
        (2, "2022-05-16 23:59:59", "view", 1, 30, "Android"),
    ]
    feed = spark.createDataFrame(
        [(u, 1, a, ts(t), g, age, os, "x", ts(t)) for u, t, a, g, age, os in feed_rows], FEED
    )
    attrs = {1: (0, 20, "iOS"), 3: (1, 20, "Android"), 4: (0, 30, "Android")}
    pairs = [(1, 2), (1, 2), (1, 3), (3, 1), (3, 5), (4, 1)]
    t = ts("2022-05-23 09:00:00")
    messages = spark.createDataFrame([(s, r, t, *attrs[s], "x", t) for s, r in pairs], MSG)
    return feed, messages


def test_slices(logs):
    feed, messages = logs
    act = activity.user_activity(feed, messages, AS_OF)
    got = {
        r.metric: tuple(r)[2:]
        for r in slices.slice_by(act, "age").union(slices.slice_by(act, "gender")).union(slices.slice_by(act, "os")).collect()
    }
    assert got == {
        "20": (1, 2, 5, 4, 3, 2),
        "30": (0, 1, 1, 1, 0, 0),
        "famale": (1, 2, 4, 3, 2, 1),
        "male": (0, 1, 2, 2, 1, 1),
        "Android": (0, 1, 3, 3, 1, 1),
        "iOS": (1, 2, 3, 2, 2, 1),
    }


def test_receivers_kept_and_distinct_senders(logs):
    feed, messages = logs
    kept = activity.user_activity(feed, messages, AS_OF, keep_receivers=True, distinct_senders=True)
    rows = {r.user_id: r for r in kept.collect()}
    # user 2 received two messages from user 1 and sent nothing: kept on the feed row
    assert (rows[2].message_sent, rows[2].messages_received, rows[2].users_received) == (0, 2, 1)
    assert (rows[2].likes, rows[2].views) == (0, 1)
    # user 5 appears only as a receiver: a new row with no attributes
    assert rows[5].gender is None and rows[5].likes is None and rows[5].messages_received == 1
    # user 1 heard from users 3 and 4
    assert rows[1].users_received == 2


def test_sender_with_two_attribute_sets_gets_received_totals_twice(spark):
    t = ts("2022-05-23 09:00:00")
    # user 1 sends from two operating systems the same day; user 2 writes to user 1
    messages = spark.createDataFrame(
        [(1, 2, t, 0, 20, "iOS", "x", t), (1, 3, t, 0, 20, "Android", "x", t), (2, 1, t, 1, 30, "Linux", "x", t)], MSG
    )
    feed = spark.createDataFrame([], FEED)
    rows = {(r.user_id, r.os): r for r in activity.user_message_activity(messages, AS_OF).collect()}
    assert rows[(1, "iOS")].messages_received == 1 and rows[(1, "Android")].messages_received == 1
    sliced = {r.metric: r for r in slices.slice_by(activity.user_activity(feed, messages, AS_OF), "os").collect()}
    assert sliced["iOS"].messages_received == 1 and sliced["Android"].messages_received == 1
    assert sliced["Linux"].messages_received == 1


def test_backfill_keeps_days_apart(spark, logs):
    feed, messages = logs
    every = activity.user_activity(feed, messages, None)
    for day in ("2022-05-17", "2022-05-22", "2022-05-23"):
        as_of = (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()
        one = activity.user_activity(feed, messages, as_of)
        got = sorted(map(tuple, every.where(every.event_day == dt.date.fromisoformat(day)).collect()), key=repr)
        assert got == sorted(map(tuple, one.collect()), key=repr)
