"""Visits, stored user sets, the event store and the return forecast on small and sample logs."""

import datetime as dt

from pyspark.sql import functions as F

from feedpulse.operators import active_days, sessions
from feedpulse.operators.forecast import return_chances
from feedpulse.plans import audience, event_store
from feedpulse.sources.logs import feed_from_dir, messages_from_dir

FEED = "user_id long, post_id long, action string, time timestamp_ntz, gender int, age int, os string, city string, received_at timestamp_ntz"
MESSAGES = FEED.replace("post_id long, action string", "receiver_id long")
NOON = dt.datetime(2025, 3, 5, 12)
MINUTE = dt.timedelta(minutes=1)


def feed_of(spark, rows):
    return spark.createDataFrame([(u, p, a, t, 1, 30, "iOS", None, t) for u, p, a, t in rows], FEED)


def messages_of(spark, rows):
    return spark.createDataFrame([(u, r, t, 1, 30, "iOS", None, t) for u, r, t in rows], MESSAGES)


def as_set(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_visit_ends_after_more_than_the_gap(spark):
    late = NOON + 60 * MINUTE + dt.timedelta(microseconds=1)
    feed = feed_of(spark, [(1, 5, "view", NOON), (1, 5, "like", NOON), (1, 6, "share", NOON + 30 * MINUTE), (None, 7, "view", NOON)])
    found = sessions.user_sessions(feed, messages_of(spark, [(1, 2, late)]))
    assert as_set(found) == [(1, NOON, NOON + 30 * MINUTE, 1, 1, 0, 2), (1, late, late, 0, 0, 1, 0)]
    joined = sessions.user_sessions(feed, messages_of(spark, [(1, 2, late)]), gap_minutes=31)
    assert as_set(joined) == [(1, NOON, late, 1, 1, 1, 2)]


def test_stored_days_answer_windows_and_can_be_replaced(spark, scratch):
    day = dt.timedelta(days=1)
    store = f"{scratch}/days"
    audience.store_active_days(feed_of(spark, [(1, 1, "view", NOON), (-70_000, 1, "view", NOON), (1, 1, "view", NOON + 3 * day)]), store)
    late = feed_of(spark, [(1, 1, "view", NOON + 3 * day), (40_000, 1, "view", NOON + 3 * day), (None, 1, "view", NOON + 5 * day)])
    audience.store_active_days(late, store)
    stored = audience.read_active_days(spark, store)
    found = active_days.rolling_users(stored, (1, 4))
    values = {w: [n for _, n in sorted((r[0], r[2]) for r in found.collect() if r[1] == w)] for w in (1, 4)}
    assert values == {1: [2, 0, 0, 2, 0, 0], 4: [2, 2, 2, 3, 2, 2]}
    last = active_days.rolling_users(stored, (1, 4), since=(NOON + 4 * day).date())
    assert as_set(last) == as_set(found.where("event_day >= '2025-03-09'"))


def test_event_store_holds_each_action_once_however_it_is_fed(spark, sf0001, scratch):
    logs = feed_from_dir(spark, sf0001), messages_from_dir(spark, sf0001)
    days = [dt.date(2025, 3, d) for d in (9, 10, 11)]
    received = [log.where(F.to_date("received_at").between(days[0], days[-1])) for log in logs]
    event_store.add_arrivals(*received, f"{scratch}/once")
    by_day = event_store.event_store_job(spark, sf0001, [*days, days[1]], store=f"{scratch}/daily")
    once = as_set(event_store.read_events(spark, f"{scratch}/once"))
    assert as_set(by_day) == once
    assert len({row[:10] for row in once}) == len(once) == event_store.distinct_actions(*received).count()


def test_forecast_beats_the_best_constant_and_reads_the_past_only(spark, sf001):
    today = dt.date(2025, 3, 22)
    chances = audience.user_return_forecast(spark, sf001, "2025-03-22 09:00:00")
    days = [log.select("user_id", F.to_date("time").alias("day")) for log in (feed_from_dir(spark, sf001), messages_from_dir(spark, sf001))]
    active = days[0].unionByName(days[1]).where("user_id IS NOT NULL").distinct()
    back = active.where(F.col("day").between(today, today + dt.timedelta(days=6))).select("user_id", F.lit(1.0).alias("y")).distinct()
    judged = chances.join(back, "user_id", "left").fillna(0.0, ["y"])
    n, error, share = judged.agg(F.count("*"), F.avg((F.col("p_return") - F.col("y")) ** 2), F.avg("y")).first()
    assert n == active.where(F.col("day").between(today - dt.timedelta(days=7), today - dt.timedelta(days=1))).select("user_id").distinct().count()
    assert error < share * (1 - share)


def test_forecast_without_earlier_weeks_gives_one_half(spark):
    feed = feed_of(spark, [(1, 5, "view", NOON), (None, 5, "view", NOON), (2, 5, "view", NOON + 1440 * MINUTE)])
    assert as_set(return_chances(feed, messages_of(spark, []), dt.date(2025, 3, 6))) == [(1, 0.5)]
