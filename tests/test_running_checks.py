"""Checks from the running store equal full checks on the rows received by then."""

import datetime as dt

from pyspark.sql import functions as F

from feedpulse.functions.timeframe import lookback_frame, ntz
from feedpulse.operators import anomaly, series
from feedpulse.plans import running_checks
from feedpulse.plans.alerts import replay_as_ofs
from feedpulse.sources.logs import feed_from_dir, messages_from_dir, rules_from_dir


def as_set(df):
    return sorted(map(tuple, df.collect()), key=repr)


def received_series(spark, data_dir, as_of):
    logs = [log.where(F.col("received_at") < ntz(as_of)) for log in (feed_from_dir(spark, data_dir), messages_from_dir(spark, data_dir))]
    return series.metric_series(*logs, lookback_frame(as_of))


def test_every_check_equals_a_full_scan_of_received_rows(spark, sf0001, scratch):
    found = running_checks.alert_checks_as_received(spark, sf0001, "2025-03-12", store=f"{scratch}/store")
    rules = rules_from_dir(spark, sf0001)
    assert found.select("as_of").distinct().count() == 96
    for as_of in [t for i, t in enumerate(replay_as_ofs("2025-03-12")) if i % 16 in (0, 15)]:
        expected = anomaly.judge_latest(received_series(spark, sf0001, as_of), rules)
        assert as_set(found.where(F.col("as_of") == ntz(as_of)).drop("as_of")) == as_set(expected), as_of
    stored = running_checks.current_series(spark, f"{scratch}/store")
    assert as_set(stored) == as_set(received_series(spark, sf0001, dt.datetime(2025, 3, 13)).select("metric", "ts", "value"))


def test_single_checks_and_reruns_give_the_same(spark, sf0001, scratch):
    logs = feed_from_dir(spark, sf0001), messages_from_dir(spark, sf0001), rules_from_dir(spark, sf0001)
    checks = replay_as_ofs("2025-03-12")[-3:] + replay_as_ofs("2025-03-13")[:2]
    running_checks.run_checks(*logs, f"{scratch}/one", checks)
    for t in [*checks, checks[-1], checks[-2], checks[-1]]:
        running_checks.run_checks(*logs, f"{scratch}/many", [t])
    one, many = (running_checks.read_store(spark, f"{scratch}/{s}", "verdicts").drop("until") for s in ("one", "many"))
    assert as_set(one) == as_set(many)
    last = (running_checks.current_series(spark, f"{scratch}/{s}") for s in ("one", "many"))
    assert as_set(next(last)) == as_set(next(last))


def test_a_late_row_counts_from_the_next_check_on(spark, scratch):
    at = dt.datetime(2025, 3, 5, 10, 0)
    minutes = dt.timedelta(minutes=1)
    feed = [(1, "view", at + minutes, at + 2 * minutes), (1, "view", at + minutes, at + 40 * minutes), (2, None, at, at + 40 * minutes)]
    fields = "user_id long, action string, time timestamp_ntz, received_at timestamp_ntz"
    feed = spark.createDataFrame(feed, fields)
    rules = anomaly.default_rules(spark)
    for k in (15, 30, 45):
        running_checks.run_checks(feed, feed.limit(0), rules, scratch, [at + k * minutes])
    found = running_checks.read_store(spark, scratch, "verdicts").select("metric", "as_of", "value").collect()
    values = {m: [v for n, _, v in sorted(found) if n == m] for m in ("feed_users", "views", "messages")}
    assert values == {"feed_users": [1, 1, 2], "views": [1, 1, 2], "messages": []}
