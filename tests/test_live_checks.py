"""Live outage alerts and live log quality: made-up arrivals, restarts and repeated batches."""

import datetime as dt

from pyspark.sql import functions as F

from feedpulse.operators.quality import FEED_INVALID
from feedpulse.sources.logs import rules_from_dir
from feedpulse.streaming import metrics, outages, quality, sources

FEED = "user_id bigint, post_id bigint, action string, time timestamp_ntz, gender int, age int, os string, city string, received_at timestamp_ntz"
MINUTE = dt.timedelta(minutes=1)


def noon(day):
    return dt.datetime(2025, 3, day, 12)


def test_a_silent_log_raises_one_alert(spark, sf0001, scratch):
    # Ten users of both logs at noon for nine days; on the tenth, nobody sends a message.
    rows = [(m, noon(d), u, noon(d) + MINUTE) for d in range(1, 11) for u in range(10) for m in outages.METRICS if (m, d) != ("message_users", 10)]
    rows += [("message_users", noon(10), 1, noon(10) + 30 * MINUTE), ("feed_users", noon(10) + 30 * MINUTE, None, noon(10) + 30 * MINUTE)]
    batch = spark.createDataFrame(rows, "metric string, ts timestamp_ntz, user_id bigint, received_at timestamp_ntz")
    rules = rules_from_dir(spark, sf0001)
    cut = F.col("received_at") < F.lit(noon(10))
    for number, part in ((0, cut), (1, ~cut), (1, ~cut)):  # the last batch is repeated
        outages.handle_batch(batch.where(part), number, rules, f"{scratch}/two")
    outages.handle_batch(batch, 0, rules, f"{scratch}/one")
    for folder in ("one", "two"):
        found = [tuple(r) for r in outages.read_outages(spark, f"{scratch}/{folder}").collect()]
        assert found == [("message_users", noon(10), noon(9) + 15 * MINUTE, 10.0)]
        texts = outages.read_outbox(spark, f"{scratch}/{folder}").orderBy("seq").collect()
        assert "current value = 0\n" in texts[0]["text"] and "= 1.00" in texts[0]["text"]
        assert len({r["seq"] for r in texts}) == len(texts)


def test_redeliveries_are_known_across_hours_and_restarts(spark, scratch):
    def receive(number, *arrivals):
        rows = [(u, 1, a, noon(5) - 2 * MINUTE, 0, 20, "iOS", None, noon(5) + m * MINUTE) for u, a, m in arrivals]
        spark.createDataFrame(rows, FEED).coalesce(1).write.parquet(f"{scratch}/feed/arrival={number}")
        stream = quality.hourly_quality(sources.read_feed_stream(spark, f"{scratch}/feed"), "feed", FEED_INVALID)
        metrics.write_append(stream, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
        return sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect())

    receive(0, (1, "view", -1), (1, "view", -1), (None, "share", -1))
    receive(1, (1, "view", 14), (2, "view", 1), (None, "share", 15))
    found = receive(2, (3, "view", 200))
    assert found == [
        ("feed", noon(5) - 60 * MINUTE, 3, 1, 0, 1, 1, 0),
        ("feed", noon(5), 3, 0, 1, 1, 1, 2),
    ]
    assert receive(3, (3, "view", 201)) == found


def test_only_rows_of_open_hours_are_stored(spark, scratch):
    def receive(number, *arrivals):  # made-up arrivals: user, minutes after noon
        rows = [(u, 1, "view", noon(5) - 2 * MINUTE, 0, 20, "iOS", None, noon(5) + m * MINUTE) for u, m in arrivals]
        quality.handle_batch(spark.createDataFrame(rows, FEED), number, "feed", FEED_INVALID, scratch)
        return sorted(tuple(r)[1:5] for r in quality.read_hours(spark, scratch).collect())

    first = [(noon(5), 4, 1, 1)]
    assert receive(0, (1, 1), (1, 1), (2, 10), (2, 20), (3, 119), (4, 119), (5, 130)) == first
    stored = spark.read.parquet(f"{scratch}/staged")
    assert sorted(r["user_id"] for r in stored.collect()) == [3, 4, 5]
    second = [*first, (noon(5) + 60 * MINUTE, 2, 0, 0), (noon(5) + 120 * MINUTE, 2, 0, 1)]
    for _ in range(2):  # the batch is repeated after a restart
        assert receive(1, (2, 30), (3, 125), (6, 200)) == second
