"""Streams against batch: closed buckets once, late rows within bounds, restarts and replays add nothing."""

import datetime as dt

from pyspark.sql import functions as F
from feedpulse.streaming import alerts as stream_alerts
from feedpulse.streaming import metrics, slices_stream, sources

FEED = "user_id bigint, post_id bigint, action string, time timestamp_ntz, gender int, age int, os string, city string, received_at timestamp_ntz"
MSG = "user_id bigint, reciever_id bigint, time timestamp_ntz, gender int, age int, os string, city string, received_at timestamp_ntz"


def t(hm, day=1):
    return dt.datetime(2025, 3, day, int(hm[:2]), int(hm[3:]))


def feed_file(spark, folder, i, rows):
    df = spark.createDataFrame([(u, 1, a, t(hm), 0, 20, "iOS", "c", t(hm)) for u, a, hm in rows], FEED)
    df.coalesce(1).write.parquet(f"{folder}/feed/arrival={i:03d}")


def msg_file(spark, folder, i, rows):
    df = spark.createDataFrame([(u, r, t(hm), 1, 30, "Android", "c", t(hm)) for u, r, hm in rows], MSG)
    df.coalesce(1).write.parquet(f"{folder}/msg/arrival={i:03d}")


def run_metrics(spark, folder):
    feed = sources.read_feed_stream(spark, f"{folder}/feed", max_files_per_trigger=1)
    msgs = sources.read_message_stream(spark, f"{folder}/msg", max_files_per_trigger=1)
    q = metrics.write_append(metrics.metric_stream(feed, msgs), f"{folder}/out", f"{folder}/cp")
    q.awaitTermination()
    return {(r.metric, r.ts.strftime("%H:%M")): r.value for r in spark.read.parquet(f"{folder}/out").collect()}


def test_metric_stream_closes_buckets_once(spark, scratch):
    # made-up arrivals: the second file carries a row for 10:00 that is late by then
    feed_file(spark, scratch, 0, [(1, "view", "10:01"), (2, "like", "10:05"), (1, "view", "10:20"), (None, "view", "10:21"),
                                  (8, "view", "10:50")])
    msg_file(spark, scratch, 0, [(5, 6, "10:02"), (5, 7, "10:03"), (6, 5, "10:40")])
    feed_file(spark, scratch, 1, [(3, "view", "11:10")])
    msg_file(spark, scratch, 1, [(6, 6, "11:20")])
    # Late rows are filtered against the watermark of the batch before, so a row is
    # surely dropped two batches after the watermark passed its bucket.
    feed_file(spark, scratch, 2, [(4, "view", "10:02")])
    msg_file(spark, scratch, 2, [(6, 5, "11:21")])
    out = run_metrics(spark, scratch)
    # closed: buckets ending at or before min(11:10, 11:20) - 15 min = 10:55
    assert out[("feed_users", "10:00")] == 2.0  # user 4's row came after the window closed
    assert out[("views", "10:00")] == 1.0 and out[("likes", "10:00")] == 1.0 and out[("ctr", "10:00")] == 1.0
    assert out[("feed_users", "10:15")] == 1.0 and out[("views", "10:15")] == 1.0
    assert ("likes", "10:15") not in out and out[("ctr", "10:15")] == 0.0
    assert out[("messages", "10:00")] == 2.0 and out[("message_users", "10:00")] == 1.0
    assert out[("messages", "10:30")] == 1.0
    assert not any(k[1] >= "11:00" for k in out)

    # restart with one more arrival: earlier buckets are not emitted again
    feed_file(spark, scratch, 3, [(3, "like", "12:30")])
    msg_file(spark, scratch, 3, [(6, 5, "12:31")])
    again = spark.read.parquet(f"{scratch}/out")
    before = again.count()
    run_metrics(spark, scratch)
    after = spark.read.parquet(f"{scratch}/out")
    assert after.groupBy("metric", "ts").count().where("count > 1").count() == 0
    assert after.count() > before
    assert after.where((F.col("metric") == "feed_users") & (F.date_format("ts", "HH:mm") == "11:00")).first().value == 1.0


def test_daily_kpi_stream(spark, scratch):
    feed_file(spark, scratch, 0, [(1, "view", "10:00"), (2, "like", "11:00"), (None, "view", "12:00")])
    feed_file(spark, scratch, 1, [(1, "view", "00:20")])
    feed = sources.read_feed_stream(spark, f"{scratch}/feed", max_files_per_trigger=1)
    day2 = spark.createDataFrame([(9, 1, "view", t("00:30", 2), 0, 20, "iOS", "c", t("00:30", 2))], FEED)
    day2.coalesce(1).write.parquet(f"{scratch}/feed/arrival=009")
    q = metrics.write_append(metrics.daily_kpi_stream(feed), f"{scratch}/out", f"{scratch}/cp")
    q.awaitTermination()
    rows = spark.read.parquet(f"{scratch}/out").collect()
    assert [(r.event_day.day, r.dau, r.views, r.likes, r.ctr_pct) for r in rows] == [(1, 2, 3, 1, 33.33)]


def test_slices_stream_publishes_closed_days(spark, scratch):
    feed_file(spark, scratch, 0, [(1, "view", "10:00"), (1, "like", "11:00"), (2, "view", "12:00")])
    msg_file(spark, scratch, 0, [(5, 1, "10:02"), (5, 2, "13:00")])
    feed2 = spark.createDataFrame([(3, 1, "view", t("09:00", 2), 0, 25, "iOS", "c", t("09:00", 2))], FEED)
    feed2.coalesce(1).write.parquet(f"{scratch}/feed/arrival=001")
    msg2 = spark.createDataFrame([(5, 3, t("09:30", 2), 1, 30, "Android", "c", t("09:30", 2))], MSG)
    msg2.coalesce(1).write.parquet(f"{scratch}/msg/arrival=001")
    feed = sources.read_feed_stream(spark, f"{scratch}/feed", max_files_per_trigger=1)
    msgs = sources.read_message_stream(spark, f"{scratch}/msg", max_files_per_trigger=1)
    q = slices_stream.start(feed, msgs, f"{scratch}/tables", f"{scratch}/cp")
    q.awaitTermination()
    got = {(r.metric, r.event_day.day): tuple(r)[2:] for r in slices_stream.read_slices(spark, f"{scratch}/tables").collect()}
    assert {d for _, d in got} == {1}
    assert got[("20", 1)] == (1, 2, 0, 0, 0, 0)
    assert got[("30", 1)] == (0, 0, 2, 2, 0, 0)
    assert got[("famale", 1)] == (1, 2, 0, 0, 0, 0) and got[("Android", 1)] == (0, 0, 2, 2, 0, 0)


def test_closed_days_stay_as_published(spark, scratch):
    row = "log string, user_id bigint, receiver_id bigint, action string, time timestamp_ntz, gender int, age int, os string"

    def batch(i, *rows):
        slices_stream.handle_batch(spark.createDataFrame(list(rows), row), i, scratch)

    def published():
        return sorted(map(tuple, slices_stream.read_slices(spark, scratch).collect()))

    def view(day, age, hm="10:00"):
        return ("feed", 1, None, "view", t(hm, day), None, age, None)

    def message(day):
        return ("message", 5, 6, None, t("12:00", day), None, 30, None)

    batch(0, view(1, None), view(2, 20))  # nobody on day 1 has attributes
    assert published() == []
    batch(1, view(3, 20), message(2))  # the messages have come to day 2: day 1 closes without slices
    assert published() == []
    batch(2, view(1, 20), view(2, 20), message(3))  # too late for day 1, in time for day 2
    day_2 = published()
    assert [(r[0], r[1].day, r[3]) for r in day_2] == [("20", 2, 2), ("30", 2, 0)]
    batch(2, view(1, 20), view(2, 20), message(3))  # the batch is replayed after a restart
    assert published() == day_2
    batch(3, view(2, 20), view(4, 20))  # late for day 2
    assert published() == day_2


def test_only_rows_of_open_days_are_staged(spark, scratch):
    def view(day):
        return ("feed", day, None, "view", t("10:00", day), None, 20, None)

    row = "log string, user_id bigint, receiver_id bigint, action string, time timestamp_ntz, gender int, age int, os string"
    message = ("message", 5, 6, None, t("12:00", 3), None, 30, None)
    slices_stream.handle_batch(spark.createDataFrame([view(1), view(2), view(3), message], row), 0, scratch)
    assert {r.event_day.day for r in slices_stream.read_slices(spark, scratch).collect()} == {1, 2}
    assert {r.time.day for r in spark.read.parquet(f"{scratch}/staged").collect()} == {3}


def test_daily_stream_days_follow_wall_clock_in_any_session_zone(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        feed_file(spark, scratch, 0, [(1, "view", "00:10"), (2, "like", "23:50")])
        day2 = spark.createDataFrame([(9, 1, "view", t("00:30", 2), 0, 20, "iOS", "c", t("00:30", 2))], FEED)
        day2.coalesce(1).write.parquet(f"{scratch}/feed/arrival=001")
        feed = sources.read_feed_stream(spark, f"{scratch}/feed", max_files_per_trigger=1)
        q = metrics.write_append(metrics.daily_kpi_stream(feed), f"{scratch}/out", f"{scratch}/cp")
        q.awaitTermination()
        rows = spark.read.parquet(f"{scratch}/out").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [(r.event_day.day, r.dau, r.views, r.likes) for r in rows] == [(1, 2, 1, 1)]


def test_state_partitions_apply_to_the_query_only(spark, scratch):
    feed_file(spark, scratch, 0, [(1, "view", "10:01"), (2, "view", "11:40")])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    feed = sources.read_feed_stream(spark, f"{scratch}/feed")
    q = metrics.write_append(metrics.daily_kpi_stream(feed), f"{scratch}/out", f"{scratch}/cp", state_partitions=3)
    q.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    ops = [op for p in q.recentProgress for op in p.get("stateOperators", [])]
    assert ops and all(op["numShufflePartitions"] == 3 for op in ops)
