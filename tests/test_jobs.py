"""Jobs with side outputs: reruns change nothing, backfills keep other days, replays agree."""

import datetime as dt

from feedpulse.plans import alerts, etl, jobs
from feedpulse.plans.clock import DEFAULT_AS_OF
from feedpulse.sources.schemas import SLICE_TABLE_SCHEMA


def as_set(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_report_job_rerun_is_idempotent(spark, sf0001, scratch):
    out, charts = f"{scratch}/outbox", f"{scratch}/charts"
    first = jobs.daily_report_job(spark, sf0001, outbox_path=out, chart_path=charts).collect()
    outbox1 = as_set(jobs.read_outbox(spark, out))
    charts1 = as_set(jobs.read_chart_table(spark, charts))
    jobs.daily_report_job(spark, sf0001, outbox_path=out, chart_path=charts)
    assert as_set(jobs.read_outbox(spark, out)) == outbox1 and len(outbox1) == 1
    assert as_set(jobs.read_chart_table(spark, charts)) == charts1
    assert len(first) == 1 and outbox1[0][-1].startswith("DAU: ")


def test_slice_table_replaces_contents(spark, sf0001, scratch):
    target = f"{scratch}/slices"
    jobs.daily_slices_table(spark, sf0001, "2025-03-20 08:00:00", target=target)
    back = jobs.daily_slices_table(spark, sf0001, target=target)
    assert as_set(back) == as_set(etl.stored_slices(spark, sf0001))
    # any reader of the folder sees the new day alone
    assert as_set(spark.read.parquet(target)) == as_set(back)
    assert spark.read.parquet(target).columns == SLICE_TABLE_SCHEMA.fieldNames()
    assert jobs.daily_slices_table(spark, sf0001, "2025-06-02 08:00:00", target=target).count() == 0


def test_slice_history_per_day_upsert(spark, sf0001, scratch):
    base = dt.datetime.fromisoformat(DEFAULT_AS_OF)
    runs = [base, base - dt.timedelta(days=2), base - dt.timedelta(days=1), base]
    target = f"{scratch}/history"
    jobs.daily_slices_history(spark, sf0001, runs[:2], target=target)
    out = jobs.daily_slices_history(spark, sf0001, list(reversed(runs)), target=target)
    expected = []
    for a in sorted(set(runs)):
        expected += etl.stored_slices(spark, sf0001, a).collect()
    assert as_set(out) == sorted(map(tuple, expected), key=repr)


def test_alert_check_rerun_adds_nothing(spark, sf0001, scratch):
    out = f"{scratch}/alerts"
    v1 = as_set(jobs.alert_check_job(spark, sf0001, outbox_path=out))
    o1 = as_set(jobs.read_outbox(spark, out))
    v2 = as_set(jobs.alert_check_job(spark, sf0001, outbox_path=out))
    assert v1 == v2 and as_set(jobs.read_outbox(spark, out)) == o1


def test_batched_replay_equals_sequential_checks(spark, sf0001, scratch):
    # a stretch across midnight, where the lookback frame moves by a day
    runs = alerts.replay_as_ofs("2025-03-26")[-5:] + alerts.replay_as_ofs("2025-03-27")[:3]
    seq = jobs.alert_replay(spark, sf0001, runs, f"{scratch}/seq", sequential=True)
    one = jobs.alert_replay(spark, sf0001, runs, f"{scratch}/one")
    assert as_set(seq) == as_set(one)


def test_report_job_empty_day_gives_zeros(spark, sf0001, scratch):
    row = jobs.daily_report_job(
        spark, sf0001, "2025-06-02 08:00:00", outbox_path=f"{scratch}/o", chart_path=f"{scratch}/c"
    ).first()
    assert (row.dau, row.views, row.likes, row.ctr_pct) == (0, 0, 0, None)
    assert jobs.read_outbox(spark, f"{scratch}/o").first().text.endswith("CTR: n/a")
    assert jobs.read_chart_table(spark, f"{scratch}/c").count() == 0


def test_quality_for_given_days_matches_full_run(spark, sf0001):
    from pyspark.sql import functions as F

    from feedpulse.plans import quality

    days = [dt.date(2025, 3, 3), dt.date(2025, 3, 17)]
    part = quality.log_quality_daily(spark, sf0001, days=days)
    full = quality.log_quality_daily(spark, sf0001).where(F.col("event_day").isin(days))
    assert as_set(part) == as_set(full) and part.count() == 4


def test_slice_history_empties_a_day_without_rows(spark, sf0001, scratch):
    from pyspark.sql import functions as F

    from feedpulse.sources import tables

    target = f"{scratch}/history"
    jobs.daily_slices_history(spark, sf0001, ["2025-03-21 06:00:00", "2025-03-22 06:00:00"], target=target)
    stale = tables.read_days(spark, target, SLICE_TABLE_SCHEMA).where(F.to_date("event_day") == dt.date(2025, 3, 20))
    assert stale.count() > 0
    # recomputed from a copy of the logs without that day, the day must come back empty
    empty_logs = f"{scratch}/empty"
    for t in ("feed_actions", "message_actions"):
        spark.read.parquet(f"{sf0001}/{t}.parquet").where(F.to_date("time") != dt.date(2025, 3, 20)).write.parquet(
            f"{empty_logs}/{t}.parquet"
        )
    out = jobs.daily_slices_history(spark, empty_logs, ["2025-03-21 06:00:00"], target=target)
    days = {r[0] for r in out.select(F.to_date("event_day")).distinct().collect()}
    assert dt.date(2025, 3, 20) not in days and dt.date(2025, 3, 21) in days


def test_a_failed_write_keeps_the_table(spark, scratch):
    import pytest

    from feedpulse.sources import tables

    root = f"{scratch}/numbers"
    for n in (3, 5):
        tables.replace_table(spark.range(n), root)
        with pytest.raises(Exception):
            tables.replace_table(spark.range(4).selectExpr("id", "assert_true(id < 2, 'broken')"), root)
        assert spark.read.parquet(root).count() == n and spark.read.parquet(root).columns == ["id"]


def test_a_run_that_ended_between_its_renames_is_completed(spark, scratch):
    import os

    from feedpulse.sources import tables

    root = f"{scratch}/numbers"
    tables.replace_table(spark.range(3), root)
    tables.replace_table(spark.range(5), root)
    os.rename(root, f"{scratch}/_numbers.moved")  # as left by a run that was stopped there
    tables.replace_table(spark.range(7), root)
    assert spark.read.parquet(root).count() == 7
    assert sorted(os.listdir(scratch)) == ["_numbers.spare", "numbers"]


def test_restated_days_equal_a_backfill_of_received_rows(spark, sf0001, scratch):
    from pyspark.sql import functions as F

    from feedpulse.functions.timeframe import ntz

    target = f"{scratch}/slices"
    runs = [dt.datetime(2025, 3, day, 6) for day in range(2, 7)]
    for as_of in [*runs, runs[-1]]:
        days = jobs.daily_slices_restate(spark, sf0001, as_of, target=target)
    logs = f"{scratch}/received"
    for t in ("feed_actions", "message_actions"):
        spark.read.parquet(f"{sf0001}/{t}.parquet").where(F.col("received_at") < ntz(runs[-1])).write.parquet(f"{logs}/{t}.parquet")
    expected = etl.daily_slices_all_days(spark, logs).where(F.to_date("event_day") < dt.date(2025, 3, 6))
    assert as_set(jobs.read_slices(spark, target)) == as_set(expected)
    found = {r[0].date() for r in days.select("event_day").distinct().collect()}
    assert dt.date(2025, 3, 5) in found and len(found) > 1
    assert as_set(days) == as_set(expected.where(F.to_date("event_day").isin(found)))
