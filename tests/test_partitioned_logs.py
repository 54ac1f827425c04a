"""Logs stored in day-partition folders: same results, and frames prune the folders."""

import pytest
from compare import rows_of
from pyspark.sql import functions as F

from feedpulse.plans import alerts, etl, report


@pytest.fixture()
def partitioned(spark, sf0001, scratch):
    for t in ("feed_actions", "message_actions"):
        raw = spark.read.parquet(f"{sf0001}/{t}.parquet")
        raw.withColumn("event_date", F.to_date("time")).write.partitionBy("event_date").parquet(f"{scratch}/{t}.parquet")
    spark.read.parquet(f"{sf0001}/alert_rules.parquet").write.parquet(f"{scratch}/alert_rules.parquet")
    spark.conf.set("feedpulse.day_partition", "event_date")
    yield scratch
    spark.conf.unset("feedpulse.day_partition")


@pytest.mark.parametrize("run", [report.daily_kpis, report.weekly_chart_series, etl.daily_slices, alerts.alert_scan,
                                 etl.user_activity_all_days])
def test_same_results_on_partitioned_logs(spark, sf0001, partitioned, run):
    got = sorted(rows_of(run(spark, partitioned)), key=repr)
    spark.conf.unset("feedpulse.day_partition")
    want = sorted(rows_of(run(spark, sf0001)), key=repr)
    spark.conf.set("feedpulse.day_partition", "event_date")
    assert got == want


def test_frames_prune_partitions(spark, partitioned):
    plan = report.daily_kpis(spark, partitioned)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2025-03-27" in plan
