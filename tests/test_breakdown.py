"""Segments of anomalies against a DuckDB statement, and their sums against the anomalies."""

import pytest
from compare import diff, duck, rows_of
from pyspark.sql import functions as F

from feedpulse.plans import alerts
from feedpulse.plans.breakdown_sql import ANOMALY_BREAKDOWN


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_breakdown_matches_the_statement(spark, data_root, scratch, folder):
    data = f"{data_root}/{folder}"
    backtest = alerts.alert_backtest(spark, data).toPandas()
    backtest.to_parquet(f"{scratch}/backtest.parquet")
    sql = ANOMALY_BREAKDOWN.replace("FROM backtest", f"FROM '{scratch}/backtest.parquet'").replace("JOIN backtest", f"JOIN '{scratch}/backtest.parquet'")
    found = alerts.anomaly_breakdown(spark, data)
    assert diff(found.columns, rows_of(found), *duck(data, sql)) is None
    sums = found.where("metric IN ('views', 'likes', 'messages')").groupBy("metric", "ts", "dimension").agg(F.sum("value").alias("total"))
    values = {(r.metric, r.ts): r.value for r in backtest.itertuples() if r.is_anomaly}
    rows = sums.collect()
    assert rows and all(row["total"] == values[row["metric"], row["ts"]] for row in rows)
