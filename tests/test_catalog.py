"""The daily ETL between named tables."""

import pytest

from feedpulse.plans import etl
from feedpulse.plans.catalog import daily_slices_between_tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_target_holds_the_last_run_only(spark, odd, scratch):
    spark.sql(f"CREATE DATABASE etl_test LOCATION '{scratch}/db'")
    try:
        for name in ("feed_actions", "message_actions"):
            spark.read.parquet(f"{odd}/{name}.parquet").write.saveAsTable(f"etl_test.{name}")
        names = ("etl_test.feed_actions", "etl_test.message_actions", "etl_test.slices")
        for as_of in ("2025-03-20 08:00:00", "2025-03-28 11:37:00", "2025-03-28 11:37:00"):
            got = rows(daily_slices_between_tables(spark, *names, as_of))
            assert got and got == rows(etl.stored_slices(spark, odd, as_of))
        with pytest.raises(Exception):
            daily_slices_between_tables(spark, "etl_test.missing", *names[1:], "2025-03-20 08:00:00")
        assert rows(spark.table(names[2])) == got
    finally:
        spark.sql("DROP DATABASE etl_test CASCADE")
