"""Declared-schema loads: rows pass unchanged; missing, doubled or mistyped columns fail."""

import pytest
from pyspark.sql import functions as F

from feedpulse.sources import logs
from feedpulse.sources.logs import SchemaMismatch


def test_feed_rows_unchanged(spark, odd):
    raw = spark.read.parquet(f"{odd}/feed_actions.parquet")
    loaded = logs.read_feed_actions(spark, f"{odd}/feed_actions.parquet")
    assert loaded.count() == raw.count()
    assert loaded.subtract(raw.select(*loaded.columns)).count() == 0
    assert [f.simpleString() for f in loaded.schema.fields][3] == "time:timestamp_ntz"


def test_message_receiver_renamed(spark, odd):
    loaded = logs.read_message_actions(spark, f"{odd}/message_actions.parquet")
    assert "receiver_id" in loaded.columns and "reciever_id" not in loaded.columns
    assert loaded.count() == spark.read.parquet(f"{odd}/message_actions.parquet").count()


def test_either_spelling_but_not_both(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/message_actions.parquet")
    renamed = raw.withColumnRenamed("reciever_id", "receiver_id")
    assert logs.conform_messages(renamed).count() == raw.count()
    with pytest.raises(SchemaMismatch):
        logs.conform_messages(raw.withColumn("receiver_id", F.col("reciever_id")))


def test_missing_and_mistyped_columns_fail(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/feed_actions.parquet")
    with pytest.raises(SchemaMismatch, match="missing column 'os'"):
        logs.conform_feed(raw.drop("os"))
    with pytest.raises(SchemaMismatch, match="user_id"):
        logs.conform_feed(raw.withColumn("user_id", F.col("user_id").cast("string")))
    with pytest.raises(SchemaMismatch, match="gender"):
        logs.conform_feed(raw.withColumn("gender", F.col("gender").cast("long")))


def test_widening_and_extra_columns(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/feed_actions.parquet")
    narrowed = raw.withColumn("user_id", F.col("user_id").cast("int")).withColumn("extra", F.lit(1))
    loaded = logs.conform_feed(narrowed)
    assert dict(loaded.dtypes)["user_id"] == "bigint" and "extra" not in loaded.columns


def test_failed_load_keeps_last_good_rows(spark, sf0001, scratch):
    from feedpulse.sources import tables
    from feedpulse.sources.schemas import FEED_SCHEMA

    root = f"{scratch}/feed"
    good = logs.read_feed_actions(spark, f"{sf0001}/feed_actions.parquet")
    tables.replace_table(good, root)
    # a load whose values do not fit fails inside the write job and changes nothing
    bad = good.withColumn("age", F.when(F.col("age") > 0, F.lit(2**40)).cast("int"))
    with pytest.raises(Exception):
        tables.replace_table(bad, root)
    back = tables.read_table(spark, root, FEED_SCHEMA)
    assert back.count() == good.count()
