from pyspark.sql import functions as F

from feedpulse.functions.lookup import among


def test_every_hash_of_the_set_is_found_and_few_others(spark):
    rows = spark.range(50_000).select("id", F.xxhash64("id").alias("hash"))
    wanted = rows.where("id < 1000").select("hash")
    found = {r["id"] for r in rows.join(*among(wanted, "hash"), "left_semi").collect()}
    assert set(range(1000)) <= found
    assert len(found) < 2000


def test_nothing_is_found_in_an_empty_set(spark):
    rows = spark.range(10).select(F.xxhash64("id").alias("hash"))
    assert rows.join(*among(rows.where("false"), "hash"), "left_semi").count() == 0
