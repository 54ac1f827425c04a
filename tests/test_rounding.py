"""Ratios of counts are rounded with exact halves to even."""

import pytest
from pyspark.sql import functions as F

from feedpulse.functions.columns import rounded_ratio_sql


@pytest.mark.parametrize(
    "likes, views, factor, expected",
    [(23, 160, 100, 14.38), (49, 160, 100, 30.62), (23, 40, 1, 0.58), (109, 200, 1, 0.54), (1, 3, 100, 33.33), (0, 0, 1, None)],
)
def test_exact_halves(spark, likes, views, factor, expected):
    counts = spark.range(1).select(F.lit(likes).cast("long").alias("likes"), F.lit(views).cast("long").alias("views"))
    assert counts.select(F.expr(rounded_ratio_sql("likes", "views", factor))).first()[0] == expected
