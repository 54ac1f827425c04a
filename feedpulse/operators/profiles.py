"""Users with the history of their attributes, so that reports can count each user once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTES = ("gender", "age", "os", "city")


def profile_history(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Which attributes each user had from ``valid_from`` to ``valid_to`` (null: until now).

    Every event carries attributes, and they can differ within a day: the day's most frequent
    combination counts, of equally frequent ones the smallest, with null before any value. A
    period ends the day before the user is first seen with another combination.
    """
    rows = [log.select("user_id", F.to_date("time").alias("day"), *ATTRIBUTES) for log in (feed, messages)]
    combinations = (
        rows[0].unionByName(rows[1]).where("user_id IS NOT NULL").groupBy("user_id", "day", *ATTRIBUTES).agg(F.count("*").alias("n"))
    )
    profiles = combinations.groupBy("user_id", "day").agg(F.min(F.struct(-F.col("n"), F.struct(*ATTRIBUTES).alias("profile"))).alias("best"))
    by_user = Window.partitionBy("user_id").orderBy("day")
    changes = (
        profiles.select("user_id", "day", "best.profile")
        .withColumn("former", F.lag("profile").over(by_user))
        .where(~F.col("profile").eqNullSafe(F.col("former")))
    )
    return changes.select(
        "user_id",
        F.col("day").alias("valid_from"),
        F.date_sub(F.lead("day").over(by_user), 1).alias("valid_to"),
        "profile.*",
    )
