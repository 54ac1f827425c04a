"""Reach and engagement of single posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.timeframe import week_frame, within


def weekly_engagement(feed: DataFrame, as_of, *, days: int = 7) -> DataFrame:
    """Views, likes, distinct viewers and likers, and CTR of every post viewed or liked in the last complete days.

    Rows without a user count for none of the figures, but their post is listed. Events are
    counted by post and user first: that spreads a viral post over many tasks and leaves plain
    sums instead of distinct counts. ``ctr`` is not rounded, and NULL without views.
    """
    by_user = (
        within(feed, week_frame(as_of, days))
        .where(F.col("action").isin("view", "like"))
        .groupBy("post_id", "user_id")
        .agg(
            F.expr("count(CASE WHEN action = 'view' THEN user_id END) AS views"),
            F.expr("count(CASE WHEN action = 'like' THEN user_id END) AS likes"),
        )
    )
    return (
        by_user.groupBy("post_id")
        .agg(
            F.sum("views").alias("views"),
            F.sum("likes").alias("likes"),
            F.expr("count_if(views > 0) AS viewers"),
            F.expr("count_if(likes > 0) AS likers"),
        )
        .withColumn("ctr", F.try_divide("likes", "views"))
    )
