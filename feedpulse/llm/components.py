"""Connected components of links between numbered things."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` of everything that occurs in ``links`` (``a``, ``b``).

    In every step each node joins whichever of itself and its neighbours has the lowest random
    number, and the links are drawn anew between the joined nodes. That leaves about half of
    the nodes each time, also on long chains. All steps run as joins on tables in the shared
    folder, so nothing of the size of the links reaches the driver. ``component`` is the id of
    one member.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    open_links = checkpointed(both.where("a != b").distinct())
    labels, step = None, 0
    while not open_links.isEmpty():
        step += 1
        drawn = [F.struct(F.xxhash64(F.lit(step), c).alias("number"), F.col(c).alias("id")) for c in ("a", "b")]
        lowest = open_links.groupBy("a").agg(F.least(F.min(drawn[0]), F.min(drawn[1]))["id"].alias("low"))
        lowest = checkpointed(lowest)
        if labels is None:
            labels = lowest.select(F.col("a").alias("id"), F.col("low").alias("component"))
        else:
            labels = labels.join(lowest, labels["component"] == lowest["a"], "left").select(
                "id", F.coalesce("low", "component").alias("component")
            )
        labels = checkpointed(labels)
        moved = open_links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        moved = moved.join(lowest, "a").select(F.col("low").alias("a"), "b")
        open_links = checkpointed(moved.where("a != b").distinct())
    return labels if labels is not None else links.select(F.col("a").alias("id"), F.col("b").alias("component"))
