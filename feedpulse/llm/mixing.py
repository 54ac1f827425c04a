"""Mix the sources of a corpus to target weights, by words, with repeats where a source is short."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedpulse.llm.words import words
from feedpulse.session import checkpointed

WEIGHTS = (3, 1, 2)  # of the sources in order, repeating
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0
RANGES = 1024  # ranges of random keys in which a source is sorted


def source_targets(
    sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most: float = MOST_REPEATS
) -> dict[str | None, float]:
    """Words to take of each source. A target stops at ``most`` times its source's size; what is
    left over goes to the other sources by weight until none is above."""
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(ordered)}
    left, targets, open_sources = total_share * sum(sizes.values()), {}, list(ordered)
    while open_sources:
        whole = sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if left * weight[s] / whole > most * sizes[s]]
        if not full:
            targets |= {s: left * weight[s] / whole for s in open_sources}
            break
        targets |= {s: most * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in full]
    return targets


def mix_sources(documents: DataFrame, seed: int = 0, ranges: int = RANGES) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken`` of every document.

    ``taken`` counts words, repeats included. Every document of a source is taken as often as
    the target holds the whole source; the rest comes from the documents with the lowest
    random keys, and the one at the cut gives only its first words, so each source meets its
    budget to the word. Keys are hashes of ``doc_id`` and ``seed``, so reruns agree; equal rows
    stay apart by their text's hash or are interchangeable. A null text has size 0.

    The number of sources is taken to be small, as the weights are given for each of them:
    their sums are gathered to set the targets. Everything per document stays distributed.
    """
    key = F.xxhash64(F.lit(seed), "doc_id")
    sized = documents.select(
        "doc_id",
        "source",
        F.size(words(F.col("text"))).cast("long").alias("size"),
        key.alias("key"),
        F.xxhash64("text").alias("tie"),
        F.pmod(F.shiftrightunsigned(key, 40), F.lit(1 << 24)).alias("range"),
    ).withColumn("range", F.floor(F.col("range") * ranges / (1 << 24)).cast("int"))
    # Texts are read once; what is kept of them is a few numbers per document.
    sized = checkpointed(sized)
    by_range = checkpointed(sized.groupBy("source", "range").agg(F.sum("size").alias("range_size")))
    sizes = {r["source"]: r["size"] for r in by_range.groupBy("source").agg(F.sum("range_size").alias("size")).collect()}
    targets = source_targets(sizes)
    budget = documents.sparkSession.createDataFrame(
        [(s, sizes[s], float(targets[s])) for s in sizes], "source string, source_size long, target double"
    )
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_range.select(
        "source", "range", F.coalesce(F.sum("range_size").over(before), F.lit(0)).alias("range_start")
    )
    starts = starts.join(budget, starts["source"].eqNullSafe(budget["source"])).select(
        starts["source"], "range", "range_start", "source_size", "target"
    )
    inside = Window.partitionBy("source", "range").orderBy("key", "doc_id", "tie").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    joined = placed.join(
        starts, placed["source"].eqNullSafe(starts["source"]) & (placed["range"] == starts["range"])
    ).select("doc_id", placed["source"], "size", "source_size", "target", (F.col("range_start") + F.col("inside")).alias("start"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    cut = F.least(F.greatest(rest - F.col("start"), F.lit(0)), F.col("size"))
    return joined.select(
        "doc_id", "source", "size", "source_size", "target", (epochs * F.col("size") + cut).cast("long").alias("taken")
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a training mix takes of each document."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
