"""The stages that turn raw documents into a training mix, each written before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.decontamination import remove_contaminated
from feedpulse.llm.lines import drop_repeated_lines
from feedpulse.llm.mixing import mix_sources
from feedpulse.llm.near_copies import group_near_copies
from feedpulse.llm.quality import clean_documents
from feedpulse.llm.words import WORD
from feedpulse.session import run_folder


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of running text, without lines that are none."""
    return clean_documents(docs)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each line once in the corpus. Documents that lose all their lines go with them."""
    left = drop_repeated_lines(docs).where(F.col("text").rlike(WORD))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast("long"))
    return left.select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the lowest id of every group of near copies."""
    copies = group_near_copies(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How many words of each document the training mix takes, repeats included; unused ones go."""
    return mix_sources(docs).where("taken > 0")


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
