"""Remove lines that occur before, also with one word changed, added or left out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.functions.lookup import among
from feedpulse.llm.words import WORD, words

NEAR_WORDS = 5  # shorter lines are only compared as a whole


def _halves(w: Column) -> Column:
    """Hashes of which two lines share at least one if they are one word apart.

    The change lies in one half, so the other half is equal. A line counts with its own length
    and as if it had one word less, to meet lines that lack a word.
    """
    found = []
    for n in (F.size(w), F.size(w) - 1):
        half = F.floor(n / 2).cast("int")
        found += [
            F.xxhash64(F.lit("first"), n, F.slice(w, 1, half)),
            F.xxhash64(F.lit("last"), n, F.slice(w, half - n, n - half)),
        ]
    return F.array(*found)


def _placed(word: Column, at: Column) -> Column:
    return F.xxhash64(word, at.cast("int"))


def _whole(w: Column) -> Column:
    """A hash of the line: its words' hashes, each with its position, combined by exclusive or."""
    codes = F.transform(w, _placed)
    return F.aggregate(codes, F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x))


def _deletions(w: Column) -> Column:
    """The hashes of the line without its first word, without its second, and so on.

    Each differs from the one before by the word that comes back and the one that goes.
    """
    first = F.aggregate(
        F.transform(F.slice(w, 2, F.size(w)), _placed), F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x)
    )

    def step(done: Column, i: Column) -> Column:
        last = F.get(done, i - 1)
        return F.concat(done, F.array(last.bitwiseXOR(_placed(F.get(w, i - 1), i - 1)).bitwiseXOR(_placed(F.get(w, i), i - 1))))

    return F.aggregate(F.sequence(F.lit(1), F.size(w) - 1), F.array(first), step)


def _near_repeats(lines: DataFrame) -> DataFrame:
    """The ``place`` of every distinct line that has an earlier one a word apart.

    Only lines that share a half with another one are compared, so few texts are shuffled.
    """
    worded = lines.select("code", "place", words(F.col("line")).alias("w"))
    # A filter on the number of words would split every line a second time.
    long_enough = F.when(F.size("w") >= NEAR_WORDS, _halves(F.col("w")))
    halves = worded.select("code", "place", "w", F.explode(long_enough).alias("half"))
    shared = halves.groupBy("half").agg(F.min("code").alias("low"), F.max("code").alias("high")).where("low != high")
    suspects = (
        halves.join(*among(shared.select("half"), "half"), "left_semi")
        .groupBy("code")
        .agg(F.min("place").alias("place"), F.first("w").alias("w"))
    )
    # Gap 0 is the whole line, gap n the line without its nth word.
    forms = F.concat(F.array(_whole(F.col("w"))), _deletions(F.col("w")))
    variants = suspects.select("place", F.posexplode(forms).alias("gap", "variant"))
    # Equal without the word at the same position: one word changed. Equal as a whole: other white space.
    alike = F.row_number().over(Window.partitionBy("variant", "gap").orderBy("place")) > 1
    # One word more or less: one line is the other without a word.
    before = Window.partitionBy("variant").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    shorter, longer = F.min("gap").over(before) == 0, F.max("gap").over(before) > 0
    return (
        variants.select("place", "gap", alike.alias("alike"), shorter.alias("shorter"), longer.alias("longer"))
        .where("alike OR (gap > 0 AND shorter) OR (gap = 0 AND longer)")
        .select("place")
        .distinct()
    )


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """All columns of ``documents`` with the text's repeated lines removed, and ``n_removed``.

    Of equal lines, the one with the lowest ``doc_id`` and line number stays. A line also goes if
    an earlier one differs by one word changed, added or left out, for lines of five words or
    more. Lines without a word stay as they are. A null text stays null. Rows that agree in
    ``doc_id`` and text are treated alike: a line that stays, stays in each of them.
    """
    keyed = documents.withColumn("_row", F.xxhash64("doc_id", "text"))
    lines = (
        keyed.select("doc_id", "_row", F.posexplode(F.split("text", "\n")).alias("at", "line"))
        .where(F.col("line").rlike(WORD))
        .select(F.xxhash64("line").alias("code"), F.struct("doc_id", "at", "_row").alias("place"), "line")
    )
    firsts = lines.groupBy("code").agg(F.min("place").alias("place"))
    places = firsts.select("place._row", F.col("place.at").alias("first"), F.lit(None).cast("int").alias("near")).unionByName(
        _near_repeats(lines).select("place._row", F.lit(None).cast("int").alias("first"), F.col("place.at").alias("near"))
    )
    staying = places.groupBy("_row").agg(F.array_except(F.collect_list("first"), F.collect_list("near")).alias("_staying"))
    joined = keyed.join(staying, "_row", "left")
    split = F.split("text", "\n")
    kept = F.filter(
        split, lambda line, i: F.coalesce(F.array_contains("_staying", i), F.lit(False)) | ~line.rlike(WORD)
    )
    done = joined.withColumn("_kept", kept)
    n_removed = F.when(F.col("text").isNull(), 0).otherwise(F.size(split) - F.size("_kept"))
    return done.select(
        *(F.array_join("_kept", "\n").alias(c) if c == "text" else F.col(c) for c in documents.columns),
        n_removed.cast("long").alias("n_removed"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines seen before, and how many it lost."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(documents)
