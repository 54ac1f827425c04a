"""Remove passages that occur more than once in a corpus, wherever they stand."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.sketch import count_levels
from feedpulse.llm.words import Words, split_words, text_slices
from feedpulse.session import checkpointed

WINDOW_WORDS = 35
BROADCAST_ROWS = 500_000  # documents with wrongly suspected windows, a few dozen bytes each


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS, sketch_bits: int = 29) -> DataFrame:
    """``doc_id``, ``text``, ``n_words`` and ``n_removed`` of every document without its repeats.

    A word goes if any ``window`` consecutive words around it also stand somewhere else, in
    another document or again in the same one. The words left are joined by single spaces. A
    null text has no words, a text shorter than the window loses none.

    Merged sketches of all windows tell which may repeat. Only those are grouped exactly, after
    each task has added up its own; the ones that turn out to be single are spared. Windows are
    compared by 64-bit hashes.
    """
    # Equal rows share a key; all their windows repeat anyway.
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))

    def window_hashes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for rows in text_slices(batch):
            yield split_words(rows["text"]).windows(window)[0]

    levels = documents.sparkSession.sparkContext.broadcast(
        count_levels(keyed.select("text"), window_hashes, (2,), sketch_bits)
    )

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, most_bytes=4 << 20):
                hashes, at = split_words(rows["text"]).windows(window)
                where = np.flatnonzero(levels.value.at_least(hashes, 2))
                found, first, n = np.unique(hashes[where], return_index=True, return_counts=True)
                where = where[first]
                row = np.searchsorted(at, where, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(found.view(np.int64)),
                        pa.array(np.asarray(rows["key"])[row]),
                        pa.array((where - at[row]).astype(np.int32)),
                        pa.array(n.astype(np.int32)),
                    ],
                    ["window", "key", "at", "n"],
                )

    single = (
        keyed.select("text", "key")
        .mapInArrow(suspected, "window long, key long, at int, n int")
        .groupBy("window")
        .agg(F.sum("n").alias("n"), F.min("key").alias("key"), F.min("at").alias("at"))
        .where("n = 1")
        .groupBy("key")
        .agg(F.collect_list("at").alias("single"))
    )
    single = checkpointed(single)
    if single.count() <= BROADCAST_ROWS:
        single = F.broadcast(single)

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                words = split_words(rows["text"])
                hashes, at = words.windows(window)
                repeated = levels.value.at_least(hashes, 2)
                spared = rows["single"].combine_chunks() if isinstance(rows["single"], pa.ChunkedArray) else rows["single"]
                owner = np.repeat(np.arange(len(rows)), np.asarray(spared.value_lengths().fill_null(0)))
                repeated[at[owner] + np.asarray(spared.flatten())] = False
                texts, removed = _without(words, repeated, at, window)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], texts, pa.array(np.diff(words.first)), pa.array(removed)],
                    ["doc_id", "text", "n_words", "n_removed"],
                )

    return keyed.join(single, "key", "left").select("doc_id", "text", "single").mapInArrow(
        cleaned, "doc_id long, text string, n_words long, n_removed long"
    )


def _without(words: Words, repeated: np.ndarray, at: np.ndarray, window: int) -> tuple[pa.Array, np.ndarray]:
    """The texts without the words of repeated windows, and how many words each one loses."""
    row = np.searchsorted(at, np.flatnonzero(repeated), side="right") - 1
    start = np.flatnonzero(repeated) - at[row] + words.first[row]
    depth = np.bincount(start, minlength=len(words.code) + 1) - np.bincount(
        start + window, minlength=len(words.code) + window + 1
    )[: len(words.code) + 1]
    kept = np.cumsum(depth)[: len(words.code)] == 0
    kept_before = np.append(0, np.cumsum(kept))[words.first]
    # Copy each kept word and one space after it; a text then leaves out its last space.
    data = np.append(words.data, np.uint8(32))
    lengths = (words.end - words.start)[kept] + 1
    ends = np.cumsum(lengths)
    source = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(words.start[kept] - (ends - lengths), lengths)
    body = data[source]
    body[ends - 1] = 32
    bounds = np.append(0, ends)[kept_before]
    texts = [body[a : max(a, b - 1)].tobytes().decode() for a, b in zip(bounds[:-1], bounds[1:])]
    return pa.array(texts, pa.string()), np.diff(words.first) - np.diff(kept_before)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and removed words per document, with a digest of the text that is left."""
    left = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
