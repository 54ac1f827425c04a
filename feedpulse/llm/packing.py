"""Pack tokenized documents into training sequences of one length with as little padding as possible."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from feedpulse.llm.token_ids import WordEncoder
from feedpulse.llm.tokens import VOCABULARY_FILE
from feedpulse.llm.words import text_slices
from feedpulse.session import checkpointed

SEQUENCE_TOKENS = 2048
END_ID = 0  # follows every document
BUCKETS = 1024  # that pieces of equal length are numbered in


def tokenized_pieces(
    documents: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` of every piece of every document.

    A document is its token ids and ``end_id`` after them; a null or empty text is ``end_id``
    alone. Only documents of more than ``capacity`` ids are cut, into pieces of that length; the
    last one may be shorter. ``ids`` holds unsigned 32-bit numbers, lowest byte first. Texts are
    tokenized where they are read, some megabytes at a time; a longer text comes alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary_path)
        for batch in batches:
            for rows in text_slices(batch, most_bytes=8 << 20):
                ids, at = encoder.encode(rows["text"])
                ids = np.insert(ids.astype("<u4"), at[1:], end_id)
                at = at + np.arange(len(at))
                sizes = np.diff(at)
                pieces = -(-sizes // capacity)
                owner = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                lengths = np.minimum(sizes[owner] - piece * capacity, capacity)
                # Pieces follow one another without gaps, so their ids are cut, not copied.
                offsets = pa.py_buffer(np.append(0, np.cumsum(lengths) * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        rows["doc_id"].take(pa.array(owner)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(piece * capacity),
                        pa.array(lengths),
                        pa.Array.from_buffers(pa.binary(), len(owner), [None, offsets, pa.py_buffer(ids)]),
                    ],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


class OpenSequences:
    """Sequences with room left, by their free space.

    A segment tree over all amounts of free space marks where sequences are, so the tightest
    one that holds a piece is found in logarithmic time. Sequences that were filled alike are
    kept as one run of numbers.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._filled = [False] * (2 * self._leaves)
        self._runs: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def add(self, free: int, first: int, n: int) -> None:
        if n and free:
            self._runs[free].append((first, n))
            self._mark(free)

    def take_tightest(self, length: int) -> tuple[int, int, int] | None:
        """Remove the run with the least free space of ``length`` or more: free, first, number."""
        node = self._leaves + length
        while not self._filled[node]:
            while node % 2:  # nothing further right below this parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._filled[2 * node])
        free = node - self._leaves
        first, n = self._runs[free].pop()
        self._mark(free)
        return free, first, n

    def _mark(self, free: int) -> None:
        node = self._leaves + free
        self._filled[node] = bool(self._runs[free])
        while node > 1:
            node //= 2
            self._filled[node] = self._filled[2 * node] or self._filled[2 * node + 1]


def best_fit_plan(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Where best-fit decreasing puts ``counts[length]`` pieces of each length.

    Each row stands for a run of equal pieces: length, number of its first piece among those of
    that length, how many go into one sequence, first sequence, and the offset there. Pieces of
    one length are placed a run of like sequences at a time, so the work and the rows depend on
    ``capacity``, not on the number of pieces.
    """
    plan, sequences = [], 0
    room = OpenSequences(capacity)
    for length in sorted(counts, reverse=True):
        placed, total = 0, counts[length]
        while placed < total:
            found = room.take_tightest(length)
            if found is None:
                n = -(-(total - placed) // (capacity // length))
                found = capacity, sequences, n
                sequences += n
            free, first, n = found
            each = free // length
            plan.append((length, placed, each, first, capacity - free))
            whole, rest = min(n, (total - placed) // each), 0
            if whole < n:
                rest = total - placed - whole * each
            room.add(free - each * length, first, whole)
            if rest:
                room.add(free - rest * length, first + whole, 1)
            room.add(free, first + whole + bool(rest), n - whole - bool(rest))
            placed += whole * each + rest
    return np.array(plan, np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the sequence each goes into, and its place there.

    ``pieces`` has a ``length`` from 1 to ``capacity`` and any other columns. All rows are packed
    together by best-fit decreasing: the longest first, each into the sequence with the least
    room that still holds it. That depends on the lengths alone, so the driver plans with the
    number of rows of each length, at most ``capacity`` numbers, and the tasks look up their own
    rows. Rows of equal length are numbered in ``BUCKETS`` parts, so a length that many share is
    spread over tasks. Equal rows get a place each; without rows the result is empty.
    """
    kept = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    rows = pieces.select(F.struct(*kept).alias("row"), "length")
    stored = checkpointed(rows.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(BUCKETS)).cast("int")))
    by_bucket = checkpointed(stored.groupBy("length", "bucket").count())
    totals = by_bucket.groupBy("length").agg(F.sum("count").alias("n")).collect()
    plan = best_fit_plan({row["length"]: row["n"] for row in totals}, capacity)
    shared = pieces.sparkSession.sparkContext.broadcast(plan[np.lexsort((plan[:, 1], plan[:, 0]))])

    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_bucket.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    inside = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("row"))
    numbered = stored.withColumn("number", inside - 1).join(starts, ["length", "bucket"])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, first_number, each, first_sequence, offset = shared.value.T
        # Length and number in one ascending value; a length has fewer than 2**48 rows.
        order = (lengths << 48) + first_number
        for batch in batches:
            length, number = np.asarray(batch["length"], np.int64), np.asarray(batch["number"])
            run = np.searchsorted(order, (length << 48) + number, side="right") - 1
            sequence, place = np.divmod(number - first_number[run], each[run])
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(first_sequence[run] + sequence), pa.array(offset[run] + place * length)],
                ["row", "sequence_id", "offset"],
            )

    schema = StructType([stored.schema["row"], StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return (
        numbered.select("row", "length", (F.col("earlier") + F.col("number")).alias("number"))
        .mapInArrow(placed, schema)
        .select("row.*", "sequence_id", "offset")
    )


def training_sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id``, ``length`` and ``ids`` of every sequence, from packed pieces with their ``ids``."""
    joined = F.aggregate(F.sort_array("pieces"), F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), F.collect_list(F.struct("offset", "ids")).alias("pieces"))
        .select("sequence_id", "length", joined.alias("ids"))
    )


def packed_documents(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Where the pieces of every document stand in the training sequences, with a checksum of their ids."""
    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    pieces = tokenized_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, VOCABULARY_FILE))
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
