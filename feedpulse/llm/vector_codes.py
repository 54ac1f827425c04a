"""Compress vectors to short codes by product quantization with exact integer arithmetic."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.session import checkpointed

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
GROUP = 64  # entries of a codebook that share a bound
HEAVY_SHARE = 1000  # a label with more than this fraction of the rows is joined by broadcast

_STATE = ["vec_id", "label", "vector", "code", "bounds", "stamps", "error"]


@dataclass
class VectorCodes:
    """``codes`` has ``vec_id``, ``label``, ``code`` and ``error`` of every vector that counts;
    ``codebooks[part, entry]`` are the final entries."""

    codes: DataFrame
    codebooks: np.ndarray


def _squares(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors to all entries."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(entries).max(initial=0))
    # Doubles are exact up to 2**53 and multiply much faster than integers.
    kind = np.float64 if vectors.shape[1] * (2 * int(largest)) ** 2 < 1 << 53 else np.int64
    x, c = vectors.astype(kind), entries.astype(kind)
    return ((x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)).astype(np.int64)


def nearest_entries(
    vectors: np.ndarray, history: np.ndarray, code: np.ndarray, bounds: np.ndarray, stamps: np.ndarray
) -> np.ndarray:
    """Assign each vector to its nearest entry of the codebook ``history[-1]``, ties to the lower index.

    ``bounds[i, g]`` is at most the distance of vector ``i`` to every entry of group ``g``, as the
    codebook was in round ``stamps[i, g]``. Since then no entry came closer than the norm of the
    sum of its moves, which the kept history gives; moves that cancel out cost nothing, unlike
    in a sum of norms. Only groups that may still hold a nearer entry are compared again.
    ``code``, ``bounds`` and ``stamps`` are brought up to date; the squared distances are returned.
    """
    current = history[-1]
    now = len(history) - 1
    starts = np.arange(0, len(current), GROUP)
    moved = np.sqrt(((history - current).astype(np.float64) ** 2).sum(-1))
    drift = np.maximum.reduceat(moved, starts, axis=1)
    low = bounds - drift[stamps, np.arange(len(starts))]
    least = np.full(len(vectors), np.iinfo(np.int64).max)
    own = code // GROUP

    def compare(rows: np.ndarray, group: int) -> None:
        if not len(rows):
            return
        found = _squares(vectors[rows], current[starts[group] : starts[group] + GROUP])
        entry = found.argmin(1)
        square = found[np.arange(len(rows)), entry]
        # Rounded down, so that no error of rounding makes a bound too high.
        bounds[rows, group] = np.sqrt(square.astype(np.float64)) * (1 - 1e-6)
        stamps[rows, group] = now
        entry = entry + starts[group]
        nearer = (square < least[rows]) | ((square == least[rows]) & (entry < code[rows]))
        least[rows[nearer]] = square[nearer]
        code[rows[nearer]] = entry[nearer]

    for group in range(len(starts)):  # the last nearest entry is likely to be near again
        compare(np.flatnonzero(own == group), group)
    for group in range(len(starts)):
        compare(np.flatnonzero((own != group) & (low[:, group] <= np.sqrt(least.astype(np.float64)))), group)
    return least


def _integers(embeddings: pa.Array, scale: int, parts: int) -> np.ndarray:
    """The vectors of an array of equally long lists, as floors of their scaled components."""
    values = np.asarray(embeddings.flatten(), np.float64).reshape(len(embeddings), -1)
    # Beyond this, squared distances would not fit 64 bits.
    most = math.isqrt((1 << 62) // max(1, values.shape[1])) // 2
    whole = np.clip(np.floor(values * scale), -most, most).astype(np.int32)
    return np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts)))


def _packed(matrix: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def _unpacked(column: pa.Array, kind: type) -> np.ndarray:
    """The rows of a matrix that ``_packed`` stored."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1).copy()


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` of the rows whose vector is whole: not null or
    empty, every component a finite number."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return embeddings.select("vec_id", "label", "embedding").where("size(embedding) > 0").where(finite)


def compress_vectors(
    embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> VectorCodes:
    """Give every vector one byte for each of its ``parts``: the nearest entry of that part's codebook.

    Components become integers, ``floor(scale * x)``, and all arithmetic on them is exact, so
    reruns agree whatever the partitioning. Codebooks start as the parts of the vectors with the
    lowest ``vec_id`` and follow the means of their members for some rounds; an entry without
    members stays. Rows whose vector is null, empty or holds a null or a component that is not
    finite are left out, and so are vectors of another length than the first one. A length that
    ``parts`` does not divide is filled up with zeros. Equal vectors get equal codes.

    Each round is one pass over the vectors, in which every task adds up the members of its own
    rows; the driver sees the sums of the ``parts * entries`` entries and nothing else. What is
    known of each vector from earlier rounds is kept beside it in the shared folder.
    """
    usable = usable_vectors(embeddings)
    seeds = usable.orderBy("vec_id", "embedding").limit(entries).collect()  # a sample of fixed size, by definition
    if not seeds:
        return VectorCodes(usable.selectExpr("vec_id", "label", "X'' AS code", "0L AS error"), np.zeros((parts, 0, 0), np.int64))
    length = len(seeds[0]["embedding"])
    padding = -length % parts
    alike = [seed["embedding"] for seed in seeds if len(seed["embedding"]) == length]
    codebook = _integers(pa.array(alike), scale, parts).reshape(len(alike), parts, -1).swapaxes(0, 1).astype(np.int64)
    history = codebook[:, None]  # by part, round, entry and component
    kinds = {name: usable.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    state_schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, vector binary, code binary, bounds binary, stamps binary, error long"

    def first_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = parts * -(-codebook.shape[1] // GROUP)
        for batch in batches:
            if len(batch):
                n = len(batch)
                unknown = np.full((n, groups), -np.inf, np.float32)
                fields = [_integers(batch["embedding"], scale, parts), np.zeros((n, parts), np.uint8), unknown, np.zeros((n, groups), np.uint8)]
                columns = [batch["vec_id"], batch["label"], *map(_packed, fields), pa.nulls(n, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, _STATE)

    state = usable.where(F.size("embedding") == length).mapInArrow(first_state, state_schema)
    for _ in range(rounds):
        state = checkpointed(state.mapInArrow(_assigner(history), state_schema))
        codebook = _means(state, codebook)
        history = np.concatenate([history, codebook[:, None]], axis=1)
    codes = state.mapInArrow(_assigner(history), state_schema).select("vec_id", "label", "code", "error")
    return VectorCodes(checkpointed(codes), codebook)


def _assigner(history: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Brings the state of vectors up to date with the last codebook of ``history``."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = np.split(_unpacked(batch["vector"], np.int32), len(history), axis=1)
            kinds = {"code": np.uint8, "bounds": np.float32, "stamps": np.uint8}
            known = {name: _unpacked(batch[name], kind) for name, kind in kinds.items()}
            error = np.zeros(len(batch), np.int64)
            for part, views in enumerate(zip(*(np.split(x, len(history), axis=1) for x in known.values()))):
                code, bounds, stamps = views
                error += nearest_entries(vectors[part], history[part], code[:, 0], bounds, stamps)
            columns = [batch["vec_id"], batch["label"], batch["vector"], *map(_packed, known.values()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(columns, _STATE)

    return assign


def _means(state: DataFrame, codebook: np.ndarray) -> np.ndarray:
    """The codebook with every entry that has members replaced by the floor of their mean."""
    parts, entries, width = codebook.shape
    sums = [f"s{i}" for i in range(width)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)  # the last one counts
        for batch in batches:
            if not len(batch):
                continue
            code = _unpacked(batch["code"], np.uint8)
            for part, vectors in enumerate(np.split(_unpacked(batch["vector"], np.int32), parts, axis=1)):
                order = np.argsort(code[:, part], kind="stable")
                found, first = np.unique(code[order, part], return_index=True)
                total[part, found, :width] += np.add.reduceat(vectors[order].astype(np.int64), first)
                total[part, found, width] += np.diff(np.append(first, len(order)))
        part, entry = np.nonzero(total[:, :, width])
        columns = [part, entry, *total[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["part", "entry", *sums, "n"])

    schema = ", ".join(f"{name} long" for name in ["part", "entry", *sums, "n"])
    exact = [F.sum(F.col(name).cast("decimal(38,0)")).alias(name) for name in [*sums, "n"]]
    moved = codebook.copy()
    for row in state.select("vector", "code").mapInArrow(add, schema).groupBy("part", "entry").agg(*exact).collect():
        moved[row["part"], row["entry"]] = [int(row[name]) // int(row["n"]) for name in sums]
    return moved


def label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the error summed over its label; nulls are one label.

    Sums that pass 64 bits are null. Labels that hold a large part of the rows, which can only be
    few, are joined by broadcast, so no task gets all rows of one of them.
    """
    by_label = checkpointed(codes.groupBy("label").agg(F.count("*").alias("n"), F.try_sum("error").alias("label_error")))
    heavy = by_label.agg(F.sum("n")).first()[0] or 0
    is_heavy = F.col("n") * HEAVY_SHARE > heavy
    common = F.broadcast(by_label.where(is_heavy).select(F.col("label").alias("common"), F.col("label_error").alias("common_error")))
    rare = by_label.where(~is_heavy).select(F.col("label").alias("rare"), F.col("label_error").alias("rare_error"))
    marked = codes.join(common.withColumn("found", F.lit(True)), F.col("label").eqNullSafe(F.col("common")), "left")
    of_common = marked.where("found").select(*codes.columns, F.col("common_error").alias("label_error"))
    of_rare = marked.where("found is null").join(rare, F.col("label").eqNullSafe(F.col("rare")))
    return of_common.unionByName(of_rare.select(*codes.columns, F.col("rare_error").alias("label_error")))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every vector, with a digest of the codebooks that decode it."""
    found = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    return label_errors(found.codes).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
