"""Group documents that share most of their word n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.components import connected_components
from feedpulse.llm.sketch import CountLevels, count_levels
from feedpulse.llm.words import mix64, split_words, text_slices
from feedpulse.session import checkpointed

SHINGLE_WORDS = 5
SIMILARITY_PCT = 80
# Sizes of posting lists that the order of shingles tells apart.
LEVELS = (2, 16, 128, 1024)
MOST_MATCHES = 8  # longest extension of a prefix
VERIFY_COST = 16  # comparing two sets against reading one posting


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words, A-Z lower-cased.

    A text with fewer words has one run, the whole; without words it has none.
    """
    words = split_words(texts, lower=True)
    hashes, at = words.windows(size)
    sets = []
    for i in range(len(texts)):
        if at[i + 1] > at[i]:
            sets.append(np.unique(hashes[at[i] : at[i + 1]]))
            continue
        whole = np.zeros(0, np.uint64)
        for code in words.code[words.first[i] : words.first[i + 1]]:
            whole = mix64((whole if len(whole) else np.array([size], np.uint64)) ^ code)
        sets.append(whole)
    return sets


def _needed(n: int, pct: int) -> int:
    """Least overlap of a set of ``n`` with any set that is similar enough."""
    return -(-n * pct // 100)


def _prefix(shingles: np.ndarray, levels: CountLevels, pct: int) -> tuple[np.ndarray, dict[str, int]]:
    """The shingles to look a document up by, rarest first, and what is known of its partners.

    Two similar sets share ``m`` of their first ``n - needed + m`` shingles for every ``m``. A
    longer prefix costs more postings, but lets fewer partners pass; the estimated sizes of the
    posting lists decide how far to go.
    """
    n = len(shingles)
    rank = np.zeros(n, np.int8)
    for level in LEVELS:
        rank += levels.at_least(shingles, level)
    order = np.lexsort((shingles, rank))
    ranked = np.array([0, *LEVELS])[rank[order]]
    base = n - _needed(n, pct)
    matches = np.arange(1, min(MOST_MATCHES, n - base) + 1)
    postings = np.cumsum(ranked)[base + matches - 1]
    best = int(matches[np.argmin(postings * (1 + VERIFY_COST / matches**2))])
    chosen = order[: base + best]
    return shingles[chosen[rank[chosen] > 0]], {  # a shingle of one document only finds nobody
        "n": n,
        "matches": best,
        "rest": n - base - best,
        "shared": int(np.count_nonzero(rank)),  # all that a partner can have of it
        "common": int(1000 * rank.sum(dtype=np.int64) // n),
    }


def _enough(overlap: str, x: str, y: str, pct: int) -> str:
    """SQL: whether two sets with at most ``overlap`` in common can be similar enough."""
    return f"{100 + pct} * ({overlap}) >= {pct} * ({x}n + {y}n)"


def _compared(pairs: DataFrame, sets: DataFrame, pct: int, prefix_of: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """The pairs (``a``, ``b``) with the ``overlap`` of their whole sets, and whether they are ``similar``.

    With ``prefix_of``, ``outside`` lists the shingles of that prefix of ``a`` which ``b`` lacks.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            overlap, similar, outside = np.zeros(len(batch), np.int64), np.zeros(len(batch), bool), []
            for i, (x, y) in enumerate(zip(batch["set_a"], batch["set_b"])):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                overlap[i] = np.count_nonzero(_contains(y, x))
                similar[i] = 100 * overlap[i] >= pct * (len(x) + len(y) - overlap[i])
                looked_up = prefix_of(x) if prefix_of else x[:0]
                outside.append(looked_up[~_contains(y, looked_up)].view(np.int64))
            columns = [batch["a"], batch["b"], pa.array(overlap), pa.array(similar), pa.array(outside, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "overlap", "similar", "outside"])

    first = sets.select(F.col("code").alias("a"), F.col("shingles").alias("set_a"))
    second = sets.select(F.col("code").alias("b"), F.col("shingles").alias("set_b"))
    whole = pairs.join(first, "a").join(second, "b").select("a", "b", "set_a", "set_b")
    return whole.mapInArrow(compare, "a long, b long, overlap long, similar boolean, outside array<long>")


def _contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def group_near_copies(documents: DataFrame, similarity_pct: int = SIMILARITY_PCT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents are linked when their sets of 5-word runs overlap by ``similarity_pct`` of the
    union; ``component_id`` is the lowest ``doc_id`` reachable over links. Documents without
    words are linked with none.

    Documents with equal sets count as one from the start. Only documents most of whose
    shingles occur elsewhere can have partners; their prefixes are joined by shingle. To keep
    large groups of copies from forming all their pairs, each document is first compared with
    one document of a shared posting list; then only pairs that are still apart are formed. What
    two documents have in common with the same third one bounds what they can share, which
    leaves few pairs of a large group. Every link that could join two groups is tested.
    """
    spark = documents.sparkSession

    def all_shingles(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for rows in text_slices(batch):
            yield np.concatenate([*shingle_sets(rows["text"]), np.zeros(0, np.uint64)])

    levels = spark.sparkContext.broadcast(count_levels(documents.select("text"), all_shingles, LEVELS, bits=27))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                sizes, codes, kept = [], [], []
                for shingles in shingle_sets(rows["text"]):
                    n = len(shingles)
                    sizes.append(n)
                    codes.append(int(np.bitwise_xor.reduce(mix64(shingles)).view(np.int64)) if n else None)
                    shared = n and np.count_nonzero(levels.value.at_least(shingles, 2)) >= _needed(n, similarity_pct)
                    kept.append(shingles.tobytes() if shared else None)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array(sizes, pa.int64()), pa.array(codes, pa.int64()), pa.array(kept, pa.binary())],
                    ["doc_id", "n_shingles", "code", "shingles"],
                )

    described_documents = checkpointed(
        documents.select("doc_id", "text").mapInArrow(described, "doc_id long, n_shingles long, code long, shingles binary")
    )
    members = described_documents.select("doc_id", "n_shingles", "code")
    sets = checkpointed(described_documents.where("shingles is not null").select("code", "shingles").dropDuplicates(["code"]))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            found = [_prefix(np.frombuffer(x.as_buffer(), np.uint64), levels.value, similarity_pct) for x in batch["shingles"]]
            lengths = [len(prefix) for prefix, _ in found]
            columns = {"shingle": np.concatenate([prefix for prefix, _ in found]).view(np.int64)}
            columns["code"] = np.repeat(np.asarray(batch["code"]), lengths)
            for name in found[0][1]:
                columns[name] = np.repeat(np.array([facts[name] for _, facts in found], np.int64), lengths)
            yield pa.RecordBatch.from_pydict(columns)

    facts = "n long, matches long, rest long, shared long, common long"
    postings = checkpointed(sets.mapInArrow(prefixes, f"shingle long, code long, {facts}"))
    # The original of edited copies has the fewest shingles of its own, so most copies match it:
    # each document is compared with the most common one of the lists that it shares.
    most_common = postings.groupBy("shingle").agg(
        F.max_by(F.struct("code", "n", "shared"), F.struct("common", "code")).alias("other")
    )
    shared = (
        postings.join(most_common, "shingle")
        .where("code != other.code")
        .where(_enough("least(n, other.n, shared, other.shared)", "", "other.", similarity_pct))
        .groupBy("code", F.col("other.code").alias("partner"))
        .count()
    )
    best = shared.groupBy(F.col("code").alias("a")).agg(F.max_by("partner", F.struct("count", "partner")).alias("b"))

    def prefix_of(shingles: np.ndarray) -> np.ndarray:
        return _prefix(shingles, levels.value, similarity_pct)[0]

    compared = checkpointed(_compared(best, sets, similarity_pct, prefix_of))
    levels.destroy()  # all that it was used for is stored
    # Documents that match the same one are connected already; only pairs across groups are left.
    groups = sets.join(compared, sets["code"] == compared["a"], "left").select(
        "code", F.expr("CASE WHEN similar THEN b ELSE code END AS component"), F.col("b").alias("pivot"), "overlap", "outside"
    )
    placed = postings.join(groups, "code").select(
        "*",
        F.expr("array_contains(outside, shingle)").alias("is_outside"),
        # Whether every shingle that it shares with others but not with its pivot is looked up.
        F.expr("size(outside) = shared - overlap").alias("complete"),
    ).drop("outside")
    open_lists = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    left = checkpointed(placed.join(open_lists.where("low != high").select("shingle"), "shingle").drop("common"))
    # Two sets share at most the smaller part that each has of their pivot, and of what lies
    # outside it. If the first is too little, they meet at a shingle that their pivot lacks, and
    # need not be formed at the many that all of its copies have.
    sides = left.select("*", F.expr("shared - overlap").alias("others"))
    enough_inside = _enough("least(x.overlap, y.overlap)", "x.", "y.", similarity_pct)
    enough_in_all = _enough("least(x.overlap, y.overlap) + least(x.others, y.others)", "x.", "y.", similarity_pct)
    is_rare = f"coalesce(x.pivot = y.pivot AND x.complete AND y.complete AND NOT {enough_inside}, false)"
    apart = F.expr(
        f"""x.shingle = y.shingle AND x.component < y.component
        AND {_enough("least(x.n, y.n, x.shared, y.shared)", "x.", "y.", similarity_pct)}
        AND coalesce(x.pivot <> y.pivot OR {enough_in_all}, true) AND (x.is_outside OR NOT {is_rare})
        AND NOT x.pivot <=> y.code AND NOT y.pivot <=> x.code"""  # those were compared
    )
    # Shared shingles outside the prefixes are at most as many as the longer rest holds.
    most = F.count("*") + F.max(F.greatest("x.rest", "y.rest"))
    across = (
        sides.alias("x")
        .join(sides.alias("y"), apart)
        .groupBy(F.col("x.code").alias("a"), F.col("y.code").alias("b"))
        .agg(
            F.expr(f"max({is_rare})").alias("rare"),
            (F.count("*") >= F.max(F.least("x.matches", "y.matches"))).alias("enough"),
            ((100 + similarity_pct) * most >= similarity_pct * F.max(F.col("x.n") + F.col("y.n"))).alias("possible"),
        )
        .where("rare OR enough AND possible")
        .select("a", "b")
    )
    links = compared.unionByName(_compared(across, sets, similarity_pct)).where("similar")
    joined = connected_components(links)
    groups = sets.join(joined, sets["code"] == joined["id"], "left").select(
        F.col("code").alias("id"), F.coalesce("component", "code").alias("component")
    )
    placed = members.join(groups, members["code"] == groups["id"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "code").alias("component")
    )
    lowest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("lowest"))
    return placed.join(lowest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return group_near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
