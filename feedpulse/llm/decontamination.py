"""Find benchmark items inside documents, to keep them out of training data."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession

from feedpulse.llm.words import Words, mix64, split_words, text_slices

SHINGLE_WORDS = 5
CONTAINMENT_PCT = 80
HASHES = 48
ITEMS_AT_ONCE = 50_000

_FACTORS = mix64(np.arange(HASHES, dtype=np.uint64)) | np.uint64(1)


class ItemIndex:
    """MinHash signatures of a block of items, apart by size.

    Items of up to ``u`` shingles are looked for in stretches of ``1.5 u``, so the two sets
    are alike enough for their minima to agree, however long the document is.
    """

    def __init__(self, items: list[Row]):
        words = split_words(pa.array([x["text"] for x in items], pa.string()), lower=True)
        hashes, at = words.windows(SHINGLE_WORDS)
        self.ids = [x["item_id"] for x in items]
        self.sets = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
        classes = defaultdict(list)
        for i, shingles in enumerate(self.sets):
            if len(shingles):
                classes[max(4, 1 << (len(shingles) - 1).bit_length())].append(i)
        # By longest size: for each hash function, the items' sorted minima and their numbers.
        self.classes: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for longest, members in classes.items():
            tables = []
            for factor in _FACTORS:
                with np.errstate(over="ignore"):
                    minima = np.array([(self.sets[i] * factor).min() for i in members], np.uint64)
                order = np.argsort(minima)
                tables.append((minima[order], np.array(members)[order]))
            self.classes[longest] = tables
        # Items too short for a run of that size are one run, by their number of words.
        self.short: dict[int, dict[int, list[int]]] = {}
        lengths = np.diff(words.first)
        for size in sorted({int(n) for n in lengths if 0 < n < SHINGLE_WORDS}):
            runs, at = words.windows(size)
            self.short[size] = defaultdict(list)
            for i in np.flatnonzero(lengths == size):
                self.short[size][int(runs[at[i]])].append(int(i))

    def candidates(self, hashes: np.ndarray, at: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of text and item that share a minimum; text ``i`` has ``hashes[at[i]:at[i + 1]]``."""
        found: set[tuple[int, int]] = set()
        if not len(hashes):
            return found
        blocks = {}
        for longest in self.classes:
            size = longest // 2
            n = -(-np.diff(at) // size)
            text = np.repeat(np.arange(len(n)), n)
            starts = at[text] + (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)) * size
            blocks[longest] = text, starts
        for k, factor in enumerate(_FACTORS):
            with np.errstate(over="ignore"):
                values = hashes * factor
            for longest, (text, starts) in blocks.items():
                lowest = np.minimum.reduceat(values, starts)
                stretch = lowest.copy()
                for ahead in (1, 2):
                    same = text[ahead:] == text[:-ahead]
                    np.minimum(stretch[:-ahead], lowest[ahead:], out=stretch[:-ahead], where=same)
                minima, members = self.classes[longest][k]
                low, high = np.searchsorted(minima, stretch, "left"), np.searchsorted(minima, stretch, "right")
                for where in np.flatnonzero(high > low):
                    found.update((int(text[where]), int(i)) for i in members[low[where] : high[where]])
        return found

    def short_items(self, words: Words) -> set[tuple[int, int]]:
        """Pairs of text and item where an item of few words stands in the text as it is."""
        found: set[tuple[int, int]] = set()
        for size, items in self.short.items():
            runs, at = words.windows(size)
            for where in np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64))):
                text = int(np.searchsorted(at, where, side="right")) - 1
                found.update((text, i) for i in items[int(runs[where])])
        return found


def find_items(documents: DataFrame, items: DataFrame, containment_pct: int = CONTAINMENT_PCT) -> DataFrame:
    """Documents that contain a benchmark item: ``doc_id``, ``item_id`` and ``containment``.

    An item is contained when at least ``containment_pct`` of its distinct 5-word runs, A-Z
    lower-cased, occur in the document. MinHash proposes pairs and the exact sets decide; an
    item standing in one piece is missed with a chance of less than one in a million. An item of
    fewer than five words is one run, which a document has or has not. Items without words, and
    null texts on either side, match nothing.

    Items are read in blocks of bounded size and each block is held against all documents where
    they are read, so neither a long document nor a common item moves any text.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text")
    rows = items.select("item_id", "text").toLocalIterator()
    schema = "doc_id long, item_id long, containment double"
    found = None
    while block := list(islice(rows, ITEMS_AT_ONCE)):
        matches = texts.mapInArrow(_search(spark.sparkContext.broadcast(ItemIndex(block)), containment_pct), schema)
        found = matches if found is None else found.unionByName(matches)
    return found if found is not None else spark.createDataFrame([], schema)


def _search(index, containment_pct: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                words = split_words(rows["text"], lower=True)
                hashes, at = words.windows(SHINGLE_WORDS)
                pairs = [(rows["doc_id"][text].as_py(), index.value.ids[item], 1.0) for text, item in sorted(index.value.short_items(words))]
                for text, item in sorted(index.value.candidates(hashes, at)):
                    wanted = index.value.sets[item]
                    shared = int(np.count_nonzero(np.isin(wanted, hashes[at[text] : at[text + 1]])))
                    if 100 * shared >= containment_pct * len(wanted):
                        pairs.append((rows["doc_id"][text].as_py(), index.value.ids[item], shared / len(wanted)))
                columns = list(zip(*pairs)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                    ["doc_id", "item_id", "containment"],
                )

    return search


def remove_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item; columns as given."""
    return documents.join(find_items(documents, items).select("doc_id").distinct(), "doc_id", "left_anti").select(
        *documents.columns
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, and how much of them."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_items(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
