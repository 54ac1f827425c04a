"""Token counts of texts under a byte-pair vocabulary whose words carry an end mark."""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY_FILE = "word_bpe_49k.json"
OVER_LIMIT_TOKENS = 2048


class PairMerger:
    """Counts the tokens of texts by merging byte pairs, lowest rank first.

    ``merges`` lists the symbol pairs by rank. The count of a word is its number of bytes
    less the number of merges; no token identifiers are looked up.
    """

    remembered = 1 << 18  # distinct short words whose counts are kept at a time
    longest_remembered = 64

    def __init__(self, merges: list[tuple[str, str]], end_mark: str, pattern: str, specials: list[str]):
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._end_mark = end_mark
        self._find = regex.compile(pattern).findall
        self._specials = regex.compile("|".join(map(regex.escape, specials))) if specials else None
        self._known: dict[str, int] = {}
        self._byte_symbols = _byte_symbols()

    def count(self, text: str | None) -> int:
        """Tokens of the whole text. Strings of special tokens count as one token each."""
        if not text:
            return 0
        if self._specials is None or not self._specials.search(text):
            return self._count_plain(text)
        parts = self._specials.split(text)
        return len(parts) - 1 + sum(map(self._count_plain, parts))

    def _count_plain(self, text: str) -> int:
        if not text.isascii():
            # Letters are lower-cased one by one, so a capital sigma never becomes a final one.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        known, total = self._known, 0
        for word in self._find(text.lower()):
            n = known.get(word)
            if n is None:
                n = self.merged_length(word)
                if len(word) <= self.longest_remembered:
                    if len(known) >= self.remembered:
                        known.clear()
                    known[word] = n
            total += n
        return total

    def merged_length(self, word: str) -> int:
        """Symbols left of one word when no adjacent pair can be merged any more."""
        symbols: list[str | None] = [self._byte_symbols[b] for b in word.encode()]
        symbols[-1] += self._end_mark
        n = left = len(symbols)
        following, preceding = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self._ranks
        heap = [(ranks[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = following[i]
            if symbols[i] is None or j >= n or ranks.get((symbols[i], symbols[j])) != rank:
                continue  # one of the two was merged meanwhile
            symbols[i] += symbols[j]
            symbols[j] = None
            left -= 1
            after = following[i] = following[j]
            if after < n:
                preceding[after] = i
                if (r := ranks.get((symbols[i], symbols[after]))) is not None:
                    heapq.heappush(heap, (r, i))
            before = preceding[i]
            if before >= 0 and (r := ranks.get((symbols[before], symbols[i]))) is not None:
                heapq.heappush(heap, (r, before))
        return left


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def load_merger(path: str) -> PairMerger:
    """Read merge ranks, word pattern and special tokens from a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    split = next(x for x in spec["pre_tokenizer"]["pretokenizers"] if x["type"] == "Split")
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
    specials = [x["content"] for x in spec["added_tokens"]]
    return PairMerger(merges, spec["model"]["end_of_word_suffix"], split["pattern"]["Regex"], specials)


def count_tokens(documents: DataFrame, vocabulary_path: str, over_limit: int = OVER_LIMIT_TOKENS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    A null text counts as empty. Rows are counted where they are read, without a shuffle;
    the vocabulary (a few MB) goes to each Python worker once.
    """
    merger = documents.sparkSession.sparkContext.broadcast(load_merger(vocabulary_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = merger.value
        for batch in batches:
            # One text at a time, so a batch of long texts is never held twice.
            n_tokens = pa.array((counter.count(text.as_py()) for text in batch["text"]), pa.int64(), size=len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], n_tokens], ["doc_id", "n_bytes", "n_tokens"])

    return (
        documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
        .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > over_limit)
    )


def document_token_counts(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, to plan context lengths and training budgets."""
    folder = vocabulary_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, VOCABULARY_FILE))
