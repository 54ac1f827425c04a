"""Words and word windows of whole texts: SQL expressions, and hashes by the Arrow batch."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a longest run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"

_U64 = np.uint64
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def words(text: Column) -> Column:
    """The words of ``text`` in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), GAP), "")


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finalizer of the splitmix64 generator)."""
    with np.errstate(over="ignore"):
        x = x + _U64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
        return x ^ (x >> _U64(31))


_BYTE_VALUE = mix64(np.arange(256, dtype=_U64))
_BYTE_VALUE[_SPACE] = 0
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[65:91] = _BYTE_VALUE[97:123]


@dataclass
class Words:
    """The words of a batch of texts, one after the other.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``start`` and ``end`` are byte
    offsets into ``data``; ``code`` is a 64-bit hash of each word.
    """

    data: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    code: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words inside one text, and where each text's runs
        begin: text ``i`` has ``hashes[at[i]:at[i + 1]]``, in the order of their first word."""
        counts = np.maximum(np.diff(self.first) - (size - 1), 0)
        at = np.concatenate([[0], np.cumsum(counts)])
        total = len(self.code) - (size - 1)
        if total <= 0 or not at[-1]:
            return np.zeros(0, _U64), at
        with np.errstate(over="ignore"):
            mixed = np.zeros(total, _U64)
            for k, factor in enumerate(mix64(np.arange(size, dtype=_U64)) | _U64(1)):
                mixed += self.code[k : k + total] * factor
        keep = np.arange(at[-1]) + np.repeat(self.first[:-1] - at[:-1], counts)
        return mix64(mixed[keep]), at


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Find and hash the words of every text; a null text has none.

    With ``lower``, A-Z count as a-z. Two different words share a hash with a chance of
    about one in 2**60.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8)[offsets[0] : offsets[-1]] if body is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, np.zeros(len(texts) + 1, np.int64), none, none, np.zeros(0, _U64))
    solid = ~_SPACE[data]
    before, after = np.empty_like(solid), np.empty_like(solid)
    before[0], before[1:] = False, solid[:-1]
    after[-1], after[:-1] = False, solid[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    before[inner] = False
    after[inner - 1] = False
    start = np.flatnonzero(solid & ~before)
    end = np.flatnonzero(solid & ~after) + 1
    first = np.searchsorted(start, offsets)
    if not len(start):
        return Words(data, first, start, end, np.zeros(0, _U64))
    # Each byte's value times a factor of its place in the word, summed over the word;
    # white space between words has the value 0.
    place = np.arange(start[0], len(data)) - np.repeat(start, np.diff(np.append(start, len(data))))
    value = (_LOWER_VALUE if lower else _BYTE_VALUE)[data[start[0] :]]
    with np.errstate(over="ignore"):
        value *= (mix64(np.arange(int(place.max()) + 1, dtype=_U64)) | _U64(1))[place]
        code = mix64(np.add.reduceat(value, start - start[0]))
    return Words(data, first, start, end, code)


def text_slices(batch: pa.RecordBatch, column: str = "text", most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with few megabytes of text each; a longer text comes alone."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), np.int64)
    run = np.cumsum(sizes) // most_bytes
    cuts = np.flatnonzero(np.diff(run)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(batch)]):
        if end > start:
            yield batch.slice(start, end - start)
