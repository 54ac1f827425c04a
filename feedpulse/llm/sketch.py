"""How often hashes occur in a whole corpus, never underestimated, in a fixed amount of memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_U64 = np.uint64
_FLUSH = 2 << 20  # hashes that a task gathers before it hands on a sketch
_PART_BYTES = 16 << 20  # of text for each part, a few million hashes
_SCHEMA = "part int, cells binary, counts binary"


class CountLevels:
    """Says of hashes whether they may occur at least so often.

    Each level is a bitmap with a bit for every cell that reaches it, set at two places. Cells
    can share bits, so a level may be reported too high, never too low.
    """

    def __init__(self, bitmaps: dict[int, np.ndarray], parts: int):
        self._bitmaps = bitmaps
        self._parts = parts

    def at_least(self, hashes: np.ndarray, level: int) -> np.ndarray:
        bitmap = self._bitmaps[level]
        size = len(bitmap) * 8 // self._parts
        part, cells = _cells(hashes, self._parts)
        found = np.ones(len(hashes), bool)
        for place in _places(cells, size):
            place = place + part * _U64(size)
            found &= (bitmap[place >> _U64(3)] >> (place & _U64(7)).astype(np.uint8)) & 1 == 1
        return found


def _cells(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of a hash, from its highest bits, and its cell there, from the next 32."""
    bits = _U64(parts.bit_length() - 1)
    return hashes >> (_U64(64) - bits), (hashes << bits) >> _U64(32)


def _places(cells: np.ndarray, size: int) -> Iterator[np.ndarray]:
    with np.errstate(over="ignore"):
        yield (cells * _U64(size)) >> _U64(32)
        yield ((((cells * _U64(0x9E3779B97F4A7C15)) >> _U64(32)) ^ cells) * _U64(size)) >> _U64(32)


def count_levels(
    rows: DataFrame,
    hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    levels: tuple[int, ...] = (2,),
    bits: int = 29,
) -> CountLevels:
    """Count all hashes that ``hashes_of`` finds in the batches of ``rows``, a table with a ``text``.

    Every task makes sparse sketches of its own rows: one counter for each of 2**32 cells per
    part that occurs. Equal parts meet and are added up; of the sums only bitmaps go on, of at
    most ``2**bits`` bits for the lowest level and an eighth of it for each other, whatever the
    size of the corpus. The more hashes repeat for a given size, the more others are reported
    along with them.
    """
    # Parts grow with the amount of text, so a task adds up a few million cells at a time.
    n_bytes = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts = 1 << max(8, (n_bytes // _PART_BYTES).bit_length())
    size = max(64, (1 << min(bits, n_bytes.bit_length() + 1)) // parts)
    sizes = {level: size if level == min(levels) else max(64, size // 8) for level in levels}
    top = max(levels)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered: list[np.ndarray] = []
        n = 0
        for batch in batches:
            for hashes in hashes_of(batch):
                gathered.append(hashes)
                n += len(hashes)
                if n >= _FLUSH:
                    yield packed(np.concatenate(gathered))
                    gathered, n = [], 0
        if n:
            yield packed(np.concatenate(gathered))

    def packed(hashes: np.ndarray) -> pa.RecordBatch:
        part_bits = _U64(parts.bit_length() - 1)
        cells, counts = np.unique(hashes >> (_U64(32) - part_bits), return_counts=True)
        part = (cells >> _U64(32)).astype(np.int32)
        cuts = np.flatnonzero(np.diff(part)) + 1
        starts = [0, *cuts]
        low, counts = cells.astype(np.uint32), np.minimum(counts, min(top, 65535)).astype(np.uint16)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(part[starts]),
                pa.array([x.tobytes() for x in np.split(low, cuts)], pa.binary()),
                pa.array([x.tobytes() for x in np.split(counts, cuts)], pa.binary()),
            ],
            ["part", "cells", "counts"],
        )

    def add(key: tuple[pa.Scalar], sketches: pa.Table) -> pa.Table:
        cells = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in sketches["cells"]])
        counts = np.concatenate([np.frombuffer(x.as_py(), np.uint16) for x in sketches["counts"]])
        order = np.argsort(cells, kind="stable")
        cells, counts = cells[order], counts[order]
        first = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
        sums = np.add.reduceat(counts.astype(np.int64), first)
        found = []
        for level in levels:
            bitmap = np.zeros(sizes[level], bool)
            for place in _places(cells[first][sums >= level].astype(np.uint64), sizes[level]):
                bitmap[place] = True
            found.append(np.packbits(bitmap, bitorder="little").tobytes())
        return pa.table({"part": [key[0].as_py()], "bitmaps": pa.array([found], pa.list_(pa.binary()))}, schema=merged)

    merged = pa.schema([("part", pa.int32()), ("bitmaps", pa.list_(pa.binary()))])
    sums = rows.mapInArrow(sketch, _SCHEMA).groupBy("part").applyInArrow(add, "part int, bitmaps array<binary>")
    bitmaps = {level: np.zeros(sizes[level] * parts // 8, np.uint8) for level in levels}
    for row in sums.toLocalIterator():
        for level, found in zip(levels, row["bitmaps"]):
            width = sizes[level] // 8
            bitmaps[level][row["part"] * width : (row["part"] + 1) * width] = np.frombuffer(found, np.uint8)
    return CountLevels(bitmaps, parts)
