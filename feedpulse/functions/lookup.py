"""Find the rows whose hash is in a large set, without shuffling them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.session import checkpointed

FILTER_BITS = 29  # at most, as a power of two: 64 MB


def among(hashes: DataFrame, column: str) -> tuple[DataFrame, Column]:
    """A small table and a condition to find rows whose ``column`` is one of ``hashes``.

    The table is a bitmap of limited size with a bit for every hash. Hashes can share a bit, so a
    few others are found as well.
    """
    hashes = checkpointed(hashes)
    bits = min(FILTER_BITS, max(15, hashes.count().bit_length() + 9))

    def bit(name: str) -> str:
        return f"(({name} & {(1 << bits) - 1}L) + 1)"

    only = hashes.columns[0]
    bitmaps = hashes.groupBy(F.expr(f"bitmap_bucket_number({bit(only)}) AS bucket")).agg(
        F.expr(f"bitmap_construct_agg(bitmap_bit_position({bit(only)})) AS bitmap")
    )
    at = f"CAST(bitmap_bit_position({bit(column)}) AS INT)"
    byte = f"ascii(decode(substring(bitmap, {at} DIV 8 + 1, 1), 'ISO-8859-1'))"
    found = f"bucket = bitmap_bucket_number({bit(column)}) AND shiftright({byte}, {at} & 7) & 1 = 1"
    return F.broadcast(bitmaps), F.expr(found)
