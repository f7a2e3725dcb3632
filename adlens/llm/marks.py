"""Filters of fixed size: which of a column's values may occur, as bits by hash."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 23
_BITMAP_BITS = 8 * 4096  # of one row of Spark's bitmap functions


def marked(values: DataFrame, column: str, size: int = FILTER_BITS) -> np.ndarray:
    """``size`` packed bits, one set for each remainder by ``size`` that a value of ``column`` has."""
    slot = F.pmod(column, F.lit(size))
    rows = (
        values.where(F.col(column).isNotNull())
        .groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
        .collect()  # size / 8 bytes at most, whatever the number of values
    )
    flags = np.zeros(size + _BITMAP_BITS, dtype=bool)
    for bucket, bits in rows:
        # Bucket b > 0 holds the values (b - 1) * 32768 + 1 to b * 32768; bucket 0 holds 0.
        held = np.unpackbits(np.frombuffer(bytes(bits), np.uint8), bitorder="little").astype(bool)
        at = (bucket - 1) * _BITMAP_BITS + 1 if bucket else 0
        held = held if bucket else held[:1]
        flags[at : at + len(held)] |= held
    return np.packbits(flags[:size])


def looker(packed: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function giving the places of an array's 64-bit values that may be marked."""
    size = 8 * len(packed)

    def look(values: np.ndarray) -> np.ndarray:
        slot = values.view(np.int64) % size
        return np.flatnonzero(packed[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1)

    return look
