"""A filter of fixed size for hash values: it lets all values of a table pass, and few others.

Tasks use it to leave out rows that a later join would drop. Results never depend on
it: with very many values it only filters less.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 26
_MAP_BITS = 32768


def filter_of(values: DataFrame, column: str) -> np.ndarray:
    """The filter of a column of longs: one bit for each value of their lowest ``FILTER_BITS`` bits."""
    slot = F.col(column).bitwiseAND((1 << FILTER_BITS) - 1)
    maps = values.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    out = np.zeros((1 << FILTER_BITS) // 8 + _MAP_BITS // 4, np.uint8)
    for row in maps.toArrow().to_pylist():
        start = row["part"] * _MAP_BITS // 8
        out[start : start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return out


def passes(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of the 64-bit values pass. Map 0 holds the value 0 alone, and map n the next 32768 n values."""
    slot = (values & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
    place = np.where(slot > 0, slot - 1 + _MAP_BITS, 0)
    return bits[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0
