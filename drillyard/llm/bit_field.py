"""A bit field of fixed size that tells which 64-bit hashes may be in a table.

It may let other hashes pass, but never loses one, so it serves to leave out work
before an exact step. Its size does not grow with the table.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26


def field_of(hashes: DataFrame, column: str) -> np.ndarray:
    """One bit for each value that the highest bits of ``column`` take."""
    place = F.shiftrightunsigned(column, 64 - BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - BITS}) & 63 as int))")
    words = (hashes.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
             .toArrow())  # at most 2 ** (BITS - 6) rows
    field = np.zeros(2 ** (BITS - 6), np.uint64)
    field[words.column("word").to_numpy()] = words.column("bits").to_numpy().view(np.uint64)
    return field


def may_hold(field: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of ``hashes`` (uint64) may be in the field's table."""
    spot = hashes >> np.uint64(64 - BITS)
    return (field[(spot >> np.uint64(6)).astype(np.int64)] >> (spot & np.uint64(63))) & np.uint64(1) == 1
