"""Fixed-size membership bitmaps that Spark builds and every task may hold.

A bitmap of ``2 ** bits`` positions has a set bit for each key's remainder. It
has no false negatives, so it thins rows before an exact step. Its size is a
parameter and doesn't grow with the data; more keys only let more rows through.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS_PER_ROW = 15


def build_bitmap(keys: DataFrame, column: str, bits: int) -> np.ndarray:
    """Bytes of the bitmap of a long column; at most ``2 ** bits / 8`` bytes reach the driver."""
    at = keys.select(F.col(column).bitwiseAND((1 << bits) - 1).alias("at")).where("at is not null")
    rows = (
        at.select(F.shiftright("at", _BITS_PER_ROW).alias("row"), F.col("at").bitwiseAND((1 << _BITS_PER_ROW) - 1).alias("bit"))
        .groupBy("row")
        .agg(F.bitmap_construct_agg("bit").alias("bitmap"))
    )
    size = 1 << (_BITS_PER_ROW - 3)
    out = np.zeros(1 << (bits - 3), np.uint8)
    for row in rows.toLocalIterator():
        out[row["row"] * size : (row["row"] + 1) * size] = np.frombuffer(row["bitmap"], np.uint8)
    return out


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key may be in the set."""
    at = keys & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0
