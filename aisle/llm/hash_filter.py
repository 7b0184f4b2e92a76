"""A fixed-size bitmap of hashes, to leave out rows early that a later join would drop."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 25  # the bitmap has 2**25 bits, 4 MB, whatever it holds


def filter_of(hashes: DataFrame, column: str) -> np.ndarray:
    """The bitmap of the leading bits of a long column, built by Spark in 4 KB pieces."""
    bit = F.shiftrightunsigned(column, 64 - FILTER_BITS)
    pieces = (hashes.groupBy(F.shiftright(bit, 15).alias("piece"))
              .agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit(32767))).alias("bits")).collect())
    seen = np.zeros((1 << (FILTER_BITS - 15), 4096), np.uint8)
    for piece, bits in pieces:
        seen[piece] = np.frombuffer(bits, np.uint8)
    return seen.ravel()


def may_hold(seen: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for 64-bit hashes that are surely not in the bitmap."""
    bit = hashes.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return (seen[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
