"""A bitmap of fixed size that stands for a set of hashes of any size.

Tasks can test membership without a join.  A bit may be set by another member,
so a hit means "perhaps" and a miss means "surely not"; callers use it only to
order or to screen.  The size is fixed, so the bitmap can be broadcast whatever
the size of the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2**24 bits are 2 MB.
BITMAP_BITS = 24


def bitmap_of(df: DataFrame, hashes: Column) -> np.ndarray:
    """Bitmap of a column of 64-bit hashes: at most ``2**(BITMAP_BITS - 6)`` rows reach the caller."""
    bit = hashes.bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
    words = (df.select(F.shiftright(bit, 6).alias("word"), bit.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
             .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")))
    found = words.toPandas()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    bitmap[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes may belong to the bitmap's set."""
    bit = hashes.astype(np.uint64) & np.uint64((1 << BITMAP_BITS) - 1)
    return (bitmap[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63))) & np.uint64(1) == 1
