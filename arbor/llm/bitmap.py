"""A fixed-size bitmap of hashes: which values can possibly occur on the other side of a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 23
_BUCKET_BITS = 15  # positions per row of Spark's bitmap aggregates


def hash_bitmap(hashes: DataFrame, col: str) -> np.ndarray:
    """Flags of the leading ``BITS`` bits that occur in ``col``: 1 MB however many rows there are."""
    place = F.shiftrightunsigned(col, 64 - BITS)
    parts = (hashes.select(place.alias("place"))
                   .groupBy(F.shiftright("place", _BUCKET_BITS).alias("bucket"))
                   .agg(F.bitmap_construct_agg(F.col("place").bitwiseAND((1 << _BUCKET_BITS) - 1)).alias("bits")))
    out = np.zeros(1 << BITS, bool)
    for bucket, bits in parts.collect():
        flags = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
        out[bucket << _BUCKET_BITS:(bucket + 1) << _BUCKET_BITS] = flags.astype(bool)
    return out


def possible(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of the hashes whose leading bits are flagged."""
    return np.flatnonzero(bitmap[hashes >> np.uint64(64 - BITS)])
