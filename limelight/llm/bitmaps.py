"""Sets of numbers as bit maps of a fixed size, to sort out rows before a join.

A map may take a number for a member that is none, never the other way round,
so the join still decides. Its size does not depend on the set's.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2 ** 27 bits are 16 MB.
BITS = 27


def bitmap(keys: DataFrame, key: Column) -> np.ndarray:
    """The bit map of a column of numbers, each known by its lowest BITS bits."""
    bit = key.bitwiseAND(F.lit((1 << BITS) - 1))
    place = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(31)).cast("int"))
    words = keys.select(F.shiftright(bit, 5).alias("word"), place.alias("bit"))
    found = np.zeros(1 << BITS - 5, np.uint32)
    # At most one row for every 32 bits of the map.
    rows = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    found[rows["word"].to_numpy()] = rows["bits"].to_numpy().astype(np.uint32)
    return found


def in_bitmap(found: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit numbers the map holds."""
    bit = keys & np.uint64((1 << BITS) - 1)
    return (found[bit >> np.uint64(5)] >> (bit & np.uint64(31)).astype(np.uint32) & np.uint32(1)).astype(bool)
