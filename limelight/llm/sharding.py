"""Contiguous shards of nearly equal bytes that keep equal texts together.

Documents are ordered by a hash of their text. The leading bits of the hash
cut this order into cells, the atoms that a shard takes whole: equal texts
share a cell, and at most 65,536 cell sizes describe a corpus of any size. The
smallest shard capacity that lets the ordered cells fit is found by binary
search with a greedy check, and the cuts are laid as evenly as it allows.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limelight.llm.positions import hash_bits, leading_bits, running_total
from limelight.llm.storage import saved

CELL_BITS = 16
# Bytes that a stored record needs besides its text.
RECORD_OVERHEAD = 8


def smallest_capacity(ends: list[int], shards: int) -> int:
    """The least capacity with which ``shards`` contiguous runs hold all atoms; ``ends`` are their running sizes."""
    total = ends[-1]

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            i = bisect_right(ends, at + capacity)
            if i == len(ends):
                return True
            at = ends[i - 1] if i else 0
        return False

    low, high = -(-total // shards), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where shards 1, 2, ... begin: indexes into ``sizes`` that minimise the largest shard.

    Among the cuts that keep to the smallest capacity, each is the nearest to
    an even share of what remains.
    """
    ends = [0, *accumulate(sizes)]
    capacity = smallest_capacity(ends[1:] or [0], shards)
    earliest = [len(sizes)]  # from the right: where the last 1, 2, ... shards may begin at the earliest
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - capacity))
    cuts, at = [], 0
    for left in range(shards, 1, -1):
        even = ends[at] + (ends[-1] - ends[at]) / left
        i = bisect_left(ends, even, at)
        if i > at and (i == len(ends) or even - ends[i - 1] < ends[i] - even):
            i -= 1
        latest = bisect_right(ends, ends[at] + capacity) - 1
        at = max(at, min(max(i, earliest[left - 1]), latest))
        cuts.append(at)
    return cuts


def shard_documents(docs: DataFrame, shards: int = 24, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return doc_id, size, text_crc32, shard and slot for every row of ``docs``.

    A row's size is its UTF-8 bytes (none for NULL, which counts as an empty
    text) plus 8. Slots number the rows of a shard from 0 without gaps. Equal
    texts share a shard, so one larger than an even share makes its shard larger.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = saved(docs.select(
        F.col(doc_id).alias("doc_id"), (F.octet_length(content) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"), leading_bits(F.xxhash64(content), CELL_BITS).alias("cell")))
    cells = sorted(map(tuple, rows.groupBy("cell").agg(F.sum("size"), F.count("*")).collect()))  # at most 2 ** CELL_BITS
    starts = [cells[i][0] if i < len(cells) else 1 << CELL_BITS for i in minimax_cuts([size for _, size, _ in cells], shards)]
    shard = sum(((F.col("cell") >= F.lit(start)).cast("int") for start in starts), F.lit(0))
    bits = hash_bits(sum(n for _, _, n in cells))
    order = F.xxhash64("doc_id")
    placed = running_total(rows.withColumn("shard", shard), F.col("shard"), leading_bits(order, bits),
                           [F.col("doc_id"), F.col("text_crc32"), F.col("size")], F.lit(1), "slot")
    return placed.select("doc_id", "size", "text_crc32", "shard", "slot")
