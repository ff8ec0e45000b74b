"""Order MinHash: text fingerprints whose likeness follows edit distance.

Plain MinHash sees a text as a set of pieces, so moved passages go unnoticed.
Here every run of characters (k-mer) carries the number of its occurrence. Each
of the fingerprint's slots selects the two least hashed k-mers that fall to it and
hashes them together in the order in which they stand in the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from limelight.llm.storage import map_batches
from limelight.llm.words import STEP, mix

# Characters of a k-mer (a power of two) and slots of a fingerprint.
KMER, SLOTS = 8, 64
EMPTY_SLOT = "0000"
# K-mers looked at first per slot; more only where that leaves a slot short.
FIRST_LOOK = 16


@lru_cache(maxsize=8)
def fingerprint(text: str) -> str:
    """64 slots of four hex digits; a slot without k-mers is 0000. Depends on the text alone."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(points):
        return EMPTY_SLOT * SLOTS
    kmers = mix(np.concatenate([points, np.zeros(max(0, KMER - len(points)), np.uint64)]))
    reach = 1
    while reach < KMER:  # each step doubles the characters that a hash covers
        kmers = kmers[:-reach] * np.uint64(STEP + 2 * reach) + kmers[reach:]
        reach *= 2
    order = np.argsort(kmers, kind="stable")
    grouped = kmers[order]
    index = np.arange(len(order))
    first = np.concatenate([[0], np.where(grouped[1:] != grouped[:-1], index[1:], 0)])
    ranked = mix(grouped + (index - np.maximum.accumulate(first)).astype(np.uint64) * np.uint64(STEP))
    slots, weights = (ranked % np.uint64(SLOTS)).astype(np.int64), ranked // np.uint64(SLOTS)
    limit = np.uint64(min(1.0, FIRST_LOOK * SLOTS / len(order)) * 2.0**57) * np.uint64(2)
    seen = np.flatnonzero(weights < limit)
    if np.bincount(slots[seen], minlength=SLOTS).min() < 2:
        seen = index
    seen = seen[np.lexsort((weights[seen], slots[seen]))]
    counts = np.bincount(slots[seen], minlength=SLOTS)
    starts = np.cumsum(counts) - counts
    least, second = (seen[np.minimum(starts + i, len(seen) - 1)] for i in range(2))
    second = np.where(counts > 1, second, least)
    early, late = np.where(order[least] <= order[second], (least, second), (second, least))
    values = 1 + mix(grouped[early] * np.uint64(STEP) + grouped[late]) % np.uint64(65535)
    return np.where(counts > 0, values, 0).astype(">u2").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """The share of equal slots among those that either fingerprint fills; 1 for two empty texts."""
    pairs = [(a[i : i + 4], b[i : i + 4]) for i in range(0, len(a), 4)]
    filled = [x == y for x, y in pairs if (x, y) != (EMPTY_SLOT, EMPTY_SLOT)]
    return sum(filled) / len(filled) if filled else 1.0


def add_fingerprints(df: DataFrame, texts: dict[str, str], compared: dict[str, tuple[str, str]]) -> DataFrame:
    """Replace text columns by fingerprints and add their likeness.

    ``texts`` maps a new column to the text column that it fingerprints (NULL:
    as empty); ``compared`` maps a new column to two of these. Other columns
    stay. A text that stands again in the next row costs nothing.
    """
    kept = [f for f in df.schema.fields if f.name not in texts.values()]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"`{c}` string" for c in texts),
                        *(f"`{c}` double" for c in compared)])

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[fingerprint(t or "") for t in row] for row in zip(*(batch[c].to_pylist() for c in texts.values()))]
            made = dict(zip(texts, zip(*rows))) if rows else {c: [] for c in texts}
            near = [pa.array([likeness(x, y) for x, y in zip(made[a], made[b])], pa.float64()) for a, b in compared.values()]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), *(pa.array(made[c], pa.string()) for c in texts), *near],
                                             [*(f.name for f in kept), *texts, *compared])

    return map_batches(df, mapped, schema)
