"""Words and word shingles of whole texts as 64-bit hashes, computed on Arrow buffers.

A word is a run of characters other than ASCII white space; A-Z count as a-z.
Everything works on many texts at once, so its cost is a few array operations
per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes that are worked on at once; one longer text stands alone.
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed pseudo-random permutation of the 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
FOLDED = np.arange(256, dtype=np.uint64)
FOLDED[65:91] += np.uint64(32)
BYTE_CODES = mix(FOLDED + np.uint64(1000))
STEP = 0x9E3779B97F4A7C15
UNSTEP = pow(STEP, -1, 1 << 64)


def chunks(batch: pa.RecordBatch, column: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold up to ``most`` bytes of text, or one row."""
    ends = np.cumsum(np.array(pc.binary_length(batch[column]).fill_null(0), dtype=np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text begins and the last ends. NULL is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    content = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return content, bounds - bounds[0]


def word_spans(content: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and the number of words before each text and after the last."""
    solid = ~SPACE[content]
    fresh = np.ones(len(content) + 1, bool)  # a word that reaches here begins here
    fresh[1:-1] = ~solid[:-1]
    fresh[bounds] = True
    starts = np.flatnonzero(solid & fresh[:-1])
    last = np.ones(len(content) + 1, bool)
    last[:-1] = ~solid
    last[bounds] = True
    ends = np.flatnonzero(solid & last[1:]) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the number of words before each text and after the last."""
    content, bounds = text_bytes(texts)
    starts, ends, before = word_spans(content, bounds)
    powers = np.full(len(content) + 1, STEP, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(content) + 1, np.uint64)
    np.cumsum(BYTE_CODES[content] * powers[:-1], out=sums[1:])
    powers[1:] = np.uint64(UNSTEP)
    np.multiply.accumulate(powers, out=powers)
    return mix((sums[ends] - sums[starts]) * powers[starts]), before


def shingle_sets(texts: pa.Array, width: int = 5) -> list[np.ndarray]:
    """For each text its distinct shingles of ``width`` words, sorted; a shorter text is one shingle, an empty one has none."""
    words, before = word_hashes(texts)
    index = np.arange(len(words))
    ends = np.repeat(before[1:], np.diff(before))
    shingles = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for i in range(width):
        shingles = shingles * np.uint64(STEP) + np.where(index + i < ends, padded[i : i + len(words)], np.uint64(0))
    shingles = mix(shingles)
    return [np.unique(shingles[a : max(b - width + 1, min(a + 1, b))]) for a, b in zip(before[:-1], before[1:])]
