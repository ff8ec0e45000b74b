"""Packing documents into token sequences along a space-filling curve.

Each document's words, hashed to signs, sum to a point in a few dimensions;
texts with common vocabulary lie close. A Hilbert curve through that space
orders the documents, and they fill sequences one after the other, so a
sequence holds related texts. Documents are cut where a sequence is full. The
rest at the end of the corpus goes into sequences whose lengths are powers of
two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limelight.llm.ranges import in_ranges, split_points, stream_ranges
from limelight.llm.storage import map_batches, saved
from limelight.llm.tokens import REMEMBERED, TEXT_BYTES, encoder
from limelight.llm.words import chunks, word_hashes

DIMENSIONS, BITS = 4, 8
# Spreads documents of one curve key, such as copies, over several ranges.
TIE_BITS = 20
# Further copies of a document share the last lap along the curve.
MOST_LAPS = 1000


def text_points(texts: pa.Array) -> np.ndarray:
    """For each text DIMENSIONS whole numbers of BITS bits; a text without words lies in the middle."""
    words, before = word_hashes(texts)
    signs = 2 * ((words[:, None] >> np.arange(DIMENSIONS, dtype=np.uint64)) & np.uint64(1)).astype(np.int64) - 1
    sums = np.concatenate([np.zeros((1, DIMENSIONS), np.int64), np.cumsum(signs, axis=0)])
    spread = (sums[before[1:]] - sums[before[:-1]]) / np.sqrt(np.maximum(1, np.diff(before)))[:, None]
    return ((np.tanh(spread / 2) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Each point's place on the Hilbert curve through the cube of side ``2 ** bits``.

    From the highest bit down, the lower bits of the first axis are flipped
    where an axis' bit is set and swapped with that axis' where it is not; a
    Gray code of the bits across the axes gives the place.
    """
    axes = list(points.T.copy())
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for i, axis in enumerate(axes):
            swap = np.where(axis & level, 0, (axes[0] ^ axis) & low)
            flip = np.where(axis & level, low, 0)
            axes[0] = axes[0] ^ swap ^ flip
            if i:
                axes[i] = axis ^ swap
        level >>= 1
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turned = np.zeros_like(axes[0])
    for k in range(bits - 1, 0, -1):
        turned ^= np.where(axes[-1] & (1 << k), (1 << k) - 1, 0)
    key = np.zeros_like(axes[0])
    for k in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ turned) >> k & 1)
    return key


def sequence_bounds(total: int, length: int) -> list[int]:
    """Where the sequences after the last full one begin, and the end: powers of two that sum to the rest."""
    at, bounds = total - total % length, []
    while at < total:
        bounds.append(at)
        at += 1 << ((total - at).bit_length() - 1)
    return [*bounds, total]


def pieces(start: int, size: int, length: int, tail: list[int]) -> Iterator[tuple[int, int, int, int]]:
    """Cut the tokens from ``start`` on: (offset in the document, length, sequence, offset there)."""
    at, end = start, start + size
    while at < end:
        if at < tail[0]:
            sequence, first, stop = at // length, at - at % length, at - at % length + length
        else:
            k = next(i for i in range(len(tail) - 1) if at < tail[i + 1])
            sequence, first, stop = tail[0] // length + k, tail[k], tail[k + 1]
        stop = min(stop, end)
        yield at - start, stop - at, sequence, at - first
        at = stop


def repeats(ids: np.ndarray, before: tuple[int | None, int]) -> np.ndarray:
    """How many rows with the same id directly precede each row; ``before`` is the id and the number of the row before the first."""
    fresh = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    found = np.arange(len(ids)) - np.repeat(fresh, np.diff([*fresh, len(ids)]))
    if ids[0] == before[0]:
        found[: fresh[1] if len(fresh) > 1 else len(ids)] += before[1] + 1
    return found


def pack(docs: DataFrame, vocabulary: str, length: int = 2048, end_id: int = 1, doc_id: str = "doc_id", text: str = "text",
         remembered: int = REMEMBERED, text_bytes: int = TEXT_BYTES) -> DataFrame:
    """Return the packed pieces of all rows: doc_id, start, length, ids, ids_crc32, doc_tokens, sequence_id and offset.

    Every text (NULL: empty) is encoded with the ``vocabulary`` file and ends
    with ``end_id``; ``ids`` are the piece's little-endian 32-bit ids. Where rows
    with one id follow each other, as in a corpus that repeats documents, the
    curve is walked again for the second, third, ... of them, so copies lie far
    apart. Each task encodes ``text_bytes`` of text at once and remembers the ids
    of ``remembered`` words, and of those in its latest texts; less of either takes
    less memory and more time.
    """
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last = encoder(vocabulary, remembered), (None, 0)
        end = np.array([end_id], encode.type).tobytes()
        for batch in batches:
            for part in chunks(batch, "text", text_bytes):
                ids = [x + end for x in encode.encode([t or "" for t in part["text"].to_pylist()])]
                counts = [len(x) // encode.type.itemsize for x in ids]
                known = np.asarray(part["doc_id"].fill_null(-1))
                lap = repeats(known, last)
                last = (known[-1], lap[-1])
                points = np.concatenate([text_points(few["text"]) for few in chunks(part, "text")])
                keys = hilbert_keys(points) + (np.minimum(lap, MOST_LAPS) << DIMENSIONS * BITS)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(keys),
                                                  pa.array(counts, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "key", "doc_tokens", "ids"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = saved(map_batches(rows, encoded, "doc_id long, key long, doc_tokens long, ids binary"))
    place = F.shiftleft("key", TIE_BITS) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << TIE_BITS))
    rows = rows.withColumn("place", place)
    splits = split_points(rows, "place")
    rows = in_ranges(rows, "place", splits)
    sums = dict(map(tuple, rows.groupBy("range").agg(F.sum("doc_tokens")).collect()))  # one number per range
    starts, total = {}, 0
    for k in sorted(sums):
        starts[k], total = total, total + sums[k]
    tail = sequence_bounds(total, length)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, width = None, encoder(vocabulary, remembered).type
        for batch in batches:
            found = []
            for i, k, content in zip(batch["doc_id"].to_pylist(), batch["range"].to_pylist(), batch["ids"].to_pylist()):
                at = starts[k] if at is None else at
                ids = np.frombuffer(content, width).astype("<u4")
                for start, size, sequence, offset in pieces(at, len(ids), length, tail):
                    piece = ids[start : start + size].tobytes()
                    found.append((i, start, size, piece, zlib.crc32(piece), len(ids), sequence, offset))
                at += len(ids)
            names = ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, zip(*found))], names)

    streams = stream_ranges(rows, splits, "place", "doc_id", "ids").select("doc_id", "range", "ids")
    return map_batches(streams, placed, "doc_id long, start long, length long, ids binary, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
