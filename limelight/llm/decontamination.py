"""Passages of benchmark items in documents, by a prefix-filtered join of shingles.

An item is cut into windows of ``WINDOW`` consecutive words. A document that
holds a window holds all its shingles, the rarest one too, so that one shingle
is all a window needs to be joined by:

1. The shingles of the items are counted in all documents.
2. Every window is filed under the rarest of its shingles.
3. Documents report where those shingles occur, with the words around them.
   The place of the shingle in the window tells where the window would have to
   begin; it must lie within the document and its words must be the same.

Common phrases are never joined, unless a window consists of nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limelight.llm.bitmaps import bitmap, in_bitmap
from limelight.llm.splitting import Words, gaps, split_words
from limelight.llm.storage import map_batches, saved
from limelight.llm.words import chunks, mix

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN = gaps(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
WINDOW = 10
# Words of a shingle; a shorter window is one shingle.
SHINGLE = 4
PLACE = "struct<key: long, first: long, around: string>"


def shingle_keys(words: Words, width: int) -> np.ndarray:
    """A hash for every run of ``width`` words, by the place of its first word, as if all texts were one."""
    hashes = mix(words.checksums())[words.codes]
    keys = np.full(max(0, len(hashes) - width + 1), width, np.uint64)
    for i in range(width):
        keys = mix(keys + hashes[i : len(hashes) - width + 1 + i])
    return keys


def _within_texts(words: Words, width: int) -> np.ndarray:
    """The first words of the runs of ``width`` words that lie in one text."""
    return np.flatnonzero(words.piece[: len(words.piece) - width + 1] == words.piece[width - 1 :]) if width <= len(words.piece) else np.zeros(0, np.int64)


def _texts_of(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The words from ``starts`` to before ``ends``, joined by spaces."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    places = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - starts, sizes)
    taken = words.names.take(pa.array(words.codes[places]))
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets), taken), " ")


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every window of every item: item_id, its words, their number and its shingles in order."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = split_words(part["text"], BETWEEN)
                sizes = np.diff(words.before)
                counts = np.where(sizes > 0, np.maximum(sizes - window + 1, 1), 0)
                owner = np.repeat(np.arange(len(sizes)), counts)
                starts = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + words.before[owner]
                lengths = np.minimum(sizes, window)[owner]
                by_width = {w: shingle_keys(words, w).view(np.int64) for w in {*np.minimum(lengths, SHINGLE).tolist()}}
                keys = [by_width[min(n, SHINGLE)][s : s + max(n - SHINGLE, 0) + 1] for s, n in zip(starts, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [part["item_id"].take(pa.array(owner)), _texts_of(words, starts, starts + lengths), pa.array(lengths),
                     pa.array(keys, pa.list_(pa.int64()))], ["item_id", "words", "n_words", "shingles"])

    return map_batches(items, cut, "item_id string, words string, n_words long, shingles array<long>")


def _shingle_counts(docs: DataFrame, wanted: np.ndarray, widths: list[int]) -> DataFrame:
    """How often the documents hold each shingle that the bit map ``wanted`` lets through."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = split_words(part["text"], BETWEEN)
                keys = np.concatenate([shingle_keys(words, w)[_within_texts(words, w)] for w in widths])
                found, n = np.unique(keys[in_bitmap(wanted, keys)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])

    return map_batches(docs.select("text"), counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _places(docs: DataFrame, wanted: np.ndarray, widths: list[int], window: int) -> DataFrame:
    """Per document its number of words and the places of wanted shingles, each with up to a window of words around it."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = split_words(part["text"], BETWEEN)
                keys, starts = [], []
                for w in widths:
                    inside = _within_texts(words, w)
                    key = shingle_keys(words, w)[inside]
                    hit = in_bitmap(wanted, key)
                    keys.append(key[hit])
                    starts.append(inside[hit])
                key, start = np.concatenate(keys), np.concatenate(starts)
                order = np.argsort(start, kind="stable")
                key, start = key[order], start[order]
                owner = words.piece[start]
                first = np.maximum(start - window + 1, words.before[owner])
                last = np.minimum(start + window, words.before[owner + 1])
                places = pa.StructArray.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(start - words.before[owner]), _texts_of(words, first, last)], ["key", "first", "around"])
                ends = np.searchsorted(owner, np.arange(len(words.before)))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(words.before)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), places)],
                    ["doc_id", "n_words", "places"])

    return map_batches(docs, found, f"doc_id long, n_words long, places array<{PLACE}>")


def find_passages(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """For every row of ``docs``: doc_id, n_words, n_hit (words inside an item's window) and items (ids found, sorted as strings).

    An item of fewer words than a window is one window; one without words is
    found nowhere. NULL texts have no words. The words of an item without an id
    are hit, but not listed in ``items``. Repeated rows and ids are judged row
    by row; rows of ``items`` that share an id count as one item.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).cast("string").alias("item_id"), F.col(item_text).alias("text"))
    windows = saved(item_windows(items, window))
    widths = sorted(r[0] for r in windows.select(F.least("n_words", F.lit(SHINGLE))).distinct().collect())
    if not widths:
        widths = [SHINGLE]
    shingles = windows.select("words", F.posexplode("shingles").alias("place", "key"))
    counts = _shingle_counts(docs, bitmap(shingles, F.col("key")), widths)
    rare = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "place", "key")
    filed = saved(shingles.distinct().join(counts, "key", "left").groupBy("words").agg(F.min(rare).alias("rarest"))
                  .where("rarest.n > 0").select("words", F.size(F.split("words", " ")).alias("size"), "rarest.place", "rarest.key"))
    rows = saved(_places(docs, bitmap(filed, F.col("key")), widths, window).withColumn("row", F.monotonically_increasing_id()))

    begins = F.col("first") - F.col("place")
    # How many of the words around the shingle come before the window.
    skipped = F.greatest(F.least("first", F.lit(window - 1)) - F.col("place"), F.lit(0))
    same = F.array_join(F.slice(F.split("around", " "), (skipped + 1).cast("int"), F.col("size")), " ") == F.col("words")
    inside = (begins >= 0) & (begins + F.col("size") <= F.col("n_words"))
    hits = saved(rows.select("row", "n_words", F.inline("places")).join(filed, "key").where(inside).where(same)
                 .select("row", "words", begins.alias("begin"), (begins + F.col("size")).alias("end")))
    # Windows sorted by their beginning: each adds the words beyond those already counted.
    spans = F.array_sort(F.collect_set(F.struct("begin", "end")))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach"))
    union = F.aggregate(spans, start, lambda a, s: F.struct(
        (a["n"] + F.greatest(s["end"] - F.greatest(s["begin"], a["reach"]), F.lit(0))).alias("n"), F.greatest(a["reach"], s["end"]).alias("reach")))
    hit = hits.groupBy("row").agg(union["n"].alias("n_hit"))
    found = (hits.select("row", "words").distinct().join(windows.select("words", "item_id").distinct(), "words")
             .groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items")))
    return (rows.select("row", "doc_id", "n_words").join(hit, "row", "left").join(found, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")))
