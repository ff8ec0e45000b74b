"""Exact duplicates by an extendible-hash index over normalised texts.

Two texts are equal when they agree after all ASCII white space is removed.
The index holds one entry per distinct text: its 64-bit key, its SHA-256, how
many documents have it and which of them stays.

* **Building.** Grouping by key and text compares the bytes of texts that share
  a key; texts that only collide stay separate entries of one chain. Copies
  merge inside each task first, so a text that a third of all documents share
  moves as one row per task.
* **Directory.** The leading key bits address buckets. The directory doubles
  (one more bit) wherever a bucket holds more entries than its capacity.
* **Owners.** The entries are stored in the shared checkpoint folder in key
  order, each task owning a run of buckets. Documents find their entry by key
  and SHA-256.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limelight.llm.positions import leading_bits
from limelight.llm.storage import saved

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Directory cells counted at the finest depth, and entries that one bucket holds.
MAX_DEPTH = 16
BUCKET_CAPACITY = 100_000
# Room for any 64-bit id below the text length in one sortable number.
ID_SPAN, ID_TOP = 2**65, 2**63


def normalised(text: Column) -> Column:
    """The text without ASCII white space; NULL counts as empty."""
    content = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE:
        content = F.replace(content, F.lit(c), F.lit(""))
    return content


def directory(counts: dict[int, int], capacity: int = BUCKET_CAPACITY, max_depth: int = MAX_DEPTH) -> list[int]:
    """First cells of the buckets, given the entries per cell of ``max_depth`` leading bits.

    Starts with one bucket and splits each overfull one in halves.
    """
    starts, pending = [], [(0, 0, counts)]
    while pending:
        first, depth, inside = pending.pop()
        if depth == max_depth or sum(inside.values()) <= capacity:
            starts.append(first)
            continue
        middle = first + (1 << (max_depth - depth - 1))
        pending.append((first, depth + 1, {c: n for c, n in inside.items() if c < middle}))
        pending.append((middle, depth + 1, {c: n for c, n in inside.items() if c >= middle}))
    return sorted(starts)


def build_index(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One stored entry per distinct normalised text: key, text_sha256, keep_id and group_size.

    The document with the most code points stays, then the smallest id. Length
    and id form one number, so that the aggregation works in place.
    """
    top, span = (F.lit(str(x)).cast("decimal(20,0)") for x in (ID_TOP, ID_SPAN))
    identity = F.coalesce(top - F.col(doc_id).cast("decimal(20,0)"), F.lit(0).cast("decimal(21,0)"))
    length = F.length(F.coalesce(F.col(text), F.lit(""))).cast("decimal(10,0)")
    preference = (length * span + identity).cast("decimal(38,0)")
    entries = (docs.select(normalised(F.col(text)).alias("content"), preference.alias("preference"))
               .groupBy(F.xxhash64("content").alias("key"), "content")
               .agg(F.count("*").alias("group_size"), F.max("preference").alias("best")))
    place = F.col("best") % span
    keep = F.when(place > 0, (top - place).cast("long"))
    index = saved(entries.select("key", F.sha2("content", 256).alias("text_sha256"), keep.alias("keep_id"), "group_size"))
    cell = leading_bits(F.col("key"), MAX_DEPTH)
    buckets = len(directory(dict(map(tuple, index.groupBy(cell).count().collect()))))  # at most 2 ** MAX_DEPTH counts
    if buckets == 1:
        return index
    return saved(index.repartitionByRange(buckets, cell, "key").sortWithinPartitions("key"))


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for every row of ``docs``.

    ``keep_id`` is the document that stays of those with an equal text. NULL
    texts count as empty. Rows that repeat an id are one document: all are kept
    or none.
    """
    index = build_index(docs, doc_id, text)
    content = normalised(F.col(text))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(content).alias("key"), F.sha2(content, 256).alias("text_sha256"))
    return (rows.join(index, ["key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    dropped = find_copies(docs, doc_id, text).where(~F.col("kept")).select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, F.col(doc_id) == F.col("_dropped"), "left_anti")
