"""Near-duplicate documents by an LSH forest over MinHash signatures.

Documents are linked when the Jaccard similarity of their word-shingle sets
reaches a threshold; linked documents form components, of which the smallest
id stays.

1. Documents with the same shingle set form a class; only its smallest id goes on.
2. Every class gets a MinHash signature, read in several orders (the trees).
   Classes that agree on the first values of an order share a region of that tree.
3. Depth adapts to density: a region with more than ``LEAF`` members is split
   by the next values of its order, again and again. Members of a small region
   are all compared. Members of a crowded one are also compared with its
   centre, the member on the most trodden path below, so a few comparisons per
   member join most of a group of thousands of variants.
4. Every candidate link is confirmed on the full shingle sets.
5. Regions that are crowded at first and overlap form a crowd. Its members that
   are still in different components are all compared, in blocks, so that no
   link between them is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limelight.llm.components import components
from limelight.llm.storage import map_batches, saved
from limelight.llm.words import chunks, mix, shingle_sets

SHINGLE_WORDS = 5
# Links hold from this similarity on, unless the caller sets another.
SIMILAR_PERCENT = 80
# A pair at 80 % shares a first region with chance 0.8 ** 4 in each tree, so all 24 miss it three times in a million; at 85 % once in 50 million.
TREES, DEPTH, LEVELS = 24, 4, 4
# Members of a region that are all compared with each other at once.
LEAF = 24
# Most members and shingles that a block of a crowd holds, about.
BLOCK_MEMBERS, BLOCK_SHINGLES = 1000, 250_000
# Shingles that a comparison of two blocks counts at a time.
COLUMNS = 2048
MULTIPLIERS = (mix(np.arange(TREES * DEPTH, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
KEYS = [f"k{i}" for i in range(LEVELS)]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set of shingles its least value under each of TREES x DEPTH hash functions."""
    if not sets:
        return np.zeros((0, len(MULTIPLIERS)), np.uint32)
    folded = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((len(sets), len(MULTIPLIERS)), np.uint32)
    for i, m in enumerate(MULTIPLIERS):
        x = folded * m
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x2C1B3C6D)
        out[:, i] = np.minimum.reduceat(x, starts)
    return out


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            sets = shingle_sets(part["text"], SHINGLE_WORDS)
            signed = iter(signatures([s for s in sets if len(s)]))
            yield pa.RecordBatch.from_arrays([
                part["doc_id"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(mix(s).sum(dtype=np.uint64).astype(np.int64)) for s in sets], pa.int64()),
                pa.array([next(signed).tobytes() if len(s) else None for s in sets], pa.binary()),
            ], ["doc_id", "n_shingles", "set_hash", "signature"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            sets = [s.view(np.int64) for s in shingle_sets(part["text"], SHINGLE_WORDS)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])


def _tree_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every class and tree the hashes of its order's first DEPTH, 2 x DEPTH, ... values."""
    for batch in batches:
        values = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(-1, TREES, DEPTH).astype(np.uint64)
        blocks = np.zeros(values.shape[:2], np.uint64)
        for i in range(DEPTH):
            blocks = mix(blocks + values[:, :, i])
        key, keys = np.arange(TREES, dtype=np.uint64)[None, :], []
        for level in range(LEVELS):
            key = mix(key + np.roll(blocks, -level, axis=1))
            keys.append(pa.array(key.ravel().view(np.int64)))
        repeated = np.repeat(np.arange(batch.num_rows), TREES)
        yield pa.RecordBatch.from_arrays([batch["rep"].take(repeated), batch["size"].take(repeated), *keys], ["rep", "size", *KEYS])


def candidate_links(classes: DataFrame, percent: int = SIMILAR_PERCENT) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a`` < ``b`` of classes (rep, size, signature) that a tree of the forest puts side by side, and the members of crowded first regions."""
    members = map_batches(classes, _tree_keys, "rep long, size long, " + ", ".join(f"{k} long" for k in KEYS))
    shared = members.groupBy(KEYS[0]).agg(F.count("*").alias("n0")).where("n0 > 1")
    members = saved(members.join(shared, KEYS[0]), small_rows=True)
    crowded = members.where(F.col("n0") > LEAF)
    for level in range(1, LEVELS):
        crowded = crowded.join(crowded.groupBy(KEYS[level]).agg(F.count("*").alias(f"n{level}")), KEYS[level])
    crowded = saved(crowded, small_rows=True)
    found = []
    for level, key in enumerate(KEYS):
        # Regions that have become small at this level.
        small = crowded.where(F.col(f"n{level - 1}") > LEAF) if level else members
        leaves = (small.where(F.col(f"n{level}").between(2, LEAF)).groupBy(key)
                  .agg(F.collect_list(F.struct("rep", "size")).alias("near")))
        found.append(leaves.select(F.explode("near").alias("x"), "near").select("x", F.explode("near").alias("y")))
        # In a crowded region the centre is the member whose deeper regions have most members.
        trodden = F.struct(*[F.col(f"n{i}") for i in range(LEVELS - 1, 0, -1)], -F.col("rep"), F.struct("rep", "size").alias("centre"))
        large = crowded.where(F.col(f"n{level}") > LEAF)
        centres = large.groupBy(key).agg(F.max(trodden)["centre"].alias("y"))
        found.append(large.join(centres, key).select(F.struct("rep", "size").alias("x"), "y"))
    pairs = reduce(DataFrame.unionByName, found)
    bound = 100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size")
    pairs = (pairs.where((F.col("x.rep") != F.col("y.rep")) & bound)
             .select(F.least("x.rep", "y.rep").alias("a"), F.greatest("x.rep", "y.rep").alias("b")).distinct())
    return pairs, crowded.select("rep", "size", F.col(KEYS[0]).alias("region"))


def stored_sets(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """The shingles of every document in ``ids``."""
    # Repeated ids go before the texts become shingles, where the join has already brought them together.
    texts = docs.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return saved(map_batches(texts, _sets, "doc_id long, shingles array<long>"))


def confirmed(pairs: DataFrame, docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    ids = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct()
    sets = stored_sets(ids, docs)
    left, right = (sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b"))


def joining_links(table: pa.Table, percent: int = SIMILAR_PERCENT) -> pa.Table:
    """Links between the two sides of ``table`` (side, rep, component, shingles) that join all components with a similar pair."""
    side, rep, labels = (table[c].to_numpy().copy() for c in ("side", "rep", "component"))
    lists = table["shingles"].combine_chunks()
    sizes = np.asarray(lists.value_lengths()).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    distinct, column = np.unique(np.asarray(lists.flatten()), return_inverse=True)
    # Only shingles on both sides count; they are numbered anew.
    both = np.logical_and(*(np.bincount(column[side[owner] == s], minlength=len(distinct)) > 0 for s in (0, 1)))
    owner, column = owner[both[column]], (np.cumsum(both) - 1)[column[both[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    common = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(both.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + COLUMNS]))
        has = np.zeros((len(sizes), COLUMNS), np.float32)
        has[owner[part], column[part] - start] = 1
        common += has[left] @ has[right].T
    links = []
    for i, shared in zip(left, common):
        shared = shared.astype(np.int64)
        similar = 100 * shared >= percent * (sizes[i] + sizes[right] - shared)
        hits = right[similar & (labels[right] != labels[i])]
        joined, first = np.unique(labels[hits], return_index=True)
        links += [(rep[i], rep[j]) for j in hits[first]]
        if len(joined):
            labels[np.isin(labels, joined)] = labels[i]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def mixed_regions(crowded: DataFrame, linked: DataFrame) -> DataFrame:
    """The members of crowded regions with more than one component (``linked``: node, component), and each region's least member ``b``."""
    members = (crowded.join(linked.withColumnRenamed("node", "rep"), "rep", "left")
               .withColumn("component", F.coalesce("component", "rep")))
    mixed = members.groupBy("region").agg(F.min("rep").alias("b"), F.min("component").alias("low"), F.max("component").alias("high"))
    return saved(members.join(mixed.where("low < high").select("region", "b"), "region"), small_rows=True)


def crowd_links(mixed: DataFrame, docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Links that join the components inside each crowd of overlapping mixed regions.

    A crowd's largest component is not compared with itself, and sets whose
    sizes differ too much for a link are not compared either.
    """
    crowds = components(mixed.select(F.col("rep").alias("a"), "b"))
    members = (mixed.select("rep", "size", "component").distinct()
               .join(crowds.select(F.col("node").alias("rep"), F.col("component").alias("crowd")), "rep"))
    largest = (members.groupBy("crowd", "component").agg(F.count("*").alias("n"))
               .groupBy("crowd").agg(F.max(F.struct("n", "component"))["component"].alias("largest")))
    # Sizes within the threshold's ratio are in the same band or in neighbouring ones; the bands are a trifle wider for rounding.
    band = F.floor(F.log("size") / (1.000001 * np.log(100 / percent)))
    members = saved(members.join(largest, "crowd").select("rep", "size", "component", "crowd", band.alias("band"),
                                                          (F.col("component") == F.col("largest")).alias("main")), small_rows=True)
    place = ["crowd", "band", "main"]
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_MEMBERS, F.sum("size") / BLOCK_SHINGLES))
    sections = saved(members.groupBy(*place).agg(parts.alias("parts")), small_rows=True)
    blocks = sections.select(*place, F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    x, y = (blocks.select("crowd", F.struct("band", "main", "part").alias(c)) for c in "xy")
    matches = saved(x.join(y, "crowd").where("x <= y and y.band - x.band <= 1 and not (x.main and y.main)")
                    .withColumn("match", F.monotonically_increasing_id()), small_rows=True)
    sides = reduce(DataFrame.unionByName, [matches.select("match", F.lit(i).alias("side"), "crowd", f"{c}.*") for i, c in enumerate("xy")])
    members = members.join(sections, place).withColumn("part", F.pmod(F.xxhash64("rep"), "parts"))
    sets = stored_sets(members.select(F.col("rep").alias("doc_id")), docs).withColumnRenamed("doc_id", "rep")
    return (members.join(sets, "rep").join(sides, [*place, "part"]).select("match", "side", "rep", "component", "shingles")
            .groupBy("match").applyInArrow(lambda table: joining_links(table, percent), "a long, b long"))


def find_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = SIMILAR_PERCENT) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for every row of ``docs``, linking documents from ``percent`` similarity on.

    A document without words has no shingles, links with nothing and stays.
    Rows with a NULL id are linked with nothing.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = saved(map_batches(docs, _summaries, "doc_id long, n_shingles long, set_hash long, signature binary"))
    same = ["n_shingles", "set_hash"]
    classes = saved(rows.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                    .agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature")), small_rows=True)
    pairs, crowded = candidate_links(classes.select("rep", F.col("n_shingles").alias("size"), "signature"), percent)
    linked = components(confirmed(saved(pairs, small_rows=True), docs, percent))
    mixed = mixed_regions(crowded, linked)
    if not mixed.isEmpty():
        more = saved(crowd_links(mixed, docs, percent))
        if not more.isEmpty():
            linked = components(linked.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    classes = classes.select(*same, "rep").join(linked, F.col("rep") == F.col("node"), "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.coalesce("component", "rep")).otherwise(F.col("doc_id"))
    return (rows.select("doc_id", *same).join(classes, same, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    dropped = find_near_copies(docs, doc_id, text, percent).where(~F.col("kept")).select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, F.col(doc_id) == F.col("_dropped"), "left_anti")
