"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's shuffled documents form one line of words, repeated as often as
needed and cut into blocks of equal length (the last of a line may be shorter). The mix is a row of slots. The
golden-ratio sequence, mapped through the cumulative target shares, says which
source fills a slot, so every stretch of the mix is close to the target shares.
A source's slots take its blocks in turn, until its target is reached.

Sizes and targets have one row per source and are planned on the driver;
documents, blocks and slots stay distributed.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limelight.llm.positions import hash_bits, leading_bits, running_total
from limelight.llm.storage import map_batches, saved

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1024
GOLDEN = (5**0.5 - 1) / 2
# Slots of the schedule that one task ranks.
SLOTS_PER_BUCKET = 50_000


def plan_targets(sizes: list[int], weights: list[float], total: float = 1.5, most: float = 2.0) -> list[float]:
    """Shares of ``total`` x all sizes by weight; what a source cannot take up to ``most`` x its size goes to the others by weight."""
    left, targets = Fraction(total) * sum(sizes), [0.0] * len(sizes)
    limits = [Fraction(most) * s for s in sizes]
    weight = sum(map(Fraction, weights))
    for i in sorted(range(len(sizes)), key=lambda i: limits[i] / Fraction(weights[i])):
        share = min(limits[i], left * Fraction(weights[i]) / weight)
        targets[i] = float(share)
        left, weight = left - share, weight - Fraction(weights[i])
    return targets


def lay_out(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), seed: int = 7, total: float = 1.5, most: float = 2.0,
            doc_id: str = "doc_id", text: str = "text", source: str = "source") -> tuple[DataFrame, DataFrame]:
    """Plan a mix: every row's doc_id and place in its source's shuffled line, and every source's size and target.

    Sources by code point, NULL last, take the ``weights`` in turn. Sizes count
    words; a NULL text has none.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                       F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    rows = saved(rows.withColumn("shuffled", F.xxhash64("doc_id", F.lit(seed))))
    found = rows.groupBy("source").agg(F.sum("size"), F.count("*")).collect()
    found.sort(key=lambda r: (r[0] is None, (r[0] or "").encode()))
    sizes = [r[1] for r in found]
    targets = plan_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], total, most)
    sources = rows.sparkSession.createDataFrame(
        [(i, r[0], s, t) for i, (r, s, t) in enumerate(zip(found, sizes, targets))],
        "source_no int, source string, source_size long, target double")
    bits = hash_bits(max([r[2] for r in found], default=0))
    placed = running_total(rows, F.col("source"), leading_bits(F.col("shuffled"), bits), [F.col("shuffled"), F.col("doc_id"), F.col("size")],
                           F.col("size"), "place")
    placed = placed.withColumnRenamed("source", "_source").join(sources, F.col("_source").eqNullSafe(F.col("source")))
    return saved(placed.drop("_source", "shuffled"), small_rows=True), sources


def schedule(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix's slots: slot, source_no, turn (how many earlier slots the source has), block, lap and the words of the lap that are wanted."""
    spark = sources.sparkSession
    planned = sorted((r for r in sources.collect() if r.source_size > 0), key=lambda r: r.source_no)
    blocks = {r.source_no: -(-r.source_size // block_words) for r in planned}
    turns = []  # slots that each source needs
    for r in planned:
        laps, rest = divmod(round(r.target), r.source_size)
        turns.append(laps * blocks[r.source_no] + -(-rest // block_words))
    numbers, ends = np.array([r.source_no for r in planned], np.int32), np.cumsum(turns)
    count = int(ends[-1]) if turns else 0

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = np.asarray(batch["id"])
            points = (slots + 0.5) * GOLDEN % 1 * count
            chosen = np.minimum(np.searchsorted(ends, points, "right"), len(ends) - 1)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(numbers[chosen])], ["slot", "source_no"])

    slots = map_batches(spark.range(count), mapped, "slot long, source_no int")
    slots = saved(running_total(slots, F.col("source_no"), F.floor(F.col("slot") / SLOTS_PER_BUCKET), [F.col("slot")], F.lit(1), "turn"),
                  small_rows=True)
    # The sequence gives a source a few slots more or less than its share: the last are dropped or added at the end.
    filled = {r[0]: r[1] for r in slots.groupBy("source_no").count().collect()}
    quota = spark.createDataFrame(
        [(r.source_no, r.source_size, r.target, blocks[r.source_no], n, filled.get(r.source_no, 0)) for r, n in zip(planned, turns)],
        "source_no int, source_size long, target double, blocks long, turns long, filled long")
    missing = quota.where("filled < turns").select("source_no", F.explode(F.expr("sequence(filled, turns - 1)")).alias("turn"))
    missing = missing.select((F.lit(count) + F.col("turn")).alias("slot"), "source_no", "turn")
    lap = F.floor(F.col("turn") / F.col("blocks"))
    return (slots.unionByName(missing).join(quota, "source_no").where("turn < turns")
            .select("slot", "source_no", "turn", (F.col("turn") % F.col("blocks")).alias("block"), lap.alias("lap"),
                    (F.round("target") - lap * F.col("source_size")).cast("long").alias("wanted")))


def mix_sources(placed: DataFrame, sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix in order: for every slot the pieces of documents in it (slot, doc_id, source_no, place, start and length in words)."""
    last = F.col("place") + F.col("size") - 1
    spans = placed.where("size > 0").select(
        "doc_id", "source_no", "place", "size",
        F.explode(F.sequence(F.floor(F.col("place") / block_words), F.floor(last / block_words))).alias("block"))
    pieces = spans.join(schedule(sources, block_words), ["source_no", "block"])
    start = F.greatest("place", F.col("block") * block_words)
    end = F.least(F.col("place") + F.col("size"), (F.col("block") + 1) * block_words, "wanted")
    return (pieces.withColumns({"start": start - F.col("place"), "length": end - start}).where("length > 0")
            .select("slot", "doc_id", "source_no", "place", "start", "length"))


def words_taken(placed: DataFrame, sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Every row of ``placed`` with the words that the mix takes of it, repeats counted."""
    taken = mix_sources(placed, sources, block_words).groupBy("source_no", "place").agg(F.sum("length").alias("taken"))
    some = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long")
    return placed.join(taken, ["source_no", "place"], "left").withColumn("taken", some)


def repeat_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **plan) -> DataFrame:
    """The rows of ``docs`` as often as the mix reaches their first word, for use where documents stay whole.

    Documents without words are kept once.
    """
    placed, sources = lay_out(docs, doc_id=doc_id, text=text, source=source, **plan)
    begun = mix_sources(placed, sources).where("start = 0").groupBy("source_no", "place").agg(F.count("*").cast("int").alias("begun"))
    copies = F.when(F.col("size") > 0, F.coalesce("begun", F.lit(0))).otherwise(1)
    counted = placed.join(begun, ["source_no", "place"], "left").groupBy(F.col("doc_id").alias("_id")).agg(F.max(copies).alias("_copies")).where("_copies > 0")
    return (docs.join(counted, F.col(doc_id).eqNullSafe(F.col("_id")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_id", "_copies", "_copy"))
