"""A hashed maximum-entropy language model over words.

The probability of a word is that of its class, given the words before it,
times that of the word within its class. A class is given by a word's last two
bytes. The class softmax sums hashed features: the word before, the classes of
the last two words, and the second and third word back by skipping. Within a
class, words count by frequency, and one place is kept for unknown ones.

* **Counts** of all training words are gathered across the corpus.
* **Training** runs in rounds. In each, every task makes gradient updates on its
  share of the training texts, and the weights are averaged by tokens.
* **Scoring.** Words that make up at least one in FREQUENT of all tokens, at most
  that many, travel with the model; counts of all others come by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from limelight.llm.storage import map_batches, saved
from limelight.llm.words import FOLDED, STEP, chunks, mix, text_bytes, word_hashes, word_spans

# Classes (0 is the end of a text), hashed rows per kind of feature, kinds of features.
CLASSES, ROWS, KINDS = 64, 2048, 4
FREQUENT = 500_000
ROUNDS, BATCH, RATE = 2, 8192, 0.15
# Weight rows that are averaged together, and tasks whose weights meet in a first step.
BLOCK, FAN_IN = 512, 64
END = np.uint64(0)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The key of every token, an end after each text, and where each text's tokens end. The last six bits are the class."""
    hashes, before = word_hashes(texts)
    content, bounds = text_bytes(texts)
    starts, ends, _ = word_spans(content, bounds)
    last = FOLDED[content[ends - 1]] * np.uint64(256)
    last += np.where(ends - starts > 1, FOLDED[content[np.maximum(ends - 2, 0)]], np.uint64(0))
    keys = hashes - hashes % np.uint64(CLASSES) + np.uint64(1) + mix(last) % np.uint64(CLASSES - 1)
    counts = np.diff(before)
    out = np.full(len(keys) + len(counts), END)
    out[np.arange(len(keys)) + np.repeat(np.arange(len(counts)), counts)] = keys
    return out, before[1:] + np.arange(1, len(counts) + 1)


def features(keys: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The weight rows that speak for each token, from the tokens before it in its text."""
    place = np.arange(len(keys)) - np.repeat(np.concatenate([[0], ends[:-1]]), np.diff(ends, prepend=0))
    back = [np.where(place >= i, np.roll(keys, i), END) for i in (1, 2, 3)]
    classes = [b % np.uint64(CLASSES) for b in back]
    kinds = [back[0], classes[0] * np.uint64(CLASSES) + classes[1] + np.uint64(1), back[1], back[2]]
    return np.stack([(mix(k + np.uint64(STEP)) % np.uint64(ROWS)).astype(np.int64) + i * ROWS for i, k in enumerate(kinds)])


def class_chances(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    logits = weights[rows[0]]
    for row in rows[1:]:
        logits += weights[row]
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def learn(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, classes: np.ndarray) -> None:
    """One gradient step in place; each weight's step shrinks with its past gradients."""
    gradient = class_chances(weights, rows)
    gradient[np.arange(len(classes)), classes] -= 1
    for row in rows:
        order = np.argsort(row, kind="stable")
        starts = np.flatnonzero(np.diff(row[order], prepend=-1))
        sums, at = np.add.reduceat(gradient[order], starts), row[order[starts]]
        squares[at] += sums * sums
        weights[at] -= RATE * sums / np.sqrt(squares[at] + 1e-6)


def word_counts(training: DataFrame) -> DataFrame:
    """How often each token key occurs in the column text."""
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens(part["text"])[0] for part in chunks(batch, "text")]
            keys, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "count"])

    return map_batches(training.select("text"), mapped, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))


def _averaged(parts: DataFrame, *group: Column) -> DataFrame:
    def merged(table: pa.Table) -> pa.Table:
        sizes = np.array(table["n"], np.float64)
        values = np.stack([np.frombuffer(c.as_py(), np.float32) for c in table["weights"]])
        mean = (sizes @ values / sizes.sum()).astype(np.float32).tobytes()
        return pa.table({"block": table["block"][:1], "part": table["part"][:1], "n": [int(sizes.sum())], "weights": [mean]})

    return parts.groupBy("block", *group).applyInArrow(merged, parts.schema)


def train(training: DataFrame) -> np.ndarray:
    """Class weights learned from every row of ``training`` (columns doc_id and text), each in one of the rounds."""
    weights = np.zeros((KINDS * ROWS, CLASSES), np.float32)
    for turn in range(ROUNDS):
        start = weights

        def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext
            own, squares, seen = start.copy(), np.zeros_like(start), 0
            for batch in batches:
                for part in chunks(batch, "text"):
                    keys, ends = tokens(part["text"])
                    rows, classes = features(keys, ends), (keys % np.uint64(CLASSES)).astype(np.int64)
                    for i in range(0, len(keys), BATCH):
                        learn(own, squares, rows[:, i : i + BATCH], classes[i : i + BATCH])
                    seen += len(keys)
            if seen:
                blocks = [own[i : i + BLOCK].tobytes() for i in range(0, len(own), BLOCK)]
                task = TaskContext.get().partitionId()
                yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int64()), pa.array([task] * len(blocks), pa.int64()),
                                                  pa.array([seen] * len(blocks), pa.int64()), pa.array(blocks, pa.binary())],
                                                 ["block", "part", "n", "weights"])

        share = training.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn).select("text")
        parts = map_batches(share, mapped, "block long, part long, n long, weights binary")
        parts = _averaged(_averaged(parts, F.floor(F.col("part") / FAN_IN)))
        found = sorted((r.block, r.weights) for r in parts.collect())  # the model: KINDS x ROWS x CLASSES numbers
        if found:
            weights = np.frombuffer(b"".join(w for _, w in found), np.float32).reshape(weights.shape)
    return weights


def score_texts(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every row of ``docs`` (NULL text: empty) with a model of the rows that are not ``held_out``.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (by
    word frequency alone) and score; both are log10 probabilities of the text.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), held_out.alias("held_out"))
    training = docs.where(~F.col("held_out"))
    counts = saved(word_counts(training))
    class_of = F.pmod("key", F.lit(CLASSES))
    sizes = np.zeros((2, CLASSES))
    for c, n, v in counts.groupBy(class_of).agg(F.sum("count"), F.count("*")).collect():
        sizes[:, c] = n, v
    total, distinct = int(sizes[0].sum()), int(sizes[1].sum())
    frequent = sorted(map(tuple, counts.where(F.col("count") * FREQUENT >= total).collect()))  # at most FREQUENT rows
    known, often = (np.array([r[i] for r in frequent], np.int64) for i in (0, 1))
    # The end of a text is a class of one known token.
    room = np.log10(sizes[0] + 0.5 * (sizes[1] + 1))
    model = docs.sparkSession.sparkContext.broadcast((train(training), known, np.log10(often + 0.5), room))

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, known, logs, room = model.value
        for batch in batches:
            for part in chunks(batch, "text"):
                keys, ends = tokens(part["text"])
                rows, classes, signed = features(keys, ends), (keys % np.uint64(CLASSES)).astype(np.int64), keys.view(np.int64)
                chances = np.empty(len(keys))
                for i in range(0, len(keys), BATCH):
                    own = classes[i : i + BATCH]
                    chances[i : i + BATCH] = np.log10(class_chances(weights, rows[:, i : i + BATCH])[np.arange(len(own)), own] + 1e-30)
                at = np.minimum(np.searchsorted(known, signed), max(0, len(known) - 1))
                common = known[at] == signed if len(known) else np.zeros(len(keys), bool)
                word = np.where(common, logs[at], 0.0) if len(known) else np.zeros(len(keys))
                starts = np.concatenate([[0], ends[:-1]])
                rare = pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(~common)[ends - 1]]), signed[~common])
                yield pa.RecordBatch.from_arrays(
                    [part["row"], part["doc_id"], part["held_out"], pa.array(ends - starts), pa.array(np.add.reduceat(common.astype(np.int64), starts)),
                     pa.array(np.add.reduceat(word, starts)), pa.array(np.add.reduceat(chances - room[classes], starts)), rare.cast(pa.list_(pa.int64()))],
                    ["row", "doc_id", "held_out", "n_tokens", "n_common", "words", "context", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = saved(map_batches(docs.withColumn("row", F.monotonically_increasing_id()), mapped,
                               f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_common long, words double, context double, rare array<long>"))
    rare = (scored.select("row", F.explode("rare").alias("key")).join(counts, "key", "left").groupBy("row")
            .agg(F.count("count").alias("n_rare"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("rare_words")))
    words = F.col("words") + F.coalesce("rare_words", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (words - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
        (words + F.col("context")).alias("score"))
