"""Phrases that occur more often together than their parts do apart, counted by sorting suffixes.

Every word begins a suffix: itself and the words after it, up to the longest
phrase. Sorted suffixes put equal phrases side by side, so that the length of a
run is the phrase's count.

1. Words are counted. A phrase cannot be more frequent than its rarest word, so
   rare words end suffixes.
2. Suffixes go to tasks by their leading words. These reach up to the first
   word that is not among the very frequent ones, so no task gets more suffixes
   than such a word has; equal suffixes of a block of texts travel as one.
3. Each task sorts pointers to its suffixes by multikey quicksort: around a
   pivot word into smaller, equal and greater ones, the equal ones further by
   their next word. The equal ones' number is a phrase's count. A part that
   holds fewer suffixes than a phrase must have is not sorted further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from limelight.llm.bitmaps import bitmap, in_bitmap
from limelight.llm.splitting import gaps, split_words
from limelight.llm.storage import map_batches, saved
from limelight.llm.words import chunks, mix

# Words are parted by spaces, tabs and the marks that end a piece; a phrase lies within a piece.
ENDING = gaps(b".,;:!?\n\x0b\x0c\r")
BETWEEN = ENDING | gaps(b" \t")
LONGEST = 4
UNDETERMINED = "und"
# Text bytes whose equal suffixes travel together.
BLOCK_BYTES = 4 << 20
# Suffixes that one task sorts, about.
PART_SUFFIXES = 1_000_000
# Most words that may count as very frequent, so that every task can hold them.
MOST_HOT = 100_000


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        for part in chunks(batch, "text", BLOCK_BYTES):
            for lang in pc.unique(part["lang"]).to_pylist():
                yield lang, part["text"].filter(pc.equal(part["lang"], lang))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often every word occurs in every language of ``docs`` (lang, text)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            words = split_words(texts, BETWEEN)
            n = np.bincount(words.codes, minlength=len(words.names))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), words.names, pa.array(n)], ["lang", "phrase", "n"])

    return map_batches(docs, counted, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _equal_rows(columns: list[np.ndarray], base: int) -> tuple[np.ndarray, np.ndarray]:
    """First places and sizes of the groups of equal rows; values are below ``base``, and groups follow the rows' order."""
    key = columns[0]
    for column in columns[1:]:
        if (int(key.max(initial=0)) + 1) * base >= 1 << 63:
            key = np.unique(key, return_inverse=True)[1]
        key = key * base + column
    order = np.argsort(key)
    fresh = np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]])) if len(key) else order
    return order[fresh], np.diff([*fresh, len(key)])


def _suffixes(docs: DataFrame, frequent: np.ndarray, hot: list[str], parts: int) -> DataFrame:
    """The distinct suffixes of each block of texts, as lines, with their numbers, by the part that sorts them."""
    hot_words = pa.array(hot, pa.string())

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _by_language(batches):
            words = split_words(texts, BETWEEN, ENDING)
            sums = words.checksums()
            kept = in_bitmap(frequent, sums)[words.codes]
            end = len(words.names)
            # Columns hold the words that follow; the number after the last word's stands for none.
            codes = np.concatenate([np.where(kept, words.codes, end), np.full(LONGEST, end)])
            piece = np.concatenate([words.piece, np.full(LONGEST, -1)])
            n = len(words.codes)
            columns = [codes[:n]]
            for i in range(1, LONGEST):
                goes_on = (columns[-1] != end) & (piece[i : n + i] == words.piece)
                columns.append(np.where(goes_on, codes[i : n + i], end))
            phrase = columns[1] != end
            columns = [c[phrase] for c in columns]
            first, counts = _equal_rows(columns, end + 1)
            columns = [c[first] for c in columns]
            # Leading words up to the first that is not very frequent, but two at least.
            is_hot = np.append(pc.is_in(words.names, hot_words).to_numpy(zero_copy_only=False), False)
            hashes = np.append(mix(sums), 0).astype(np.uint64)
            lead = mix(mix(hashes[columns[0]]) + hashes[columns[1]])
            going = is_hot[columns[0]] & is_hot[columns[1]]
            for c in columns[2:]:
                lead = np.where(going, mix(lead + hashes[c]), lead)
                going &= is_hot[c]
            part = (lead % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            names = pa.concat_arrays([words.names, pa.array([None], words.names.type)])
            lines = pc.binary_join_element_wise(*[names.take(pa.array(c[order])) for c in columns], " ", null_handling="skip")
            starts = np.flatnonzero(np.diff(part[order], prepend=-1))
            ends = np.append(starts, len(order))
            text = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(ends), lines), "\n")
            packed = counts[order].astype("<u4").tobytes()
            numbers = [packed[4 * a : 4 * b] for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(part[order][starts]), pa.array([lang] * len(starts), pa.string()), text, pa.array(numbers, pa.binary())],
                                             ["part", "lang", "suffixes", "numbers"])

    return map_batches(docs, dealt, "part long, lang string, suffixes string, numbers binary")


def equal_parts(words: np.ndarray, numbers: np.ndarray, n_hot: int, least: int) -> tuple[list[int], list[int], list[int]]:
    """Sort suffixes by multikey quicksort and return the phrases found: a suffix that begins with each, its length and count.

    Row i of ``words`` holds suffix i, padded with 0, and stands for
    ``numbers[i]`` equal ones. Words 1 to ``n_hot`` are the very frequent ones:
    phrases of such words alone lie in several tasks, so their counts are
    returned however small, unless they have the full length. All others are
    returned from ``least`` on.
    """
    found: tuple[list[int], list[int], list[int]] = ([], [], [])
    # Suffixes that agree on the first `depth` words, the least word that can follow, and whether all their phrases are here whole.
    todo = [(np.arange(len(words)), 0, 1, False)]
    while todo:
        pointers, depth, low, whole = todo.pop()
        keys = words[pointers, depth]
        pivot = int(keys[len(keys) // 2])
        smaller, greater = keys < pivot, keys > pivot
        for side, least_word in ((pointers[smaller], low), (pointers[greater], pivot + 1)):
            if len(side) and (numbers[side].sum() >= least or not whole and least_word <= n_hot):
                todo.append((side, depth, least_word, whole))
        if pivot == 0:
            continue
        equal = pointers[~(smaller | greater)]
        count, length = int(numbers[equal].sum()), depth + 1
        entire = whole or pivot > n_hot or length == words.shape[1]
        if count < least and entire:
            continue
        if length > 1:
            for values, value in zip(found, (equal[0], length, count)):
                values.append(int(value))
        if length < words.shape[1]:
            todo.append((equal, length, 1, entire))
    return found


def _counted(table: pa.Table, hot: pa.Array, least: int) -> pa.Table:
    """The phrases of one part, language by language."""
    results = []
    for lang in pc.unique(table["lang"]).to_pylist():
        rows = table.filter(pc.equal(table["lang"], lang))
        lines = pc.list_flatten(pc.split_pattern(rows["suffixes"].combine_chunks(), "\n"))
        numbers = np.frombuffer(b"".join(rows["numbers"].to_pylist()), "<u4").astype(np.int64)
        split = pc.split_pattern(lines, " ")
        lengths = pc.list_value_length(split).to_numpy()
        names = pa.concat_arrays([hot, pc.list_flatten(split)]).dictionary_encode()
        words = np.zeros((len(lines), LONGEST), np.int64)
        words[np.arange(LONGEST) < lengths[:, None]] = names.indices.to_numpy()[len(hot):] + 1
        rows_found, sizes, counts = equal_parts(words, numbers, len(hot), least)
        taken = words[rows_found].reshape(-1, LONGEST)
        taken = np.where(np.arange(LONGEST) < np.array(sizes, np.int64)[:, None], taken, 0)
        words_of = pa.concat_arrays([pa.array([None], hot.type), names.dictionary])
        phrases = pc.binary_join_element_wise(*[words_of.take(pa.array(c)) for c in taken.T], " ", null_handling="skip")
        results.append(pa.table({"lang": pa.array([lang] * len(counts), pa.string()), "phrase": phrases, "n": pa.array(counts, pa.int64())}))
    return pa.concat_tables(results)


def frequent_phrases(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """All phrases of 2 to LONGEST words with at least ``least`` occurrences in a language: lang, phrase, n."""
    total, = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()
    parts = max(1, -(-total // PART_SUFFIXES))
    limit = max(PART_SUFFIXES, -(-total // MOST_HOT))
    # Summed over languages; there are at most total / limit of them, so MOST_HOT at most.
    by_word = words.groupBy("phrase").agg(F.sum("n").alias("n"), F.max("n").alias("most"))
    hot = [r["phrase"] for r in by_word.where(F.col("n") >= limit).select("phrase").collect()]
    frequent = bitmap(by_word.where(F.col("most") >= least), F.crc32("phrase"))
    hot_words = pa.array(sorted(hot), pa.string())
    counted = (_suffixes(docs, frequent, hot, parts).groupBy("part")
               .applyInArrow(lambda table: _counted(table, hot_words, least), "lang string, phrase string, n long"))
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _uncovered(phrases: DataFrame, percent: int) -> DataFrame:
    """The phrases without those that mostly occur inside one longer phrase."""
    words = F.split("phrase", " ")
    runs = F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1), lambda start: F.array_join(F.slice(words, start, size), " "))))
    around = (phrases.where(F.size(words) > 2).select("lang", F.explode(runs).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("around")))
    return (phrases.join(around, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (100 * F.col("around") < percent * F.col("n"))).drop("around"))


def mine_collocations(docs: DataFrame, lang: str = "lang", text: str = "text", least: int = 30, top: int = 2000,
                      covered_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts, cut where the score
    floor(2,000,000 * a / (l + r)) is lowest, and ``n`` all words of the
    language. Phrases have 2 to LONGEST words and at least ``least``
    occurrences. One that lies inside a longer phrase with ``covered_percent`` %
    of its occurrences or more is left out. A NULL language is ``und``, a
    NULL text has no words. Repeated rows count each time.
    """
    docs = docs.select(F.coalesce(F.col(lang), F.lit(UNDETERMINED)).alias("lang"), F.col(text).alias("text"))
    words = saved(word_counts(docs))
    phrases = saved(frequent_phrases(docs, words, least))
    counts = phrases.unionByName(words.where(F.col("n") >= least))

    split = F.split("phrase", " ")
    cuts = F.transform(F.sequence(F.lit(1), F.size(split) - 1), lambda k: F.struct(
        k.alias("k"), F.array_join(F.slice(split, F.lit(1), k), " ").alias("first"),
        F.array_join(F.slice(split, k + 1, F.size(split) - k), " ").alias("rest")))
    cut = _uncovered(phrases, covered_percent).select("lang", "phrase", F.col("n").alias("a"), F.inline(cuts))
    left, right = (counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(c)) for part, c in (("first", "l"), ("rest", "r")))
    # Decimals, because the product can pass 64 bits.
    score = F.expr("(2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + r)")
    scored = (cut.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).withColumn("score", score)
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
