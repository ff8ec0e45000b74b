"""Language identification by hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A group of three letters is the
product of their vectors, each rotated by its place (binding); a text is the
sum of its groups (bundling). The texts of a language bundle to its prototype,
and a text belongs to the language whose prototype has the greatest cosine.
Word edges count as a letter, so beginnings and endings of words tell too.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from limelight.llm.storage import map_batches
from limelight.llm.words import chunks, mix

DIMENSIONS = 1024
# Letters a-z are 1 to 26; all others share the rest by code point. 0 is no letter.
LETTERS = 64
# Letter groups of texts that are bundled at once.
PAIRS = 8192
# Texts without a letter.
UNDETERMINED = "und"
# From 100 characters on, random letters nearly always score less, and texts in a known language more, even most that repeat one word.
LEAST_SCORE = 0.13
# Shorter texts have too few letter groups for their score to tell junk.
LEAST_CHARACTERS = 100


@cache
def letter_numbers() -> np.ndarray:
    """The letter number of every code point, upper and lower case alike."""
    numbers = np.zeros(sys.maxunicode + 1, np.uint8)
    for point in range(sys.maxunicode + 1):
        if (c := chr(point)).isalpha():
            low = ord(c.lower()[0])
            numbers[point] = low - 96 if 97 <= low <= 122 else 27 + low % (LETTERS - 27)
    return numbers


@cache
def letter_vectors() -> np.ndarray:
    bits = mix(np.arange(LETTERS * DIMENSIONS, dtype=np.uint64)) >> np.uint64(63)
    return (1 - 2 * bits.astype(np.float32)).reshape(LETTERS, DIMENSIONS)


def text_vectors(texts: list[str]) -> np.ndarray:
    """One vector of length 1 per text, or zeros for a text without a letter."""
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = np.concatenate([[0], letter_numbers()[points], [0]]).astype(np.int32)
    groups = (letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:]
    middle = letters[1:-1] > 0
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])[middle]
    groups = groups[middle]
    # Every distinct group of a text once, sorted by group.
    pairs, counts = np.unique(groups.astype(np.int64) * len(texts) + owner, return_counts=True)
    groups, owner = np.divmod(pairs, max(1, len(texts)))
    vectors, sums = letter_vectors(), np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(pairs), PAIRS):
        part = slice(start, start + PAIRS)
        found, place = np.unique(groups[part], return_inverse=True)
        texts_here, row = np.unique(owner[part], return_inverse=True)
        bound = (np.roll(vectors, 2, axis=1)[found // LETTERS**2] * np.roll(vectors, 1, axis=1)[found // LETTERS % LETTERS]
                 * vectors[found % LETTERS])
        table = np.zeros((len(texts_here), len(found)), np.float32)
        table[row, place] = counts[part]
        sums[texts_here] += table @ bound
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in chunks(batch, "text"):
            vectors, languages = text_vectors([t or "" for t in part["text"].to_pylist()]), np.array(part["lang"].to_pylist())
            for language in set(languages.tolist()):
                sums[language] = sums.get(language, 0) + vectors[languages == language].sum(axis=0, dtype=np.float64)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))],
                                     ["lang", "vector"])


def learn_languages(labelled: DataFrame, lang: str = "lang", text: str = "text") -> dict[str, np.ndarray]:
    """The prototype of every language in ``labelled``; rows without a language teach nothing.

    Reads all rows; the result has DIMENSIONS numbers per language.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where(F.col("lang").isNotNull())
    parts = map_batches(rows, _bundles, "lang string, vector array<double>").select("lang", F.posexplode("vector"))
    prototypes: dict[str, np.ndarray] = {}
    for language, place, value in parts.groupBy("lang", "pos").agg(F.sum("col")).collect():
        prototypes.setdefault(language, np.zeros(DIMENSIONS))[place] = value
    return {k: v / max(np.linalg.norm(v), 1e-9) for k, v in sorted(prototypes.items())}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add lang_pred and score (the cosine, at least 0) to every row, replacing columns of these names.

    A NULL text, one without a letter, and any text while no language is known
    are ``und`` with score 0. Of equal cosines the first language by name wins.
    """
    names = np.array([*prototypes, UNDETERMINED], dtype=object)
    matrix = np.array([*prototypes.values()], np.float32).reshape(-1, DIMENSIONS)
    kept = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score")]

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text):
                vectors = text_vectors([t or "" for t in part[text].to_pylist()])
                cosines = np.hstack([vectors @ matrix.T, np.zeros((len(vectors), 1), np.float32)])
                known = vectors.any(axis=1) & (len(matrix) > 0)
                best = np.where(known, cosines[:, : max(1, len(matrix))].argmax(axis=1), len(matrix))
                score = np.clip(cosines[np.arange(len(best)), best], 0, 1).astype(np.float64)
                yield pa.RecordBatch.from_arrays([*(part[f.name] for f in kept), pa.array(names[best], pa.string()), pa.array(score)],
                                                 [*(f.name for f in kept), "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return map_batches(docs, mapped, f"{schema}, lang_pred string, score double")


def drop_unrecognised(docs: DataFrame, lang: str = "lang", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with a letter, without longer texts that fit none of the languages in ``docs``.

    Where no row has a language, all rows with a letter stay.
    """
    prototypes = learn_languages(docs, lang, text)
    if not prototypes:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    # The documents' own columns of these names are put aside.
    own = {c: f"_own_{c}" for c in ("lang_pred", "score") if c in docs.columns}
    fits = (F.col("score") >= LEAST_SCORE) | (F.length(text) < LEAST_CHARACTERS)
    kept = identify(docs.withColumnsRenamed(own), prototypes, text).where((F.col("lang_pred") != UNDETERMINED) & fits).drop("lang_pred", "score")
    return kept.withColumnsRenamed({v: k for k, v in own.items()}).select(docs.columns)
