"""Token ids of many texts, encoded once per piece.

A byte-level vocabulary splits texts by a fixed pattern before it merges
anything, so a text's ids are those of its pieces one after the other. Pieces
(a word with the space before it, the marks after a word) repeat, and encoding
is the slow part: each chunk of texts encodes a piece once, and recently used
pieces are remembered. Other vocabularies get whole texts.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, WhitespaceSplit

from limelight.llm.words import text_bytes

# Pieces that are remembered, besides those of the latest chunk.
REMEMBERED = 250_000
# Text bytes that are worth encoding at once: more repeat more pieces, and take more memory.
TEXT_BYTES = 8 << 20
# Unknown words that are encoded as one text.
TOGETHER = 100


def _table(*ranges: tuple[int, int]) -> np.ndarray:
    found = np.zeros(256, bool)
    for first, last in ranges:
        found[first : last + 1] = True
    return found


SPLIT_BEFORE = _table((10, 10), (32, 32))
# Bytes that surely don't begin a white-space character; some characters from U+0080 on are white space.
SOLID = ~_table((0, 32), (0xC2, 0xC2), (0xE1, 0xE3))
LETTER, DIGIT = _table((65, 90), (97, 122)), _table((48, 57))
MARK = _table((33, 126)) & ~LETTER & ~DIGIT
# First bytes of U+00C0 to U+027F: letters, but for the signs of multiplication and division.
LATIN = _table((0xC3, 0xC9))


def _byte_letters() -> np.ndarray:
    """The character that a byte-level vocabulary writes for each byte; space and line feed stay."""
    shown = _table((33, 126), (161, 172), (174, 255))
    letters = np.arange(256, dtype="<u2")
    letters[~shown] = 256 + np.arange(256 - shown.sum())
    letters[[10, 32]] = 10, 32
    return letters


BYTE_LETTERS = _byte_letters()


def in_letters(content: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to Latin letters; the second byte of a multiplication or division sign does not."""
    found = LETTER[content]
    if content.max(initial=0) >= 0x80:
        first = np.flatnonzero(LATIN[content])
        second = content[first + 1]
        found[first] = True
        found[first + 1] = (content[first] != 0xC3) | ((second != 0x97) & (second != 0xB7))
    return found


def piece_starts(content: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """First bytes of the pieces of all texts; ``bounds`` are the texts' first bytes and the end.

    The pattern always splits before a space or line feed that a solid
    character follows, and between a letter or digit and a mark.
    """
    starts = np.zeros(len(content) + 1, bool)
    starts[:-2] = SPLIT_BEFORE[content[:-1]] & SOLID[content[1:]]
    starts[bounds[1:] - 1] = False
    starts[1:-1] |= (in_letters(content) | DIGIT[content])[:-1] & MARK[content[1:]]
    starts[bounds] = True
    return np.flatnonzero(starts[:-1])


def are_words(pieces: pa.LargeStringArray) -> np.ndarray:
    """Which pieces are a space or line feed and then Latin letters only; the pattern leaves such letters whole."""
    content, bounds = text_bytes(pieces)
    others = np.concatenate([[0], np.cumsum(~in_letters(content))])
    return SPLIT_BEFORE[content[bounds[:-1]]] & (np.diff(others[bounds]) == 1) & (np.diff(bounds) > 1)


def strings(texts: pa.Array) -> list[str]:
    """The same as ``to_pylist``, several times as fast for many short texts."""
    return texts.to_numpy(zero_copy_only=False).tolist()


class Encoder:
    """Encodes texts with a vocabulary file of the tokenizers library; ids come as little-endian bytes."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        # Spark runs a task on every core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.remembered = remembered
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.type = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        split = self.tokenizer.pre_tokenizer
        self.by_piece = (isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space and self.tokenizer.normalizer is None
                         and all(self.tokenizer.token_to_id(letter) is not None for letter in ByteLevel.alphabet()))
        # Words written in byte letters need no pattern.
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = WhitespaceSplit()
        # Byte-level vocabularies write a space and a line feed as these letters.
        names = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.begins_word = np.array([name.startswith("Ġ") or name == "Ċ" for name in names])
        # Added tokens are found before the pattern splits.
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        # Number of each remembered piece, the ids of all of them, and where each one's begin and the last ends.
        self.numbers: dict[str, int] = {}
        self.ids, self.bounds = np.zeros(0, self.type), np.zeros(1, np.int64)

    def _encoded(self, tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.type) for e in found]

    def _encoded_words(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and where each word's begin."""
        content, bounds = text_bytes(words)
        letters = BYTE_LETTERS[content].tobytes().decode("utf-16-le")
        cuts = [*bounds[:-1:TOGETHER].tolist(), len(letters)]
        texts = [letters[a:b].replace(" ", " Ġ").replace("\n", " Ċ ") for a, b in zip(cuts[:-1], cuts[1:])]
        ids = np.concatenate([self.ids[:0], *self._encoded(self.words, texts)])
        return ids, np.flatnonzero(self.begins_word[ids])

    def _learn(self, pieces: pa.LargeStringArray) -> None:
        plain = are_words(pieces)
        words, others = pieces.filter(pa.array(plain)), strings(pieces.filter(pa.array(~plain)))
        ids, starts = self._encoded_words(words)
        rest = self._encoded(self.tokenizer, others)
        ends = len(ids) + np.cumsum([0, *map(len, rest)])
        self.numbers.update(zip(strings(words) + others, range(len(self.numbers), len(self.numbers) + len(pieces))))
        self.bounds = np.concatenate([self.bounds[:-1], len(self.ids) + starts, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, ids, *rest])

    def _remembered(self) -> pa.Array:
        return pa.Array.from_buffers(pa.large_binary(), len(self.numbers), [None, *map(pa.py_buffer, (self.bounds * self.type.itemsize, self.ids))])

    def _numbered(self, pieces: pa.LargeStringArray) -> np.ndarray:
        """The number of each of the different ``pieces``, which are learned where they are new."""
        names = strings(pieces)
        found = np.fromiter(map(self.numbers.get, names, repeat(-1)), np.int64, len(names))
        unknown = np.flatnonzero(found < 0)
        if len(unknown):
            self._learn(pieces.take(pa.array(unknown)))
            found[unknown] = [self.numbers[names[i]] for i in unknown.tolist()]
        if len(self.numbers) > self.remembered + len(names):
            _, bounds, ids = self._remembered().take(pa.array(found)).buffers()
            self.numbers = dict(zip(names, range(len(names))))
            self.bounds = np.frombuffer(bounds, np.int64)[: len(names) + 1] // self.type.itemsize
            self.ids = np.frombuffer(ids, self.type)[: self.bounds[-1]]
            return np.arange(len(names))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, without special tokens."""
        whole = [i for i, t in enumerate(texts) if not self.by_piece or any(a in t for a in self.added)]
        found = dict(zip(whole, [ids.tobytes() for ids in self._encoded(self.tokenizer, [texts[i] for i in whole])]))
        content, bounds = text_bytes(pa.array(["" if i in found else t for i, t in enumerate(texts)], pa.large_string()))
        if not len(content):
            return [found.get(i, b"") for i in range(len(texts))]
        starts = piece_starts(content, bounds)
        offsets = np.append(starts, len(content))
        pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(content)).dictionary_encode()
        numbers = self._numbered(pieces.dictionary)[np.asarray(pieces.indices)]
        _, offsets, ids = self._remembered().take(pa.array(numbers)).buffers()
        cuts, ids = np.frombuffer(offsets, np.int64)[np.searchsorted(starts, bounds)].tolist(), memoryview(ids)
        return [found[i] if i in found else ids[a:b].tobytes() for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]


@lru_cache(maxsize=2)
def encoder(path: str, remembered: int = REMEMBERED) -> Encoder:
    """The process's encoder for a vocabulary file; tasks that follow one another share what it remembers."""
    return Encoder(path, remembered)
