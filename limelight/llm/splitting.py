"""Words of many texts at once, for any choice of the characters that part them."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from limelight.llm.words import text_bytes, word_spans


def gaps(characters: bytes) -> np.ndarray:
    """For every byte whether it is one of ``characters``."""
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


@dataclass
class Words:
    """All words of some texts in order."""

    codes: np.ndarray
    """Number of each word in ``names``."""
    names: pa.Array
    """The distinct words, lower-cased in A-Z."""
    before: np.ndarray
    """Number of words before each text, and of all words."""
    piece: np.ndarray
    """Number of the piece that holds each word; pieces follow one another and never reach over the end of a text."""

    def checksums(self) -> np.ndarray:
        """A 32-bit checksum of every distinct word."""
        return np.fromiter(map(zlib.crc32, self.names.cast(pa.binary()).to_pylist()), np.uint64, len(self.names))


def split_words(texts: pa.Array, between: np.ndarray, ending: np.ndarray | None = None) -> Words:
    """Split texts at the bytes ``between`` words; those of them in ``ending`` also end a piece. NULL is empty.

    Both tables must mark ASCII characters only, and all ASCII white space.
    """
    content, bounds = text_bytes(texts)
    folded = np.arange(256, dtype=np.uint8)
    folded[65:91] += 32
    folded[between] = 32
    plain = folded[content]
    starts, ends, before = word_spans(plain, bounds)
    offsets = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(ends - starts, out=offsets[1:])
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(plain[plain != 32]))
    found = words.dictionary_encode()
    piece = np.repeat(np.arange(len(texts)), np.diff(before))
    if ending is not None:
        piece += np.cumsum(ending[content])[starts]
    return Words(found.indices.to_numpy().astype(np.int64), found.dictionary.cast(pa.string()), before, piece)
