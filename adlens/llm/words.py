"""Vectorised word splitting and hashing of Arrow text columns.

Texts are handled as one UTF-8 buffer with document offsets.  A word is a
maximal run of word bytes inside one document; its hash is a polynomial over
its bytes, taken from prefix sums, then mixed to 64 bits.  Work proceeds in
small blocks, cut between words, so memory does not depend on the length of a
text, and a block's hashes stay in a processor's cache.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 16
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

# A-Z become a-z; every other byte stays as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes that separate words: ASCII white space, or everything in ASCII but letters and digits.
WHITE_SPACE = (9, 10, 11, 12, 13, 32)
NOT_ALPHANUMERIC = (*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets (one more than rows) of a text column; null counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)
    offsets = offsets[column.offset : column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, dtype=np.uint8) if values else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class WordHasher:
    """Finds and hashes the words of texts, lower-casing A-Z."""

    def __init__(self, separators: tuple[int, ...]):
        kept = np.ones(256, dtype=bool)
        kept[list(separators)] = False
        self.is_word = kept[LOWER]
        codes = mix(np.arange(1, 257, dtype=np.uint64))
        self.codes = np.where(self.is_word, codes[LOWER], np.uint64(0))
        self.powers = np.zeros(0, np.uint64)
        self.inverses = np.zeros(0, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            self.powers = np.cumprod(np.full(size, _BASE, np.uint64))
            self.inverses = np.cumprod(np.full(size, _INVERSE, np.uint64))

    def _block(self, data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, ...]:
        """Starts, ends and hashes of the words of ``data``; no word crosses ``breaks``."""
        word = self.is_word[data]
        first = word.copy()
        first[1:] &= ~word[:-1]
        first[breaks] = word[breaks]
        last = word.copy()
        last[:-1] &= ~word[1:] | first[1:]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self._grow(len(data))
        sums = np.empty(len(data) + 1, np.uint64)
        sums[0] = 0
        np.cumsum(self.codes[data] * self.powers[: len(data)], out=sums[1:])
        return starts, ends, mix((sums[ends] - sums[starts]) * self.inverses[starts])

    def words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and hashes of all words, and the first word of each document.

        The last array has one entry more than documents, as offsets have.
        """
        found, at = [], 0
        while at < len(data):
            end = min(len(data), at + BLOCK_BYTES)
            while end < len(data):  # move on to the next byte between words
                gap = np.flatnonzero(~self.is_word[data[end : end + BLOCK_BYTES]])
                if len(gap):
                    end += int(gap[0])
                    break
                end = min(len(data), end + BLOCK_BYTES)
            inner = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
            starts, ends, hashes = self._block(data[at:end], inner)
            found.append((starts + at, ends + at, hashes))
            at = end
        if not found:
            none = np.zeros(0, np.int64)
            return none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        starts, ends, hashes = (np.concatenate(x) for x in zip(*found, strict=True))
        return starts, ends, hashes, np.searchsorted(starts, offsets)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive words, by the run's first word."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(count, width, np.uint64)
    for i in range(width):
        out = (out ^ hashes[i : i + count]) * _BASE
        out ^= out >> np.uint64(32)
    return mix(out)


def row_slices(column: pa.Array, most_bytes: int = 4 << 20, most_rows: int = 1 << 30) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most_rows`` and ``most_bytes`` of text each, or of one row."""
    lengths = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets = text_buffer(lengths)
    at = 0
    while at < len(column):
        end = int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1
        end = max(at + 1, min(end, at + most_rows, len(column)))
        yield at, end
        at = end
