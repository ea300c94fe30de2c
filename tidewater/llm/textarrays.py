"""Words of many texts at once, as numpy arrays over the bytes of an Arrow string column.

An Arrow string column already is one byte buffer plus offsets.  Cutting it into
words, hashing the words and hashing windows of consecutive words are then a
few array operations per block of texts instead of a loop over words.

Hashes have 64 bits.  Equal words always get equal hashes; different ones meet
by chance about once in 10^19 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes that belong to a word when words are cut at ASCII white space.
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Bytes that belong to a word made of lower-case ASCII letters, digits and all non-ASCII characters.
ALNUM = np.zeros(256, bool)
ALNUM[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD1342543DE82EF95)
_BLOCK = 1 << 18


class Texts(NamedTuple):
    """Some consecutive texts: their UTF-8 bytes, and where each begins (one more entry for the end)."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words in text order: the text each is in, its first byte, the byte after its last, its hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_blocks(column: pa.Array, max_bytes: int = 2 << 20) -> Iterator[Texts]:
    """Consecutive runs of whole texts of about ``max_bytes``; a longer text is a block alone.  NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return data + ((data >= 0x41) & (data <= 0x5A)) * np.uint8(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit numbers over all bits; different inputs stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """Hashes of many byte spans.

    A span's polynomial in ``_BASE`` modulo 2^64 is the difference of two running
    sums.  The base is odd, so it has an inverse and the span's position cancels.
    """

    def __init__(self) -> None:
        self._grow(_BLOCK)

    def _grow(self, size: int) -> None:
        up = np.full(size + 1, _BASE, np.uint64)
        down = np.full(size + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)

    def __call__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash per span; spans are in order and do not overlap."""
        out = np.empty(len(start), np.uint64)
        i = 0
        while i < len(start):
            low = int(start[i])
            j = max(i + 1, int(np.searchsorted(end, low + _BLOCK, "right")))
            size = int(end[j - 1]) - low
            if size >= len(self.up):
                self._grow(size)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum((data[low : low + size].astype(np.uint64) + np.uint64(1)) * self.down[:size], out=sums[1:])
            a, b = start[i:j] - low, end[i:j] - low
            out[i:j] = (sums[b] - sums[a]) * self.up[b]
            i = j
        return mix(out)


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of True that do not cross from one text to the next: the text of each, its start and its end."""
    cut = np.zeros(len(inside) + 1, bool)
    cut[offsets] = True
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    start = np.flatnonzero(inside & (~before | cut[:-1]))
    end = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return np.searchsorted(offsets, start, "right") - 1, start, end


def find_words(texts: Texts, letters: np.ndarray, hasher: SpanHasher) -> Words:
    """Words are the longest runs of bytes marked in ``letters``."""
    text, start, end = spans(letters[texts.data], texts.offsets)
    return Words(text, start, end, hasher(texts.data, start, end))


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Every window of ``n`` consecutive words of one text: index of its first word, and its hash."""
    m = len(words.hash) - n + 1
    if m <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    out = words.hash[:m].copy()
    for k in range(1, n):
        out *= _STEP
        out += words.hash[k : k + m]
    at = np.flatnonzero(words.text[:m] == words.text[n - 1 :])
    return at, mix(out[at])


def per_text(text: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """How many entries (or what sum of integer weights) each of ``n`` texts has, as 64-bit integers."""
    return np.bincount(text, weights, n).astype(np.int64)
