"""Token ids of many texts from a table of pieces that were encoded before.

Byte-level tokenizers cut a text by a fixed pattern before they merge bytes.  Some
places are cuts for certain: before a space or a lone line feed that a word follows, and before
a full stop or comma right after a letter.  A text's ids are those of the pieces between
such cuts, one after the other.  Most pieces occur again and again, so each is encoded once
and the rest is array lookups.

Pieces are told apart by 64-bit hashes.  No special token may hold a space, line feed, full stop or comma.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

from .textarrays import SpanHasher, text_blocks

_SPACE = np.zeros(256, bool)
_SPACE[[*range(0x09, 0x0E), *range(0x1C, 0x21)]] = True

#: First bytes of a character that may be white space.
_MAYBE_SPACE = _SPACE.copy()
_MAYBE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True

_ASCII_MARK = ~_SPACE & (np.arange(256) < 0x80)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces begin; every text begins one, unless it is empty."""
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        before, here, after = data[:-2], data[1:-1], data[2:]
        word_follows = ~_MAYBE_SPACE[after]
        cut[1:-2] = word_follows & ((here == 0x20) | ((here == 0x0A) & _ASCII_MARK[before]))
        cut[1:-2] |= ((here == 0x2E) | (here == 0x2C)) & _LETTER[before]
    # What a text's last byte is followed by belongs to another text.
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    cut[last] = False
    cut[offsets] = True
    return np.flatnonzero(cut[:-1])


class PieceIds:
    """Ids by piece, in sorted arrays.  ``encode`` gives the ids of pieces that are new.

    The table starts afresh at ``limit`` pieces, which bounds its memory; the most frequent
    ones are back at once.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], dtype: np.dtype, limit: int = 3_000_000) -> None:
        self.encode, self.dtype, self.limit, self.hasher = encode, np.dtype(dtype), limit, SpanHasher()
        self._clear()

    def _clear(self) -> None:
        self.keys, self.start, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = np.zeros(0, self.dtype)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        found = [np.array(ids, self.dtype) for ids in self.encode(pieces)]
        size = np.array([len(f) for f in found], np.int32)
        start = len(self.ids) + np.cumsum(size, dtype=np.int64) - size
        at = np.searchsorted(self.keys, keys)
        self.keys, self.start, self.size = (
            np.insert(old, at, new) for old, new in ((self.keys, keys), (self.start, start), (self.size, size))
        )
        self.ids = np.concatenate([self.ids, *found])

    def texts(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For some consecutive texts at a time: their ids, one text after the other, and where each text's begin
        (with one more entry for the end).  A NULL text has none."""
        for data, offsets in text_blocks(column, 2 << 20):
            starts = piece_starts(data, offsets)
            ends = np.append(starts[1:], len(data))[: len(starts)]
            keys, first, which = np.unique(self.hasher(data, starts, ends), return_index=True, return_inverse=True)
            if len(self.keys) + len(keys) > self.limit:
                self._clear()
            at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
            new = np.flatnonzero(self.keys[at] != keys) if len(self.keys) else np.arange(len(keys))
            if len(new):
                content = data.tobytes()
                self._learn(keys[new], [content[a:b].decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            at = np.searchsorted(self.keys, keys)[which]
            size = self.size[at]
            done = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
            places = np.arange(done[-1]) + np.repeat(self.start[at] - done[:-1], size)
            yield self.ids[places], done[np.searchsorted(starts, offsets)]
