"""Vectorised word hashing over Arrow text columns, shared by the text operators.

Tasks receive Arrow batches. Each batch is cut into blocks of a few megabytes,
and all words of a block are found and hashed in numpy at once, so no Python
loop runs per word. Unless told otherwise, a word is a maximal run of characters
other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
EMPTY = np.empty(0, dtype=np.uint64)

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_STRIDE = 1 << 20  # bytes that are coded at once, which bounds the tables of powers
_KEPT_BYTES = 4 * _STRIDE  # larger blocks code their bytes anew for each kind of span, to save memory
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(7).integers(1, 1 << 63, size=256, dtype=np.uint64)


def byte_table(*members: int | range) -> np.ndarray:
    """Which of the 256 byte values are among the given ones."""
    table = np.zeros(256, dtype=bool)
    for member in members:
        table[list(member) if isinstance(member, range) else member] = True
    return table


SPACE = byte_table(0x20, range(0x09, 0x0E))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    up = np.full(_STRIDE, _BASE, dtype=np.uint64)
    down = np.full(_STRIDE, _INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class Words:
    """The words of a block of texts: byte spans, owning text and 64-bit hash of each.

    ``outside`` says which byte values stand between words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool, outside: np.ndarray = SPACE):
        self.data, self.offsets = data, offsets
        self.n_texts = len(offsets) - 1
        self.inside = inside = ~outside[data]
        firsts, lasts = offsets[offsets < len(data)], offsets[offsets > 0] - 1
        edge = inside.copy()
        edge[1:] &= ~inside[:-1]
        edge[firsts] = inside[firsts]
        self.starts = np.flatnonzero(edge)
        edge = inside.copy()
        edge[:-1] &= ~inside[1:]
        edge[lasts] = inside[lasts]
        self.ends = np.flatnonzero(edge) + 1
        del edge
        self.text = np.searchsorted(offsets, self.starts, side="right") - 1
        self.counts = np.bincount(self.text, minlength=self.n_texts)
        self.first = np.concatenate(([0], np.cumsum(self.counts)))
        self._codes = _CODES[_LOWER] if lower else _CODES
        self._total = np.concatenate([t for _, t in self._totals()]) if len(data) <= _KEPT_BYTES else None
        self.hash = self.span_hash(self.starts, self.ends)

    def _totals(self) -> Iterator[tuple[int, np.ndarray]]:
        """Per stride, its first position, and at each position the sum of the coded bytes before it."""
        before, scale, (up, _) = 0, 1, _powers()
        for start in range(0, len(self.data) + 1, _STRIDE):
            coded = self._codes[self.data[start:start + _STRIDE]]
            coded *= up[:len(coded)]
            total = np.zeros(len(coded) + 1, np.uint64)
            np.cumsum(coded, out=total[1:])
            total *= np.uint64(scale)
            total += np.uint64(before)
            before, scale = int(total[-1]), scale * pow(_BASE, _STRIDE, 1 << 64) % (1 << 64)
            yield start, total[:_STRIDE]

    def _total_at(self, positions: np.ndarray) -> np.ndarray:
        if self._total is not None:
            return self._total[positions]
        out, order = np.empty(len(positions), np.uint64), np.argsort(positions, kind="stable")
        ordered = positions[order]
        for start, total in self._totals():
            low, high = np.searchsorted(ordered, (start, start + _STRIDE))
            out[order[low:high]] = total[ordered[low:high] - start]
        return out

    def span_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of byte spans; equal bytes give equal hashes wherever they stand."""
        strides = np.array([pow(_INVERSE, k, 1 << 64) for k in range(0, len(self.data) + 1, _STRIDE)], np.uint64)
        _, down = _powers()
        sums = self._total_at(ends) - self._total_at(starts)
        return mix(sums * down[starts % _STRIDE] * strides[starts // _STRIDE])

    def per_text(self, marked: np.ndarray) -> np.ndarray:
        """How many of the marked bytes each text has."""
        bounds = self.offsets.tolist()
        return np.array([np.count_nonzero(marked[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)], np.int64)

    def within(self, text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Hashes that are equal only within one text."""
        return mix(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word, and hash, of every run of ``size`` words within one text."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), EMPTY
        at = np.flatnonzero(self.text[:n] == self.text[size - 1:])
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total += self.hash[k:n + k] * _CODES[k]
        return at, mix(total[at])

    def shingles(self, size: int = 5) -> list[np.ndarray]:
        """Sorted distinct shingle hashes of each text; a shorter text has its whole word sequence as one."""
        at, hashes = self.windows(size)
        cut = np.searchsorted(at, self.first)
        out = []
        for i, count in enumerate(self.counts):
            if count >= size:
                out.append(np.unique(hashes[cut[i]:cut[i + 1]]))
            elif count:
                words = self.hash[self.first[i]:self.first[i + 1]]
                out.append(mix((words * _CODES[100:100 + count]).sum(dtype=np.uint64, keepdims=True) + np.uint64(count)))
            else:
                out.append(EMPTY)
        return out


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each text's offsets in them; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
           block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each block holds about ``block_bytes`` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end
    pa.default_memory_pool().release_unused()  # workers stay alive between tasks


def words_of(block: pa.RecordBatch, text: str = "text", lower: bool = False, outside: np.ndarray = SPACE) -> Words:
    return Words(*text_buffer(block.column(text)), lower, outside)


def per_block(make: Callable[[pa.RecordBatch], pa.RecordBatch], text: str = "text"):
    """A ``mapInArrow`` function that applies ``make`` to each block of its batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            yield make(block)

    return run
