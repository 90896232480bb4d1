"""Texts as one NumPy byte array: words, lines and their hashes without a Python loop per word.

Kernels that scan whole corpora receive Arrow batches, cut them into slices of
a few megabytes and work on the UTF-8 bytes of a slice at once, so memory
depends on the slice (or on the longest single text), never on the partition.
A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pressbox.functions.shipping import ship_by_value

ship_by_value(__name__)

SLICE_BYTES = 1 << 20

WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15 | 1


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with about ``limit`` bytes of ``column``; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    cuts = np.flatnonzero(np.diff(part, prepend=-1)) if len(part) else []
    for start, end in zip(cuts, [*cuts[1:], len(sizes)]):
        yield batch.slice(start, end - start)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    if count:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Texts:
    """The texts of one slice, each followed by a line feed, as bytes with offsets.

    Null texts count as empty.  ``offsets[d]`` is the first byte of text ``d``.
    """

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        ended = pc.binary_join_element_wise(column, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
        if isinstance(ended, pa.ChunkedArray):
            ended = ended.combine_chunks()
        self.count = len(ended)
        _, offsets, data = ended.buffers()
        self.offsets = np.frombuffer(offsets, dtype=np.int64)[ended.offset:ended.offset + self.count + 1]
        first = int(self.offsets[0]) if self.count else 0
        self.offsets = self.offsets - first
        size = int(self.offsets[-1]) if self.count else 0
        self.data = np.frombuffer(data, dtype=np.uint8)[first:first + size] if size else np.zeros(0, np.uint8)
        word = ~WHITE[self.data]
        edge = np.diff(word.astype(np.int8), prepend=np.int8(0))
        self.in_word = word
        self.starts = np.flatnonzero(edge == 1)
        self.ends = np.flatnonzero(edge == -1)
        #: Word range of each text: words[word_offsets[d]:word_offsets[d + 1]].
        self.word_offsets = np.searchsorted(self.starts, self.offsets)
        self._sums: tuple[np.ndarray, np.ndarray] | None = None

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Number of set flags (one per byte) in each text."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(total[self.offsets])

    def words_per_text(self) -> np.ndarray:
        return np.diff(self.word_offsets)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.count), self.words_per_text())

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span, equal for equal bytes in any slice.

        Polynomial prefix sums modulo 2**64: the sum over a span, shifted back by the
        inverse power of its start, depends on the span's bytes alone.
        """
        if self._sums is None:
            table = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
            terms = table[self.data] * _powers(_BASE, len(self.data))
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)]), \
                _powers(pow(_BASE, -1, 1 << 64), len(self.data) + 1)
        sums, back = self._sums
        return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether another position holds it too, and whether an earlier one does."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    again, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return shared, again
