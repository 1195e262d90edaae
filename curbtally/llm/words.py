"""Word splitting, shingle hashing and caching of expensive per-word computations."""

from __future__ import annotations

from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbtally.llm.arrays import (
    expand_counts,
    from_bytes,
    hash_strings,
    hash_integers,
    counts_to_offsets,
    offsets_to_row_indices,
    to_bytes,
)

_SLOT_BITS = 22
_SHINGLE_BASE = np.uint64(0x100000001B3)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace into a ragged array of non-empty words with one row per text."""
    parts = pc.utf8_split_whitespace(texts)
    words = parts.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return (
        words.filter(is_non_empty),
        counts_to_offsets(is_non_empty)[parts.offsets.to_numpy()],
    )


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each row's shingles of ``width`` consecutive words. Shorter rows, even empty ones, produce one shingle."""
    lengths = np.maximum(np.diff(offsets), width)
    starts = counts_to_offsets(lengths)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[
        np.arange(len(hashes)) + (starts - offsets)[offsets_to_row_indices(offsets)]
    ] = hashes
    window_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        window_hashes *= _SHINGLE_BASE
        window_hashes += padded[shift : shift + starts[-1]]
    row_idx, shingle_idx = expand_counts(lengths - width + 1)
    return hash_integers(
        window_hashes[starts[row_idx] + shingle_idx]
    ), counts_to_offsets(lengths - width + 1)


class WordCache:
    """Memoizes a vectorized function from words to bytes, calling it only for cache misses.

    Words are compared in full, so hash collisions cannot affect results. The cache is cleared when it exceeds
    ``limit`` bytes.
    """

    def __init__(self, function: Callable[[pa.Array], pa.Array], limit: int = 48 << 20):
        self._function = function
        self._limit = limit
        self._start_afresh()

    def __call__(self, words: pa.Array) -> pa.Array:
        if self._words.values.nbytes + self._results.values.nbytes > self._limit:
            self._start_afresh()
        slots = (hash_strings(words) >> (64 - _SLOT_BITS)).view(np.int64)
        row_idx = self._row_of_slot[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.values.take(row_idx), words))
        if len(misses):
            new_words = words.take(misses).dictionary_encode()
            row_idx[misses] = self._row_of_slot[slots[misses]] = (
                self._learn(new_words.dictionary) + new_words.indices.to_numpy()
            )
        return self._results.values.take(row_idx)

    def _start_afresh(self) -> None:
        self._words, self._results = _GrowableBinaryArray(), _GrowableBinaryArray()
        self._row_of_slot = np.full(
            1 << _SLOT_BITS, self._learn(pa.array([""])), np.int32
        )

    def _learn(self, words: pa.Array) -> int:
        """Compute and cache the results for ``words``, and return the row index of the first new entry."""
        self._results.extend(self._function(words))
        self._words.extend(words)
        return len(self._words.values) - len(words)


class _GrowableBinaryArray:
    """A binary array that grows in place. Concatenating would copy all values on each append and fragment the heap."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = array("i", [0])

    @property
    def values(self) -> pa.Array:
        return from_bytes(
            np.frombuffer(self._data, np.uint8), np.frombuffer(self._offsets, np.int32)
        )

    def extend(self, values: pa.Array) -> None:
        data, offsets = to_bytes(values)
        self._offsets.frombytes(
            (offsets[1:] + len(self._data)).astype(np.int32).tobytes()
        )
        self._data.extend(data.data)
