"""NumPy utilities for ragged arrays and hashing. A ragged array is stored as flat values plus row offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flat value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand row lengths into two arrays: each element's row index and its position within that row."""
    offsets = counts_to_offsets(counts)
    row_indices = offsets_to_row_indices(offsets)
    return row_indices, np.arange(len(row_indices)) - offsets[row_indices]


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert non-null strings or binary values to a ragged array of bytes."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged byte array to an Arrow binary array without copying the bytes. Inverse of `to_bytes`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert numeric lists to a ragged array. Null lists become empty rows and null elements become -1."""
    return lists.flatten().fill_null(-1).to_numpy(), counts_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array. Inverse of `from_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def hash_integers(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Return well-distributed 64-bit hashes of integers using SplitMix64. Each salt gives independent hashes."""
    mixed = (
        values.astype(np.uint64, copy=False)
        + np.atleast_1d(salt + 1).astype(np.uint64) * _GOLDEN_RATIO
    )
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    return mixed


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each full string, processed in 8-byte chunks."""
    data, offsets = to_bytes(values)
    lengths = np.diff(offsets)
    chunk_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    hashes = hash_integers(
        chunk_view[offsets[:-1]] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], -lengths
    )
    long_rows = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_rows] - 1) >> 3
    rows, chunk_indices = expand_counts(extra_chunk_counts)
    rows = long_rows[rows]
    byte_offsets = 8 * chunk_indices + 8
    chunks = (
        chunk_view[offsets[rows] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[rows] - byte_offsets, 8)]
    )
    hashes[long_rows] += row_sums(
        hash_integers(chunks, byte_offsets), counts_to_offsets(extra_chunk_counts)
    )
    return hashes
