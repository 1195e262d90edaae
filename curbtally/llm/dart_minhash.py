"""DartMinHash (Christiani, 2020): signatures that estimate the weighted Jaccard similarity of sparse weighted sets.

Each element's hash seeds pseudorandom points ("darts") in a weight-rank plane. A dart hits a set if it falls below
the set's weight for that element. Each dart maps to one signature slot, which keeps the dart with the lowest rank.
Only low-rank darts need to be generated, so the cost is about ``size * log(size)`` darts plus one cell per element,
rather than ``size`` hashes per element.
"""

from __future__ import annotations

import math

import numpy as np

from curbtally.llm.arrays import expand_counts, hash_integers, row_sums

_SETS_PER_BATCH = 32
# CDF of the number of darts per cell, which is Poisson with mean 1.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(14)])


def dart_minhash(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a signature of ``size`` hashes for each row of distinct elements. Zero-weight rows get all zeros."""
    lengths = np.diff(offsets)
    totals = row_sums(weights, offsets)
    signatures = np.zeros((len(lengths), size), np.uint64)
    pending = np.flatnonzero(totals > 0)
    expected_darts = size * (math.log(size) + 2)
    while len(pending):
        for rows in np.split(
            pending, range(_SETS_PER_BATCH, len(pending), _SETS_PER_BATCH)
        ):
            row, step = expand_counts(lengths[rows])
            entry = offsets[rows][row] + step
            hit, ranks, darts = _generate_darts(
                elements[entry], weights[entry], (expected_darts / totals[rows])[row]
            )
            row = row[hit]
            slot = (darts % np.uint64(size)).view(np.int64)
            min_ranks = np.full(len(rows) * size, np.inf)
            np.minimum.at(min_ranks, row * size + slot, ranks)
            is_min = ranks == min_ranks[row * size + slot]
            signatures[rows[row[is_min]], slot[is_min]] = darts[is_min]
        pending = pending[(signatures[pending] == 0).any(axis=1)]
        expected_darts = 2 * expected_darts
    return signatures


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, rank and hash of every dart below its element's weight and rank limit.

    Region (i, j) is 2**i wide and 2**j high, and starts at weight 2**i - 1 and rank 2**j - 1. It is split into 2**j
    columns and 2**i rows, so each cell has area 1 and few cells are needed to cover a query of any aspect ratio.
    """
    weight_levels = np.frexp(np.nextafter(weights + 1, 0))[1]
    rank_levels = np.frexp(rank_limits + 1)[1]
    element, step = expand_counts(weight_levels * rank_levels)
    i, j = np.divmod(step, rank_levels[element])
    region_hash = hash_integers(elements[element], i << 8 | j)
    base_rank = (1 << j) - 1
    cell_height = np.ldexp(1.0, j - i)
    width = (weights[element] - ((1 << i) - 1)) * cell_height
    height = (rank_limits[element] - base_rank) / cell_height
    columns, rows = (
        np.minimum(np.ceil(extent), 1 << level).astype(int)
        for extent, level in ((width, j), (height, i))
    )

    region, step = expand_counts(columns * rows)
    column, row = np.divmod(step, rows[region])
    cell_hash = hash_integers(region_hash[region], column << 32 | row)

    cell, step = expand_counts(np.searchsorted(_POISSON_CDF, (cell_hash >> 32) / 2**32))
    darts = hash_integers(cell_hash[cell], step)
    region = region[cell]
    x = column[cell] + (darts >> 32) / 2**32
    y = row[cell] + darts.astype(np.uint32) / 2**32
    hits = np.flatnonzero((x < width[region]) & (y < height[region]))
    region = region[hits]
    return (
        element[region],
        base_rank[region] + y[hits] * cell_height[region],
        hash_integers(darts[hits]),
    )
