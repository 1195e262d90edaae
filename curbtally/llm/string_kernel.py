"""A gap-weighted subsequence kernel (Lodhi et al., 2002), its Nyström feature map, and an SVM trained on it.

Word similarity is based on shared four-letter subsequences, with a decay factor applied for each skipped letter. This
makes the kernel robust to character insertions and deletions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa

from curbtally.llm.arrays import (
    expand_counts,
    counts_to_offsets,
    offsets_to_row_indices,
    run_starts,
)
from curbtally.llm.tasks import slice_batches

SUBSEQUENCE_LENGTH = 4
GAP_DECAY = 0.9
MAX_SKIPS = 2
# The normalised kernel is raised to two powers and summed with these weights. The low power matches obfuscated
# spellings; the high power distinguishes a word from similar benign words.
POWERS = {1: 1.0, 8: 0.3}

_CODE_BASE = 0x110003
_WORD_BYTES_PER_BATCH = 1 << 15


class Landmarks:
    """The landmark words that inputs are compared against, with an inverted index on their subsequences."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        landmark_ids, codes, weights = subsequence_vectors(self.words)
        order = np.argsort(codes, kind="stable")
        self._landmark = landmark_ids[order]
        self._weight = weights[order]
        self._known, self._first, self._count = np.unique(
            codes[order], return_index=True, return_counts=True
        )

    def likeness(self, words: Sequence[str]) -> np.ndarray:
        """Return the normalised kernel between each word and each landmark, in the range [0, 1]."""
        word_ids, codes, weights = subsequence_vectors(words)
        entries = np.minimum(np.searchsorted(self._known, codes), len(self._known) - 1)
        matches, posting_offsets = expand_counts(
            self._count[entries] * (self._known[entries] == codes)
        )
        postings = self._first[entries][matches] + posting_offsets
        flat_indices = (word_ids * len(self.words))[matches] + self._landmark[postings]
        sums = np.bincount(
            flat_indices,
            weights[matches] * self._weight[postings],
            len(words) * len(self.words),
        )
        return sums.astype(np.float32).reshape(len(words), len(self.words))

    def kernel_rows(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the horizontally stacked powers of `likeness` for each size-limited batch of words."""
        for batch in slice_batches([words], _WORD_BYTES_PER_BATCH):
            similarities = self.likeness(batch.to_pylist())
            yield np.hstack([_power(similarities, power) for power in POWERS])

    def nystrom_map(self) -> np.ndarray:
        """Return the matrix that projects kernel rows to features whose inner products approximate the kernel."""
        gram_matrix = self.likeness(self.words).astype(np.float64)
        num_landmarks = len(self.words)
        projection = np.zeros((len(POWERS) * num_landmarks,) * 2, np.float32)
        for i, (power, weight) in enumerate(POWERS.items()):
            eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix**power)
            block = slice(i * num_landmarks, (i + 1) * num_landmarks)
            projection[block, block] = eigenvectors * np.sqrt(
                weight / np.maximum(eigenvalues, 1e-4)
            )
        return projection


def subsequence_vectors(
    words: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode space-padded words as sparse unit vectors, returning word indices, subsequence codes and weights."""
    letters = np.frombuffer(
        "".join([f" {word} " for word in words]).encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    letter_word_ids = offsets_to_row_indices(
        counts_to_offsets(np.fromiter(map(len, words), np.int64) + 2)
    )
    entries = []
    for num_skips in range(MAX_SKIPS + 1):
        last_offset = SUBSEQUENCE_LENGTH - 1 + num_skips
        window_starts = np.flatnonzero(
            letter_word_ids[last_offset:] == letter_word_ids[:-last_offset]
        )
        window_word_ids = letter_word_ids[window_starts]
        gap_weights = np.full(len(window_starts), GAP_DECAY**num_skips)
        window = [letters[window_starts + offset] for offset in range(last_offset + 1)]
        for inner in combinations(window[1:-1], SUBSEQUENCE_LENGTH - 2):
            window_codes = reduce(
                lambda acc, letter: acc * _CODE_BASE + letter,
                (window[0], *inner, window[-1]),
            )
            entries.append((window_word_ids, window_codes, gap_weights))
    word_ids, codes, weights = map(np.concatenate, zip(*entries))
    encoded = pa.array(codes).dictionary_encode()
    order = np.argsort(
        word_ids * len(encoded.dictionary) + encoded.indices.to_numpy(), kind="stable"
    )
    starts = run_starts(word_ids[order], codes[order])
    word_ids = word_ids[order[starts]]
    codes = codes[order[starts]]
    weights = np.add.reduceat(weights[order], starts)
    return (
        word_ids,
        codes,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )


def fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the squared hinge loss, using Newton steps on the support vectors."""
    inputs = np.column_stack([features, np.ones(len(labels), features.dtype)])
    signs = np.where(labels, 1.0, -1.0)

    def slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(0, 1 - signs * (inputs @ weights.astype(inputs.dtype)))

    def loss(weights: np.ndarray) -> float:
        return weights @ weights / cost + (slack(weights) ** 2).sum()

    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        is_support = slack(weights) > 0
        support_vectors = inputs[is_support]
        rhs = support_vectors.T @ signs[is_support].astype(inputs.dtype)
        target = np.linalg.solve(
            support_vectors.T @ support_vectors + np.eye(len(weights)) / cost, rhs
        )
        next_weights = min(
            (weights + (target - weights) / 2**halvings for halvings in range(8)),
            key=loss,
        )
        if loss(next_weights) > loss(weights) * (1 - 1e-5):
            break
        weights = next_weights
    return weights[:-1], float(weights[-1])


def _power(values: np.ndarray, exponent: int) -> np.ndarray:
    """Raise ``values`` to ``exponent`` by repeated squaring, which is much faster than the general power function."""
    if exponent == 1:
        return values
    even_power = np.square(_power(values, exponent // 2))
    return even_power * values if exponent % 2 else even_power
