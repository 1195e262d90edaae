"""Rejoin words that were split by spaces, such as ``mo ro n``."""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbtally.llm.arrays import (
    from_bytes,
    counts_to_offsets,
    offsets_to_row_indices,
    to_bytes,
)
from curbtally.llm.string_kernel import MAX_SKIPS, Landmarks

_SHORT_FRAGMENT_LENGTH = 3
_MIN_SIMILARITY = 0.5


class FragmentJoiner:
    """Merges adjacent fragments when the result matches a landmark more closely than its parts do.

    A fragment is a word that is short or is a substring, of any length, of a landmark. ``similarity_fn`` returns
    each word's similarity to its nearest landmark.
    """

    def __init__(
        self, landmarks: Landmarks, similarity_fn: Callable[[pa.Array], np.ndarray]
    ):
        self._longest = max(map(len, landmarks.words)) + MAX_SKIPS
        self._likeness = similarity_fn
        substrings = {
            word[start:end]
            for word in landmarks.words
            for start, end in combinations(range(len(word) + 1), 2)
        }
        self._parts = pa.array(sorted(substrings))

    def __call__(
        self, words: pa.Array, letters: pa.Array, text_offsets: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the merged words and updated text offsets. Overlapping runs are resolved by highest similarity."""
        lengths = pc.utf8_length(letters).to_numpy()
        indices = np.flatnonzero(lengths)
        is_word_start = np.ones(len(words) + 1, bool)
        merged = bytearray(len(words))
        runs = self._runs(
            letters.take(indices),
            lengths[indices],
            offsets_to_row_indices(text_offsets)[indices],
        )
        for _, width, first in sorted(runs):
            start = indices[first]
            end = indices[first + width - 1] + 1
            if merged.find(1, start, end) < 0:
                merged[start:end], is_word_start[start + 1 : end] = (
                    b"\1" * int(end - start),
                    False,
                )
        data, offsets = to_bytes(words)
        return (
            from_bytes(data, offsets[is_word_start]).view(pa.string()),
            counts_to_offsets(is_word_start)[text_offsets],
        )

    def _runs(
        self, letters: pa.Array, lengths: np.ndarray, text_indices: np.ndarray
    ) -> list[tuple[float, int, int]]:
        """Return the negated similarity, word count and start index of each candidate run of fragments."""
        is_fragment = (lengths <= _SHORT_FRAGMENT_LENGTH) | np.asarray(
            pc.is_in(letters, self._parts)
        )
        can_extend = np.append(
            is_fragment[:-1]
            & is_fragment[1:]
            & (text_indices[:-1] == text_indices[1:]),
            False,
        )
        first = np.flatnonzero(can_extend)
        members = np.flatnonzero(can_extend | np.roll(can_extend, 1))
        word_scores = np.zeros(len(letters), np.float32)
        word_scores[members] = self._likeness(letters.take(members))
        runs, width, joined, best = [], 1, letters.take(first), word_scores[first]
        while len(first):
            last, width = first + width, width + 1
            joined = pc.binary_join_element_wise(
                joined, letters.take(last), pa.scalar("", letters.type)
            )
            scores, best = self._likeness(joined), np.maximum(best, word_scores[last])
            improved = np.flatnonzero((scores >= _MIN_SIMILARITY) & (scores > best))
            runs += [(-scores[run], width, first[run]) for run in improved]
            active = np.flatnonzero(
                can_extend[last] & (pc.utf8_length(joined).to_numpy() < self._longest)
            )
            first, joined, best = (
                first[active],
                joined.take(active),
                np.maximum(best, scores)[active],
            )
        return runs
