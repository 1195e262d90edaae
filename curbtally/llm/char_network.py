"""A small character-level CNN, implemented in NumPy, that classifies a string using its surrounding context."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from curbtally.llm.training import sigmoid

BEFORE, WINDOW, AFTER = 24, 40, 8

_INPUT_LENGTH = BEFORE + WINDOW + AFTER
_WIDTH, _DIMENSIONS, _FILTERS = 5, 12, 32
_CONV_POSITIONS = _INPUT_LENGTH - _WIDTH + 1
# Non-ASCII characters map to the last ASCII code. Codes inside the candidate are offset by this value.
_NUM_CHAR_CODES = 128
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "aeiouAEIOU",
    string.whitespace,
)
# Fixed features per code: the one-hot character, an inside-candidate flag and character class flags.
_CHAR_FEATURES = np.array(
    [
        [
            *(np.arange(_NUM_CHAR_CODES) == code % _NUM_CHAR_CODES),
            code >= _NUM_CHAR_CODES,
            *(
                chr(code % _NUM_CHAR_CODES) in char_class
                for char_class in _CHAR_CLASSES
            ),
        ]
        for code in range(2 * _NUM_CHAR_CODES)
    ],
    np.float32,
)
_TRAINING_BATCH, _SCORING_BATCH = 48, 512


class Finding(NamedTuple):
    """A candidate string with the text immediately before and after it."""

    before: str
    candidate: str
    after: str


@dataclass(frozen=True)
class CharNetwork:
    """A character-level CNN with max pooling over the context, and max and mean pooling over the candidate."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(
        cls,
        findings: Sequence[Finding],
        labels: np.ndarray,
        steps: int = 800,
        learning_rate: float = 0.02,
    ) -> CharNetwork:
        """Train the network by minimising the logistic loss with Adam. Training is deterministic."""
        rng = np.random.default_rng(0)
        shapes = [
            (_CHAR_FEATURES.shape[1], _DIMENSIONS),
            (_WIDTH * _DIMENSIONS, _FILTERS),
            _FILTERS,
            3 * _FILTERS,
            1,
        ]
        weights = [rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes]
        first_moments, second_moments = (
            [np.zeros_like(weight) for weight in weights] for _ in range(2)
        )
        network = cls(*weights)
        codes, finding_indices = encode_windows(findings)
        for step in range(1, steps + 1):
            batch = rng.integers(len(codes), size=_TRAINING_BATCH)
            gradients = network.gradients(codes[batch], labels[finding_indices[batch]])
            step_size = (
                learning_rate
                * (1 - step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for weight, gradient, first_moment, second_moment in zip(
                weights, gradients, first_moments, second_moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
        return network

    def logits(self, findings: Sequence[Finding]) -> np.ndarray:
        """Return each finding's log-odds, taking the maximum over the windows that cover its candidate."""
        codes, finding_indices = encode_windows(findings)
        candidate_lengths = np.count_nonzero(codes >= _NUM_CHAR_CODES, axis=1)
        pooled = np.empty((len(codes), len(self.output)), self.output.dtype)
        for length in np.unique(candidate_lengths):
            bucket = np.flatnonzero(candidate_lengths == length)
            for start in range(0, len(bucket), _SCORING_BATCH):
                batch = bucket[start : start + _SCORING_BATCH]
                pooled[batch] = self._pooled(codes[batch], length)
        max_logits = np.full(len(findings), -np.inf)
        np.maximum.at(
            max_logits, finding_indices, pooled @ self.output + self.output_bias
        )
        return max_logits

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean logistic loss with respect to each parameter, in field order."""
        patches, activations, max_indices, mean_weights, pooled, logits = self._forward(
            codes
        )
        grad_logits = ((sigmoid(logits) - labels) / len(labels)).astype(logits.dtype)
        *grad_max_pools, grad_mean_pool = np.hsplit(
            grad_logits[:, None] * self.output * (pooled > 0), 3
        )
        grad_conv = mean_weights[:, :, None] * grad_mean_pool[:, None, :]
        for max_index, grad_max_pool in zip(max_indices, grad_max_pools):
            grad_conv[
                np.arange(len(codes))[:, None], max_index, np.arange(_FILTERS)
            ] += grad_max_pool
        grad_conv = (grad_conv * (activations > 0)).reshape(-1, _FILTERS)
        grad_patches = (grad_conv @ self.filters.T).reshape(
            len(codes), _CONV_POSITIONS, _WIDTH, _DIMENSIONS
        )
        grad_embedded = np.zeros((len(codes), _INPUT_LENGTH, _DIMENSIONS), logits.dtype)
        for shift in range(_WIDTH):
            grad_embedded[:, shift : shift + _CONV_POSITIONS] += grad_patches[
                :, :, shift
            ]
        grad_by_code = [
            np.bincount(codes.ravel(), values, 2 * _NUM_CHAR_CODES)
            for values in grad_embedded.reshape(-1, _DIMENSIONS).T
        ]
        grad_embedding = _CHAR_FEATURES.T @ np.column_stack(grad_by_code)
        return [
            grad_embedding,
            patches.T @ grad_conv,
            grad_conv.sum(0),
            grad_logits @ pooled,
            grad_logits.sum(keepdims=True),
        ]

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        spans = np.lib.stride_tricks.sliding_window_view(codes, _WIDTH, axis=1)
        patches = (
            (_CHAR_FEATURES @ self.embedding)
            .take(spans, axis=0)
            .reshape(-1, _WIDTH * _DIMENSIONS)
        )
        activations = np.maximum(0, patches @ self.filters + self.filter_bias).reshape(
            len(codes), _CONV_POSITIONS, _FILTERS
        )
        candidate_mask = (spans[:, :, _WIDTH // 2] >= _NUM_CHAR_CODES).astype(
            activations.dtype
        )
        mean_weights = candidate_mask / np.maximum(
            1, candidate_mask.sum(1, keepdims=True)
        )
        masked = activations * np.stack([1 - candidate_mask, candidate_mask])[..., None]
        pooled = np.hstack(
            [*masked.max(2), (mean_weights[:, None, :] @ activations)[:, 0]]
        )
        return (
            patches,
            activations,
            masked.argmax(2),
            mean_weights,
            pooled,
            pooled @ self.output + self.output_bias,
        )

    def _pooled(self, codes: np.ndarray, candidate_length: int) -> np.ndarray:
        """Compute the same pooled features as `_forward`, without masks, for windows of equal ``candidate_length``."""
        # Trim trailing padding: one all-padding patch gives the same max-pooled values as many.
        codes = codes[:, : BEFORE + candidate_length + AFTER + _WIDTH]
        # Put positions on the first axis, where NumPy's max reduction is fastest.
        spans = np.lib.stride_tricks.sliding_window_view(codes.T, _WIDTH, axis=0)
        activations = (_CHAR_FEATURES @ self.embedding).take(spans, axis=0).reshape(
            -1, _WIDTH * _DIMENSIONS
        ) @ self.filters
        activations += self.filter_bias
        activations = np.maximum(0, activations, out=activations).reshape(
            -1, len(codes), _FILTERS
        )
        candidate_start = BEFORE - _WIDTH // 2
        before, inside, after = np.split(
            activations, [candidate_start, candidate_start + candidate_length]
        )
        mean_weights = np.zeros(len(activations), activations.dtype)
        mean_weights[candidate_start : candidate_start + candidate_length] = 1 / max(
            1, candidate_length
        )
        context_max = np.maximum(before.max(0), after.max(0))
        return np.hstack(
            [
                context_max,
                inside.max(0, initial=0),
                mean_weights @ activations.swapaxes(0, 1),
            ]
        )


def encode_windows(findings: Sequence[Finding]) -> tuple[np.ndarray, np.ndarray]:
    """Split findings into fixed-length windows and return each window's character codes and finding index."""
    texts = []
    candidate_lengths = []
    finding_indices = []
    for finding_index, (before, candidate, after) in enumerate(findings):
        full_text = before[-BEFORE:].rjust(BEFORE) + candidate + after[:AFTER]
        last_start = max(0, len(candidate) - WINDOW)
        for start in (*range(0, last_start, WINDOW), last_start):
            texts.append(full_text[start : start + _INPUT_LENGTH].ljust(_INPUT_LENGTH))
            candidate_lengths.append(min(WINDOW, len(candidate)))
            finding_indices.append(finding_index)
    codes = np.minimum(
        np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), _NUM_CHAR_CODES - 1
    ).reshape(-1, _INPUT_LENGTH)
    positions = np.arange(_INPUT_LENGTH) - BEFORE
    candidate_mask = (positions >= 0) & (
        positions < np.array(candidate_lengths, np.int64)[:, None]
    )
    return (codes + _NUM_CHAR_CODES * candidate_mask).astype(np.uint8), np.array(
        finding_indices, np.int64
    )
