"""An interpretable quality classifier based on lookup tables over simple text statistics."""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from curbtally.llm.additive_model import AdditiveModel
from curbtally.llm.arrays import (
    from_lists,
    hash_strings,
    offsets_to_row_indices,
    row_sums,
    run_starts,
    to_bytes,
    to_lists,
)
from curbtally.llm.tables import readable
from curbtally.llm.tasks import vectorised
from curbtally.llm.training import LabelledSample
from curbtally.llm.words import hash_shingles, split_words

_CHAR_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t\r",
    "line_end": b"\n",
    "full_stop": b".?",
    "exclamation": b"!",
    "punctuation": b",;:'\"()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "beyond_ascii": bytes(range(0xC0, 0x100)),
}
_BYTE_TO_CHAR_CLASS = np.array(
    [
        next(
            (
                i + 1
                for i, members in enumerate(_CHAR_CLASSES.values())
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_ROW_BITS = 20


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality with an `AdditiveModel` over the `text_features` of the full text."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        *,
        max_per_label: int = 10_000,
    ) -> QualityClassifier:
        """Train on a sample of at most ``max_per_label`` documents per label (1 for good, 0 for bad).

        Features, not texts, are collected to the driver. If there are no bad examples, every text scores 1; if there
        are only bad examples, every text scores 0.
        """
        sample = LabelledSample.draw(documents, labels, label_col, max_per_label)
        if not sample.weights.all():
            return cls(
                AdditiveModel([], -math.inf if sample.weights[0] else math.inf, {})
            )
        features = vectorised(_feature_lists, "array<double>", "text").alias("features")
        rows = (
            sample.rows.select("doc_id", "label", features).toArrow().sort_by("doc_id")
        )
        matrix = from_lists(rows["features"].combine_chunks())[0].reshape(len(rows), -1)
        targets = rows["label"].to_numpy()
        return cls(AdditiveModel.fit(matrix, targets, sample.weights[targets]))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text of any length is good. Null is treated as empty (all features are 0)."""
        return vectorised(
            lambda texts: pa.array(self.model.probabilities(_feature_matrix(texts))),
            "double",
            readable(text),
        )

    def importances(self) -> dict[tuple[str, ...], float]:
        """Return the range of log-odds contributions for each feature or feature pair, in descending order."""
        names = list(text_features(pa.array([""])))
        ranges = {
            tuple(names[i] for i in term): float(np.ptp(table))
            for term, table in self.model.tables.items()
        }
        return dict(sorted(ranges.items(), key=lambda entry: -entry[1]))


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute length, character class, word and repetition statistics over each full text."""
    data, offsets = to_bytes(texts)
    char_classes = _BYTE_TO_CHAR_CLASS[data]
    char_counts = pc.utf8_length(texts).to_numpy()
    words, word_offsets = split_words(pc.utf8_lower(texts))
    word_counts = np.diff(word_offsets)
    lengths = pc.utf8_length(words).to_numpy()
    hashes = hash_strings(words)
    lines = pc.split_pattern(texts, "\n")
    line_hashes = hash_strings(lines.flatten())
    line_offsets = lines.offsets.to_numpy()
    is_consecutive_repeat = np.ones(len(hashes), bool)
    is_consecutive_repeat[run_starts(offsets_to_row_indices(word_offsets), hashes)] = (
        False
    )

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return row_sums(values, word_offsets, np.int64) / np.maximum(word_counts, 1)

    repeated_word_ratio, top_word_ratio = _repetition_ratios(hashes, word_offsets)
    return {
        "log_characters": np.log1p(char_counts),
        **{
            f"{class_name}_share": row_sums(char_classes == i + 1, offsets, np.int32)
            / np.maximum(char_counts, 1)
            for i, class_name in enumerate(_CHAR_CLASSES)
        },
        "word_length": mean_over_words(lengths),
        "short_word_share": mean_over_words((lengths > 1) & (lengths < 4)),
        "long_word_share": mean_over_words(lengths > 12),
        "alphabetic_word_share": mean_over_words(np.asarray(pc.utf8_is_alpha(words))),
        "words_per_line": word_counts / np.diff(line_offsets),
        "stutter_share": mean_over_words(is_consecutive_repeat),
        "commonest_word_share": top_word_ratio,
        "repeated_word_share": repeated_word_ratio,
        "repeated_phrase_share": _repetition_ratios(
            *hash_shingles(hashes, word_offsets, 4)
        )[0],
        "repeated_line_share": _repetition_ratios(line_hashes, line_offsets)[0],
    }


def _repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fractions of each row's values that repeat any earlier value and that repeat the most frequent one."""
    rows = offsets_to_row_indices(offsets)
    sizes = np.maximum(np.diff(offsets), 1)
    starts = run_starts(
        np.sort(rows.astype(np.uint64) << (64 - _ROW_BITS) | hashes >> _ROW_BITS)
    )
    repeats = np.diff(starts, append=len(hashes)) - 1
    max_repeats = np.zeros(len(sizes), np.int64)
    np.maximum.at(max_repeats, rows[starts], repeats)
    return np.bincount(rows[starts], repeats, len(sizes)) / sizes, max_repeats / sizes


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_features(texts).values()))


def _feature_lists(texts: pa.Array) -> pa.Array:
    matrix = _feature_matrix(texts)
    return to_lists(matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1])
