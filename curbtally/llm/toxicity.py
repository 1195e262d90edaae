"""Toxicity classification with a sentence-level string-kernel support vector machine (SVM).

The kernel of two sentences is the sum of the subsequence kernel over all pairs of their words. Its Nyström map
compares a sentence with a few landmark words, so a sentence's margin is a sum of per-word scores, which are cached
for each distinct word. Adjacent fragments are merged into one word if together they resemble a landmark.

Sentence labels are derived from document labels. All sentences of a clean document are clean, and the highest
scoring ones are used as hard negatives. In a toxic document, the sentences flagged by the current model are used as
positives, augmented with copies in which the most toxic word is obfuscated.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbtally.llm import arrays
from curbtally.llm.fragments import FragmentJoiner
from curbtally.llm.string_kernel import POWERS, Landmarks, fit_svm
from curbtally.llm.tables import readable
from curbtally.llm.tasks import map_partitions, cache_per_worker, vectorised
from curbtally.llm.training import Calibration, LabelledSample
from curbtally.llm.words import WordCache, split_words
from curbtally.operators.materialize import checkpoint_with_metrics

_MAX_SENTENCE_WORDS = 32
_MIN_SPELLED_OUT_LENGTH = 4
_TOP_K_SENTENCES = 3
# Scoring clips margins to the outer two values. The middle one is the threshold for positive training examples.
_HARMLESS_MARGIN = -0.5
_SUSPECT_MARGIN = -0.25
_CERTAIN_MARGIN = 3.5
_STEM_LENGTH = 5
_MIN_ODDS_RATIO = 4
_TRAINING_PASSES = 2


class Sentences(NamedTuple):
    """Lowercased words, with the offsets of each sentence's first word and each text's first sentence."""

    words: pa.Array
    first_words: np.ndarray
    first_sentences: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, joiner: FragmentJoiner | None = None) -> Sentences:
        """Split texts into bounded-length sentences, joining words like ``i d i o t`` and dropping adjacent repeats."""
        words, text_offsets = split_words(pc.utf8_lower(texts))
        if joiner:
            words, text_offsets = joiner(words, _strip_non_letters(words), text_offsets)
        words, text_offsets = _join_spelled_out(words, text_offsets)
        is_run_start = np.zeros(len(words), bool)
        is_run_start[
            arrays.run_starts(
                arrays.offsets_to_row_indices(text_offsets), arrays.hash_strings(words)
            )
        ] = True
        words = words.filter(is_run_start)
        text_offsets = arrays.counts_to_offsets(is_run_start)[text_offsets]
        data, offsets = arrays.to_bytes(words)
        boundaries = np.union1d(
            np.flatnonzero(np.isin(data[offsets[1:] - 1], list(b".!?"))) + 1,
            text_offsets,
        )
        sentence_idx, chunk_idx = arrays.expand_counts(
            -(-np.diff(boundaries) // _MAX_SENTENCE_WORDS)
        )
        boundaries = np.append(
            boundaries[sentence_idx] + chunk_idx * _MAX_SENTENCE_WORDS, len(words)
        )
        return cls(words, boundaries, np.searchsorted(boundaries, text_offsets))


@dataclass(frozen=True)
class SentenceSVM:
    """SVM parameters, with the Nyström map and weights premultiplied into one coefficient per kernel column."""

    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float


@dataclass(frozen=True)
class ToxicityClassifier:
    """Scores a text by its top three sentence margins, so surrounding clean text cannot dilute the score."""

    machine: SentenceSVM | None
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        *,
        most_per_label: int = 3000,
        max_landmarks: int = 384,
        cost: float = 3.0,
    ) -> ToxicityClassifier:
        """Train on a sample of at most ``most_per_label`` documents per class: toxic (1) and clean (0).

        Kernel rows are collected for only three sentences per document. If no word discriminates between the
        classes, every text scores 0, or 1 if all examples are toxic.
        """
        sample = LabelledSample.draw(documents, labels, label_col, most_per_label)
        model = (
            _build_initial_model(sample.rows, max_landmarks)
            if sample.weights.all()
            else None
        )
        if model is None:
            return cls(
                None,
                Calibration(
                    0,
                    (
                        math.inf
                        if sample.weights[1] and not sample.weights[0]
                        else -math.inf
                    ),
                ),
            )
        for _ in range(_TRAINING_PASSES):
            model = _retrain(model, sample.rows, cost)
        scored = sample.rows.select(
            "doc_id",
            "label",
            _compute_raw_score(model, F.col("text")).alias("evidence"),
        )
        rows = scored.toArrow().sort_by("doc_id")
        y_true = rows["label"].to_numpy()
        return cls(
            model,
            Calibration.fit(
                rows["evidence"].to_numpy(), y_true, sample.weights[y_true]
            ),
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text contains toxic content anywhere. Null and empty texts score lowest."""
        raw_score = (
            _compute_raw_score(self.machine, readable(text))
            if self.machine
            else F.lit(0.0)
        )
        return 1 / (
            1
            + F.exp(-(self.calibration.slope * raw_score + self.calibration.intercept))
        )


class _Scorer:
    """Applies a `SentenceSVM` to Arrow batches on an executor."""

    def __init__(self, model: SentenceSVM):
        self._machine = model
        self._memo = WordCache(self._word_terms)
        self._joiner = FragmentJoiner(model.landmarks, self._likeness)

    def evidence(self, texts: pa.Array) -> pa.Array:
        sentences = Sentences.of(texts, self._joiner)
        text_idx, _, margins = self._worst(sentences, self._terms(sentences.words))
        sentence_scores = (
            np.clip(margins, _HARMLESS_MARGIN, _CERTAIN_MARGIN) - _HARMLESS_MARGIN
        )
        return pa.array(
            np.log1p(np.bincount(text_idx, sentence_scores, len(texts))), pa.float64()
        )

    def labelled_sentences(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return a kernel row per training sentence, plus a copy of each toxic one with its top word obfuscated."""
        sentences = Sentences.of(batch["text"], self._joiner)
        word_scores = self._terms(sentences.words)
        labels = batch["label"].to_numpy()
        examples, row_indices = [], []
        for text_idx, sentence_idx, margin in zip(*self._worst(sentences, word_scores)):
            span = slice(*sentences.first_words[sentence_idx : sentence_idx + 2])
            words = sentences.words[span].to_pylist()
            if not labels[text_idx]:
                examples.append(words)
            elif margin > _SUSPECT_MARGIN:
                examples += [words, _obfuscate_word(words, word_scores[span].argmax())]
            row_indices += [text_idx] * (len(examples) - len(row_indices))
        sums = self._kernel_sums(pa.array(examples, pa.list_(pa.string())))
        kernel = arrays.to_lists(sums.ravel(), np.arange(len(sums) + 1) * sums.shape[1])
        return (
            batch.select(["doc_id", "label"])
            .take(pa.array(row_indices, pa.int64()))
            .append_column("kernel", kernel)
        )

    def _kernel_sums(self, sentences: pa.Array) -> np.ndarray:
        sums = np.zeros((len(sentences), len(self._machine.coefficients)), np.float32)
        sentence_idx = sentences.value_parent_indices().to_numpy()
        for kernel in self._machine.landmarks.kernel_rows(
            _strip_non_letters(sentences.flatten())
        ):
            starts = arrays.run_starts(sentence_idx[: len(kernel)])
            sums[sentence_idx[starts]] += np.add.reduceat(kernel, starts)
            sentence_idx = sentence_idx[len(kernel) :]
        return sums

    def _worst(
        self, sentences: Sentences, word_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text indices, sentence indices and margins of each text's top-k sentences by margin."""
        margins = (
            arrays.row_sums(word_scores, sentences.first_words) + self._machine.bias
        )
        text_idx, rank = arrays.expand_counts(np.diff(sentences.first_sentences))
        top_idx = np.lexsort((-margins, text_idx))[rank < _TOP_K_SENTENCES]
        return text_idx[top_idx], top_idx, margins[top_idx]

    def _terms(self, words: pa.Array) -> np.ndarray:
        return arrays.to_bytes(self._memo(words))[0].view(np.float32)[::2]

    def _likeness(self, words: pa.Array) -> np.ndarray:
        return arrays.to_bytes(self._memo(words))[0].view(np.float32)[1::2]

    def _word_terms(self, words: pa.Array) -> pa.Array:
        """Return each word's score and its similarity to the nearest landmark, packed as two float32 values."""
        kernels = self._machine.landmarks.kernel_rows(_strip_non_letters(words))
        # Unlike a matrix product, einsum rounds a word's score the same way regardless of the rest of the batch.
        pairs = [
            (np.einsum("wk,k->w", kernel, self._machine.coefficients), kernel.max(1))
            for kernel in kernels
        ]
        return pa.array(np.hstack(pairs).T.ravel().view(np.int64)).view(pa.binary(8))


def _compute_raw_score(model: SentenceSVM, text: Column) -> Column:
    get_scorer = cache_per_worker(_Scorer, model)
    return vectorised(lambda texts: get_scorer().evidence(texts), "double", text)


def _retrain(model: SentenceSVM, sample: DataFrame, cost: float) -> SentenceSVM:
    get_scorer = cache_per_worker(_Scorer, model)
    schema = "doc_id bigint, label int, kernel array<float>"
    sentences = map_partitions(
        sample, lambda batches: map(get_scorer().labelled_sentences, batches), schema
    )
    rows = sentences.toArrow().sort_by("doc_id")
    nystrom = model.landmarks.nystrom_map()
    features = (
        pc.list_flatten(rows["kernel"]).to_numpy().reshape(-1, len(nystrom)) @ nystrom
    )
    weights, bias = fit_svm(features, rows["label"].to_numpy(), cost)
    return SentenceSVM(model.landmarks, (nystrom @ weights).astype(np.float32), bias)


def _build_initial_model(sample: DataFrame, max_landmarks: int) -> SentenceSVM | None:
    """Select words significantly overrepresented in toxic documents as landmarks, and build a model that flags them.

    A word is counted once per distinct pair of adjacent words, so duplicate documents do not inflate the counts.
    A rare word can also qualify through its stem.
    """
    occurrences = map_partitions(
        sample, _extract_word_occurrences, "word string, label int, neighbours bigint"
    ).distinct()
    word_counts, totals = checkpoint_with_metrics(
        occurrences.groupBy("word").agg(
            F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
        ),
        words=F.count("*"),
        toxic=F.sum("toxic"),
        clean=F.sum("clean"),
    )
    if not (totals["toxic"] and totals["clean"]):
        return None
    toxic = F.col("toxic")
    clean = F.col("clean")
    prior = totals["toxic"] / (totals["toxic"] + totals["clean"])
    purity = toxic / (toxic + clean)
    is_overrepresented = toxic / prior >= _MIN_ODDS_RATIO * clean / (1 - prior)
    log_likelihood_ratio = toxic * F.log(purity / prior) + clean * F.coalesce(
        F.log((1 - purity) / (1 - prior)), F.lit(0.0)
    )

    word_counts = word_counts.withColumn("stem", F.left("word", F.lit(_STEM_LENGTH)))
    stem_counts = word_counts.groupBy("stem").agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    )
    landmark_rows = (
        word_counts.filter(is_overrepresented)
        .join(
            stem_counts.filter(is_overrepresented).select(
                "stem", log_likelihood_ratio.alias("stem_surprise")
            ),
            "stem",
            "left",
        )
        .filter(
            F.greatest(log_likelihood_ratio, "stem_surprise")
            >= math.log(totals["words"])
        )
        .orderBy(log_likelihood_ratio.desc(), "word")
        .limit(max_landmarks)
        .select("word", purity.alias("purity"))
        .collect()
    )
    if not landmark_rows:
        return None
    coefficients = np.zeros((len(POWERS), len(landmark_rows)), np.float32)
    coefficients[-1] = [row.purity for row in landmark_rows]
    return SentenceSVM(
        Landmarks([row.word for row in landmark_rows]), coefficients.ravel(), -1.0
    )


def _extract_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sentences = Sentences.of(batch["text"])
        words = _strip_non_letters(sentences.words)
        hashes = arrays.hash_strings(words)
        text_idx = arrays.offsets_to_row_indices(
            sentences.first_words[sentences.first_sentences]
        )
        context_hashes = np.zeros_like(hashes)
        same_text = text_idx[1:] == text_idx[:-1]
        context_hashes[1:] += arrays.hash_integers(hashes[:-1]) * same_text
        context_hashes[:-1] += hashes[1:] * same_text
        rows = pa.record_batch(
            {
                "word": words,
                "label": batch["label"].take(text_idx),
                "neighbours": context_hashes.view("i8"),
            }
        )
        yield rows.filter(pc.not_equal(words, ""))


def _obfuscate_word(words: list[str], index: int) -> list[str]:
    """Return a copy of ``words`` with an ``x`` inserted at a hash-derived position in the word at ``index``."""
    word = words[index]
    insert_at = 1 + zlib.crc32(" ".join(words).encode()) % max(1, len(word) - 1)
    return [
        *words[:index],
        f"{word[:insert_at]}x{word[insert_at:]}",
        *words[index + 1 :],
    ]


def _strip_non_letters(words: pa.Array) -> pa.Array:
    """Remove non-letter characters from each word, so ``i.d*i0ot!`` becomes ``idiot``."""
    has_non_letters = pc.invert(pc.utf8_is_alpha(words))
    return pc.replace_with_mask(
        words,
        has_non_letters,
        pc.replace_substring_regex(words.filter(has_non_letters), r"\PL+", ""),
    )


def _join_spelled_out(
    words: pa.Array, text_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    is_single_char = pc.utf8_length(words).to_numpy() == 1
    run_starts = arrays.run_starts(
        is_single_char, arrays.offsets_to_row_indices(text_offsets)
    )
    run_lengths = np.diff(run_starts, append=len(words))
    is_word_start = np.append(
        ~np.repeat(
            is_single_char[run_starts] & (run_lengths >= _MIN_SPELLED_OUT_LENGTH),
            run_lengths,
        ),
        True,
    )
    is_word_start[run_starts] = True
    data, offsets = arrays.to_bytes(words)
    return (
        arrays.from_bytes(data, offsets[is_word_start]).view(pa.string()),
        arrays.counts_to_offsets(is_word_start)[text_offsets],
    )
