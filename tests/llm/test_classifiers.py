"""Tests for the quality and toxicity classifiers: held-out accuracy, edge cases and individual components."""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from curbtally.llm import queries, string_kernel
from curbtally.llm.additive_model import AdditiveModel
from curbtally.llm.quality import QualityClassifier, text_features
from curbtally.llm.tables import read_table
from curbtally.llm.toxicity import Sentences, ToxicityClassifier
from curbtally.llm.training import Calibration, LabelledSample, sigmoid
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import collect_sorted_rows

# Mild insults to insert into synthetic texts.
INSULTS = ["idiot", "stupid", "pathetic", "worthless"]


def labels(spark, values, ids=None):
    rows = [
        (doc_id, value, value)
        for doc_id, value in zip(ids or range(len(values)), values)
    ]
    return spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int")


def make_toxic_text(seed, insults):
    passages = (
        f"{prose(seed * 10 + n, 25)[:-1]} {insult} {prose(-seed - n, 2)}"
        for n, insult in enumerate(insults)
    )
    return " ".join(passages)


def scores(spark, classifier, texts):
    return [
        score
        for _, score in collect_sorted_rows(
            documents(spark, texts), "doc_id", classifier.score()
        )
    ]


@pytest.fixture(scope="module")
def quality(spark):
    low_quality = [
        [prose(n).upper().replace(" ", "!! "), "spam " * (n + 30)][n % 2]
        for n in range(60)
    ]
    high_quality = list(map(prose, range(60)))
    return QualityClassifier.fit(
        documents(spark, low_quality + high_quality), labels(spark, [0] * 60 + [1] * 60)
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    toxic = [
        make_toxic_text(n, random.Random(n).choices(INSULTS, k=1 + n % 3))
        for n in range(60)
    ]
    non_toxic = [prose(1000 + n) for n in range(200)]
    return ToxicityClassifier.fit(
        documents(spark, toxic + non_toxic), labels(spark, [1] * 60 + [0] * 200)
    )


def test_learning_xor_requires_pairwise_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 4))
    targets = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(int)

    def compute_accuracy(pairs):
        model = AdditiveModel.fit(
            features[:4000], targets[:4000], np.ones(4000), pairs=pairs
        )
        return ((model.probabilities(features[4000:]) > 0.5) == targets[4000:]).mean()

    assert compute_accuracy(pairs=0) < 0.6 and compute_accuracy(pairs=1) > 0.93


def test_text_features_match_hand_computed_values():
    features = {
        name: values[1]
        for name, values in text_features(
            pa.array(["", "Go go GO é!\nx\nx", "x"])
        ).items()
    }
    assert (
        features["upper_case_share"] == 3 / 15
        and features["beyond_ascii_share"] == 1 / 15
    )
    assert features["stutter_share"] == features["repeated_word_share"] == 3 / 6
    assert features["commonest_word_share"] == features["repeated_line_share"] == 1 / 3


def test_quality_score_uses_full_text(spark, quality):
    clean_score, trailing_spam_score = scores(
        spark, quality, [prose(900), prose(900) + " spam" * 50_000]
    )
    assert trailing_spam_score < 0.5 < clean_score
    assert {len(term) for term in quality.importances()} == {1, 2}


def test_kernel_matches_brute_force_subsequence_counts():
    def vectorise(word):
        counts, word = Counter(), f" {word} "
        for indices in combinations(range(len(word)), string_kernel.SUBSEQUENCE_LENGTH):
            num_skips = indices[-1] - indices[0] + 1 - len(indices)
            if num_skips <= string_kernel.MAX_SKIPS:
                counts[tuple(word[index] for index in indices)] += (
                    string_kernel.GAP_DECAY**num_skips
                )
        return {
            key: value / np.linalg.norm(list(counts.values()))
            for key, value in counts.items()
        }

    words = ["idiot", "idxiot", "", "a", "banananana", "crétin"]
    landmarks = ["idiot", "banana", "crétine"]
    expected = [
        [
            sum(x * vectorise(b).get(key, 0) for key, x in vectorise(a).items())
            for b in landmarks
        ]
        for a in words
    ]
    assert string_kernel.Landmarks(landmarks).likeness(words) == pytest.approx(
        np.array(expected), abs=1e-6
    )


def test_nystrom_map_reproduces_kernel_on_landmarks():
    landmarks = string_kernel.Landmarks(["idiot", "idiots", "stupid", "stupidity"])
    features = (
        next(landmarks.kernel_rows(pa.array(landmarks.words))) @ landmarks.nystrom_map()
    )
    similarity = landmarks.likeness(landmarks.words)
    kernel = sum(
        weight * similarity**power for power, weight in string_kernel.POWERS.items()
    )
    assert features @ features.T == pytest.approx(kernel, abs=1e-4)


def test_sentences_split_at_punctuation_document_boundaries_and_word_limit():
    sentences = Sentences.of(
        pa.array(
            ["No no NO way! An i d i o t", "", " ".join(f"w{n}" for n in range(40))]
        )
    )
    assert sentences.words[:4].to_pylist() == ["no", "way!", "an", "idiot"]
    assert sentences.first_words.tolist() == [
        0,
        2,
        4,
        36,
        44,
    ] and sentences.first_sentences.tolist() == [0, 2, 2, 4]


def test_detects_obfuscated_insults_even_at_end_of_long_text(spark, toxicity):
    obfuscated_insults = [
        ["i.d.i.o.t"],
        ["s t u p i d"],
        ["PATHE7TIC!!"],
        ["idxiot", "stuupid"],
        ["pathtic", "worthhless"],
    ]
    toxic = [
        make_toxic_text(500 + n, insults)
        for n, insults in enumerate(obfuscated_insults)
    ]
    assert (
        min(scores(spark, toxicity, [*toxic, f"{prose(7, 30_000)} {toxic[0]}"]))
        >= queries.TOXICITY_THRESHOLD
    )
    non_toxic = [*EDGE_CASE_TEXTS, prose(7, 30_000), *map(prose, range(5000, 5050))]
    assert max(scores(spark, toxicity, non_toxic)) < queries.TOXICITY_THRESHOLD


def test_spaces_inside_insults_do_not_change_score(spark, toxicity):
    # These spaced-out spellings are synthetic.
    spaced = [
        "id io t",
        "stu pid",
        "worth less",
        "i d i o t.",
        "p. a. t. h. e. t. i. c.",
        "pa - the - tic",
    ]
    unspaced = [insult.replace(" ", "") for insult in spaced]
    actual = scores(
        spark,
        toxicity,
        [f"so you are a {insult}" for insult in spaced + unspaced] + ["so id", "io t"],
    )
    assert actual[:6] == actual[6:12] and min(
        actual[:6]
    ) >= queries.TOXICITY_THRESHOLD > max(actual[12:])


@pytest.mark.parametrize("name", ["quality", "toxicity"])
def test_edge_case_scores_are_independent_of_other_rows(spark, request, name):
    classifier = request.getfixturevalue(name)
    actual = scores(spark, classifier, EDGE_CASE_TEXTS)
    assert all(0 <= score <= 1 for score in actual) and actual[0] == actual[1]
    assert scores(spark, classifier, EDGE_CASE_TEXTS[::-1]) == actual[::-1]
    assert (
        scores(spark, classifier, [None]) == actual[:1]
        and scores(spark, classifier, []) == []
    )


@pytest.mark.parametrize(
    ("classifier", "unlabelled"), [(QualityClassifier, 1), (ToxicityClassifier, 0)]
)
def test_score_is_constant_for_empty_or_single_class_training_data(
    spark, classifier, unlabelled
):
    df = documents(spark, ["one", None])
    assert scores(spark, classifier.fit(df.limit(0), labels(spark, [])), ["any"]) == [
        unlabelled
    ]
    assert scores(
        spark, classifier.fit(df, labels(spark, [1 - unlabelled, None])), ["any"]
    ) == [1 - unlabelled]


def test_training_sample_is_capped_and_deduplicated_by_id(spark):
    df = documents(spark, ["a", "b", *"cdefghi"], ids=[1, 1, None, *range(2, 8)])
    labels_df = labels(
        spark, [0, 1, 1, 7, None, 0, 0, 0, 0, 1], ids=[1, 1, None, *range(2, 9)]
    )
    sample = LabelledSample.draw(df, labels_df, "toxic", most_per_label=2)
    assert sample.weights.tolist() == [2, 1]
    assert collect_sorted_rows(sample.rows)[0] == (1, 1, "b") and collect_sorted_rows(
        sample.rows, "label"
    ) == [(0,), (0,), (1,)]


def test_calibration_recovers_known_curve():
    raw_scores = np.random.default_rng(0).normal(size=20_000)
    curve = Calibration.fit(
        raw_scores,
        np.random.default_rng(1).random(len(raw_scores)) < sigmoid(3 * raw_scores - 1),
    )
    assert (curve.slope, curve.intercept) == pytest.approx((3, -1), abs=0.1)


@pytest.mark.parametrize(
    ("query", "label", "fold", "least_accuracy"),
    [
        (queries.quality_scores, "quality", (1, 3), 0.98),
        (queries.toxicity_scores, "toxic", (2, 4), 0.94),
    ],
)
def test_held_out_accuracy_on_sample_corpus(
    spark, sample_dir, tmp_path, query, label, fold, least_accuracy
):
    actual = collect_sorted_rows(query(spark, sample_dir))
    labels_df = read_table(spark, sample_dir, "labels")
    true_labels = dict(collect_sorted_rows(labels_df, "doc_id", label))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % fold[1] == fold[0])
        for doc_id, held_out, *_ in actual
    )
    held_out_predictions = {
        doc_id: predicted
        for doc_id, held_out, _, predicted in actual
        if held_out and doc_id in true_labels
    }
    assert (
        np.mean(
            [
                predicted == true_labels[doc_id]
                for doc_id, predicted in held_out_predictions.items()
            ]
        )
        >= least_accuracy
    )

    flipped_label = F.when(
        F.col("doc_id").isin(*held_out_predictions), 1 - F.col(label)
    ).otherwise(F.col(label))
    labels_df.withColumn(label, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_sorted_rows(query(spark, str(tmp_path))) == actual
