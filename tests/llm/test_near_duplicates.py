"""Tests that DartMinHash estimates weighted Jaccard similarity and near-duplicate clusters match brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from curbtally.llm import linking, queries
from curbtally.llm.dart_minhash import dart_minhash
from curbtally.llm.linking import EquivalenceClasses, link_similar
from curbtally.llm.near_duplicates import NearDuplicates
from curbtally.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    edited,
    prose,
)
from tests.support import collect_sorted_rows


def shingle_set(text):
    """Return the five-word shingles of ``text``, each paired with its occurrence index."""
    words = (text or "").lower().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )
    return {(shingle, n) for shingle, count in counts.items() for n in range(count)}


@pytest.mark.parametrize("scale", [0.001, 1, 1000])
def test_signatures_estimate_weighted_jaccard_similarity(scale):
    rng = np.random.default_rng(1)
    left_weights, right_weights = (
        scale * rng.exponential(size=(2, 60)) * (rng.random((2, 60)) < 0.9)
    )
    elements = np.tile(np.arange(60, dtype=np.uint64), 2)
    offsets = np.array([0, 60, 60, 120])
    signatures = dart_minhash(
        elements, np.concatenate([left_weights, right_weights]), offsets, 4000
    )
    similarity = (
        np.minimum(left_weights, right_weights).sum()
        / np.maximum(left_weights, right_weights).sum()
    )
    assert (signatures[0] == signatures[2]).mean() == pytest.approx(
        similarity, abs=0.025
    )
    assert signatures[0].all() and not signatures[1].any()


def test_clusters_match_brute_force_on_edge_case_and_borderline_texts(
    spark, at_either_size
):
    base_text = prose(0, 200)
    passage = prose(1, 100)
    long_text = prose(2, 25_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        edited(long_text, 300, 0),
        long_text[: len(long_text) // 2] + prose(3, 12_000),
        base_text.upper(),
    ]
    texts += [edited(base_text, 1 + n % 7, n) for n in range(60)] + [
        f"{passage} {prose(n, n % 30 + 2)}" for n in range(60)
    ]
    texts += ["la " * 100, "la " * 90, "la " * 30]
    actual = collect_sorted_rows(
        NearDuplicates().classes(documents(spark, texts)), "doc_id", "class_id"
    )
    assert actual == list(
        enumerate(brute_force_components(map(shingle_set, texts), 0.8))
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    first, second = prose(1), prose(2)
    texts = [
        first,
        edited(first, 1, 0),
        second,
        second,
        "alone",
        None,
        "",
        "no id",
        "no id",
        first,
    ]
    df = documents(spark, texts, ids=[7, 3, 4, 4, 4, 8, 9, None, None, None])
    deduplicated_df = NearDuplicates().keep_one(df)
    assert deduplicated_df.columns == df.columns
    expected = {(3, texts[1]), (4, second), (4, "alone"), (8, None), (None, "no id")}
    assert set(collect_sorted_rows(deduplicated_df, "doc_id", "text")) == expected
    assert (
        collect_sorted_rows(deduplicated_df, "label", "item")
        == [("extra", "extra")] * 5
    )


def test_deduplication_handles_empty_input(spark):
    assert NearDuplicates().keep_one(documents(spark, [])).collect() == []


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    texts = [
        text
        for _, text in collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    ]
    expected = brute_force_components(map(shingle_set, texts), 0.8)
    cluster_sizes = Counter(expected)
    result_df = queries.near_duplicate_classes(spark, sample_dir)
    assert collect_sorted_rows(result_df) == [
        (doc_id, label, cluster_sizes[label]) for doc_id, label in enumerate(expected)
    ]


def get_cluster_labels(spark, sets, threshold):
    df = spark.createDataFrame(
        list(enumerate(map(sorted, sets))), "item bigint, elements array<bigint>"
    )
    min_item_by_label = {}
    labels = collect_sorted_rows(link_similar(df, threshold).label(df), "item", "label")
    return [min_item_by_label.setdefault(label, item) for item, label in labels]


@pytest.mark.parametrize("threshold", [0.45, 0.6])
def test_exact_search_finds_all_links_in_large_buckets(spark, threshold):
    rng = random.Random(5)
    sets = [set(rng.sample(range(36), rng.randint(1, 12))) for _ in range(250)]
    assert get_cluster_labels(spark, sets, threshold) == brute_force_components(
        sets, threshold
    )


def test_large_near_duplicate_cluster_needs_few_comparisons_per_member(
    spark, monkeypatch
):
    pair_counts = []
    original_similar_pairs = linking.similar_pairs

    def similar_pairs_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_similar_pairs(pairs, *args)

    monkeypatch.setattr(linking, "similar_pairs", similar_pairs_spy)
    near_duplicates = [
        {*range(60), 1000 + n} - set(removed)
        for n, removed in enumerate(combinations(range(60), 2))
    ]
    partial_overlaps = [
        {*range(100, 140), *range(10_000 + 20 * n, 10_020 + 20 * n)}
        for n in range(1000)
    ]
    assert (
        len(set(get_cluster_labels(spark, near_duplicates + partial_overlaps, 0.8)))
        == 1001
    )
    assert sum(pair_counts) < 20 * len(near_duplicates)


def test_long_chain_forms_one_cluster(spark):
    clusters = EquivalenceClasses().joined(spark.range(200).selectExpr("id", "id + 1"))
    assert (
        clusters.label(spark.range(203).toDF("item")).select("label").distinct().count()
        == 3
    )
