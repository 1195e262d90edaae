"""Spot signatures and their clusters match a reference implementation, without running Python on the executors."""

import pytest
import regex
from pyspark.sql import functions as F

from curbtally.llm.spotsigs import (
    ANCHORS,
    STOP_WORDS,
    fingerprint,
    fingerprint_classes,
    likeness,
    spot_signatures,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    documents,
    edited,
    prose,
)
from tests.support import get_final_plan, collect_sorted_rows

BASE_TEXT = prose(0, 300)
TEXTS = [
    *EDGE_CASE_TEXTS,
    prose(1, 20_000),
    "ends in the",
    *(edited(BASE_TEXT, n % 12, n) for n in range(40)),
]


def plain_signatures(text, chain_length=3, distance=1):
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    stop_words = {*ANCHORS, *STOP_WORDS}

    def build_chain(i, skip_words):
        following = [word for word in words[i + 1 : i + 200] if word not in skip_words]
        return words[i], *following[distance - 1 :: distance][:chain_length]

    anchored = {
        build_chain(i, stop_words) for i, word in enumerate(words) if word in ANCHORS
    }
    fallback = {
        build_chain(i, ())
        for i in range(len(words))
        if set(words[max(0, i - 12) : i + 13]).isdisjoint(ANCHORS)
    }
    return anchored | fallback or {text or ""}


@pytest.mark.parametrize("options", [{}, {"chain_length": 2, "distance": 2}])
def test_signature_counts_and_jaccard_similarity_match_reference(spark, options):
    signatures_df = documents(spark, TEXTS).select(
        "doc_id",
        spot_signatures(**options).alias("own"),
        spot_signatures(F.lit(BASE_TEXT), **options).alias("base"),
    )
    base, *signature_sets = (
        plain_signatures(text, **options) for text in (BASE_TEXT, *TEXTS)
    )
    expected = [
        (n, len(sigs), len(sigs & base) / len(sigs | base))
        for n, sigs in enumerate(signature_sets)
    ]
    assert (
        collect_sorted_rows(
            signatures_df, "doc_id", F.size("own"), likeness("own", "base")
        )
        == expected
    )


def test_fingerprint_ignores_boilerplate_case_and_punctuation(spark):
    texts = [
        BASE_TEXT,
        f"Home | News | Contact\n{BASE_TEXT.upper().replace(',', ';')}",
        prose(1),
        None,
        "",
    ]
    result_df = documents(spark, texts).select("doc_id", fingerprint(spot_signatures()))
    base, with_boilerplate, other, null, empty = (
        value for _, value in collect_sorted_rows(result_df)
    )
    assert base == with_boilerplate != other and null == empty != ""
    assert not regex.search("Python|Arrow|Pandas", get_final_plan(result_df))


def test_edited_texts_stay_similar_with_few_or_no_anchors(spark):
    clauses = [f"the red{n} fox{n} ran{n}" for n in range(5)]
    items = [f"item{n}" for n in range(100)]
    pairs = [
        (clauses[:4], clauses),
        (items, items[:80] + clauses),
        (items + clauses, items[::-1] + clauses),
    ]
    df = spark.createDataFrame(
        [(n, *map(" ".join, pair)) for n, pair in enumerate(pairs)], ["n", "a", "b"]
    )
    actual = collect_sorted_rows(
        df, "n", likeness(spot_signatures("a"), spot_signatures("b"))
    )
    four_anchors, no_anchors, shared_suffix_only = (value for _, value in actual)
    assert four_anchors == 0.8 and no_anchors > 0.6 and shared_suffix_only < 0.1


def test_length_filter_prunes_pairs_below_threshold(spark):
    short, long = F.lit([1, 2]), F.lit([1, 2, 3, 4])
    assert collect_sorted_rows(
        spark.range(1), likeness(short, long, 0.5), likeness(short, long, 0.6)
    ) == [(0.5, 0.0)]


def test_clusters_match_brute_force(spark, at_either_size):
    actual = collect_sorted_rows(
        fingerprint_classes(documents(spark, TEXTS)), "doc_id", "class_id"
    )
    assert actual == list(
        enumerate(brute_force_components(map(plain_signatures, TEXTS), 0.8))
    )


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    df = documents(
        spark, [BASE_TEXT, BASE_TEXT, BASE_TEXT, "other"], ids=[None, 5, 5, None]
    )
    assert collect_sorted_rows(fingerprint_classes(df)) == [
        (None, None, 1),
        (None, 5, 3),
        (5, 5, 3),
        (5, 5, 3),
    ]
    assert fingerprint_classes(documents(spark, [])).collect() == []
