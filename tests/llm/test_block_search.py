"""Tests that block-max search matches brute force and prunes blocks by their score bounds."""

import math
from itertools import starmap
from operator import mul

import duckdb
import numpy as np
import pytest

from curbtally.llm import queries
from curbtally.llm.block_search import Shard, ShardSearch, quantise_vector, top_k
from tests.support import collect_sorted_rows


def vectors(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id bigint, vector array<bigint>"
    ).selectExpr("*", "'extra' AS score")


def brute_force_top_k(query_vectors, candidates, k):
    def rank_candidates(query_id, query):
        scores = (
            (-sum(starmap(mul, zip(query, vector))), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        )
        return [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]

    return [
        row
        for query in sorted(query_vectors.items())
        for row in rank_candidates(*query)
    ]


def test_top_k_handles_signed_vectors_with_many_ties(spark, at_either_size):
    rows = dict(enumerate(np.random.default_rng(0).integers(-2, 3, (600, 4)).tolist()))
    rows |= {vec_id: [1, 1, -1, 0] for vec_id in range(0, 600, 3)}
    query_vectors = {
        vec_id: vector for vec_id, vector in rows.items() if vec_id % 20 == 0
    }
    result_df = top_k(
        vectors(spark, query_vectors.items()),
        vectors(spark, rows.items()),
        5,
        block_size=4,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(query_vectors, rows, 5)


def test_top_k_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_vectors = {-4: [], 1: [3], 2: [1, 2, 3], 3: [-1, 5]}
    df = vectors(
        spark,
        [
            *valid_vectors.items(),
            (None, [9]),
            (5, None),
            (6, [1, None]),
            (3, [-1, 5]),
            (3, [7, 7]),
        ],
    )
    assert collect_sorted_rows(top_k(df, df, 5)) == brute_force_top_k(
        valid_vectors, valid_vectors, 5
    )
    assert (
        top_k(df, df.limit(0), 5).collect() == top_k(df.limit(0), df, 5).collect() == []
    )


def test_large_scores_are_exact_up_to_int64_max(spark):
    candidates = vectors(spark, [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**62, 0])])
    result_df = top_k(vectors(spark, [(0, [2**30, 1])]), candidates, 3)
    assert collect_sorted_rows(result_df) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, 2**60 + 2),
        (0, 3, 1, 2**60 + 1),
    ]


def test_quantisation_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = enumerate([[0.5, -0.001], None, [None], [math.nan], [1.0, -math.inf], []])
    df = spark.createDataFrame(list(rows), "n int, embedding array<float>")
    assert [
        row[1]
        for row in collect_sorted_rows(df, "n", quantise_vector("embedding", 256))
    ] == [[128, -1], *[None] * 4, []]


def test_search_prunes_unrelated_blocks():
    matrix = np.random.default_rng(0).integers(1, 99, (2000, 200))
    matrix *= np.arange(2000)[:, None] // 100 == np.arange(200) // 10
    search = ShardSearch(
        Shard.of(np.arange(2000), matrix, 16),
        Shard.of(-1 - np.arange(20), matrix[::100], 16),
        5,
    )
    assert (search.scores == np.sort(matrix[::100] @ matrix.T)[:, :-6:-1]).all()
    assert search.blocks_scored < 0.1 * 20 * 125


def test_k_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        top_k(vectors(spark, []), vectors(spark, []), 0)


def test_nearest_embeddings_match_reference_sql_on_sample_data(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS SELECT * FROM '{sample_dir}/embeddings.parquet'"
        )
        expected = sorted(connection.execute(queries.NEAREST_EMBEDDINGS_SQL).fetchall())
    assert (
        collect_sorted_rows(queries.nearest_embeddings(spark, sample_dir)) == expected
    )
