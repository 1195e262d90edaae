"""Exact top-k search by inner product with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Candidates are partitioned into small blocks of adjacent ids. Each block stores the maximum and minimum of every term
and a forward index of its vectors. A query's upper bound for a block is the sum of each term's maximum contribution.
Blocks are scored in descending order of upper bound until a bound falls below the k-th best score.

Pruning effectiveness depends on the data: most blocks are skipped if vectors are sparse or similar vectors have nearby
ids, and almost none for dense vectors in random order. The result is exact either way.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbtally.llm.arrays import expand_counts, from_lists
from curbtally.llm.tasks import map_partitions
from curbtally.operators.groups import top_per_group
from curbtally.operators.materialize import (
    checkpoint_with_metrics,
    get_shuffle_partitions,
)

_QUERIES_PER_TASK = 4096
_QUERY_SHARDS_PER_CELL = 64
_CELLS_PER_TASK = 4
_SCORE_RANGE = np.iinfo(np.int64)


def quantise_vector(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    all_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, *, block_size: int = 32
) -> DataFrame:
    """Return up to ``k`` best candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the smaller id, and
    a query never matches its own id. Rows with a null id, vector or component are dropped, and duplicate ids keep the
    lexicographically smallest vector. Shorter vectors are zero-padded, and scores are clamped to the int64 range.

    Both inputs are packed into shards of bounded size and joined on a grid whose cell count is on the order of the
    task count. Each shard is replicated once per grid row or column, and nothing is broadcast or collected.
    """
    if min(k, block_size) < 1:
        raise ValueError("k and the block size must be positive.")
    queries, query_metrics = checkpoint_with_metrics(
        _deduplicate_by_id(_drop_invalid_vectors(queries)), rows=F.count("*")
    )
    query_shards, num_query_shards = _build_shards(
        queries.repartition(query_metrics["rows"] // _QUERIES_PER_TASK + 1), block_size
    )
    sorted_candidates = _deduplicate_by_id(
        _drop_invalid_vectors(candidates).repartitionByRange("vec_id")
    ).sortWithinPartitions("vec_id")
    index_shards, num_index_shards = _build_shards(sorted_candidates, block_size)

    num_partitions = get_shuffle_partitions(index_shards.sparkSession)
    balanced_rows = round(
        math.sqrt(
            _CELLS_PER_TASK
            * num_partitions
            * num_query_shards
            / max(1, num_index_shards)
        )
    )
    grid_rows = max(
        min(balanced_rows, num_query_shards),
        num_query_shards // _QUERY_SHARDS_PER_CELL + 1,
    )
    grid_cols = math.ceil(_CELLS_PER_TASK * num_partitions / grid_rows)
    index_shards = index_shards.selectExpr(
        f"pmod(lot, {grid_cols}) AS x",
        f"explode(sequence(0L, {grid_rows - 1})) AS y",
        "shard AS index",
    )
    query_shards = query_shards.selectExpr(
        f"explode(sequence(0L, {grid_cols - 1})) AS x",
        f"pmod(lot, {grid_rows}) AS y",
        "shard",
    )
    tiles = index_shards.repartition(num_partitions, "x", "y").join(
        query_shards.repartition(num_partitions, "x", "y").hint("merge"), ["x", "y"]
    )

    local_top_k = map_partitions(
        tiles,
        partial(_search_tiles, k=k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    global_top_k = top_per_group(
        local_top_k, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return global_top_k.select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score"
    )


class Shard(NamedTuple):
    """A batch of vectors with their ids, block start offsets, and each block's maximum and minimum per term."""

    ids: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    highest: np.ndarray
    lowest: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, block_size: int) -> Shard:
        vectors = vectors.astype(
            np.min_scalar_type(min(vectors.min(initial=0), ~vectors.max(initial=0)))
        )
        starts = np.arange(0, len(ids), block_size)
        return cls(
            ids,
            vectors,
            starts,
            np.maximum.reduceat(vectors, starts),
            np.minimum.reduceat(vectors, starts),
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()


class ShardSearch:
    """Finds the top ``k`` ``scores`` and ``ids`` per query within one index shard. Unused slots score -inf."""

    def __init__(self, index: Shard, queries: Shard, k: int):
        self._index, self._query_ids = index, queries.ids
        self._terms = min(index.vectors.shape[1], queries.vectors.shape[1])
        max_product = math.prod(
            np.abs(shard.vectors, dtype=float).max(initial=0)
            for shard in (index, queries)
        )
        # Doubles multiply fastest, and they are exact as long as no sum can reach 2**53.
        self._number = float if max_product * self._terms < 2**52 else object
        self._queries = self._exact(queries.vectors)
        self.scores = np.full((len(queries.ids), k), -math.inf, self._number)
        self.ids = np.zeros(self.scores.shape, np.int64)
        self.blocks_scored = 0
        self._run()

    def _run(self) -> None:
        """Score each query's blocks by descending bound, in rounds that batch queries into one matmul per block."""
        index, queries = self._index, self._queries
        upper_bounds = np.maximum(queries, 0) @ self._exact(index.highest).T
        upper_bounds = self._in_range(
            upper_bounds + np.minimum(queries, 0) @ self._exact(index.lowest).T
        )
        block_ranks = np.argsort(np.argsort(-upper_bounds, axis=1), axis=1)
        block_rounds = np.frexp(block_ranks.T)[1]
        blocks = list(
            zip(
                np.split(index.ids, index.starts[1:]),
                np.split(index.vectors, index.starts[1:]),
            )
        )
        for round_index in range(block_rounds.max() + 1):
            needs_scoring = (block_rounds == round_index) & (
                upper_bounds.T >= self.scores[:, -1]
            )
            if not needs_scoring.any():
                return
            for block in np.flatnonzero(needs_scoring.any(axis=1)):
                self._score(np.flatnonzero(needs_scoring[block]), *blocks[block])

    def _score(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        self.blocks_scored += len(query_indices)
        scores = self._in_range(self._queries[query_indices] @ self._exact(vectors).T)
        scores[self._query_ids[query_indices, None] == ids] = -math.inf
        can_improve = scores.max(axis=1) >= self.scores[query_indices, -1]
        query_indices = query_indices[can_improve]
        scores = np.hstack([self.scores[query_indices], scores[can_improve]])
        ids = np.hstack(
            [self.ids[query_indices], np.tile(ids, (len(query_indices), 1))]
        )
        top_indices = (
            np.arange(len(query_indices))[:, None],
            np.lexsort((ids, -scores))[:, : self.scores.shape[1]],
        )
        self.scores[query_indices], self.ids[query_indices] = (
            scores[top_indices],
            ids[top_indices],
        )

    def _exact(self, vectors: np.ndarray) -> np.ndarray:
        return vectors[:, : self._terms].astype(self._number)

    def _in_range(self, scores: np.ndarray) -> np.ndarray:
        return (
            scores
            if self._number is float
            else np.clip(scores, _SCORE_RANGE.min, _SCORE_RANGE.max)
        )


def _drop_invalid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return vectors.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _build_shards(vectors: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    """Return one checkpointed ``shard`` per record batch, with its partitioning hash ``lot``, and the shard count."""

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, offsets = from_lists(batch["vector"])
            matrix = np.zeros((len(batch), np.diff(offsets).max()), np.int64)
            matrix[expand_counts(np.diff(offsets))] = values
            yield pa.record_batch(
                {
                    "shard": [
                        Shard.of(
                            batch["vec_id"].to_numpy(), matrix, block_size
                        ).to_bytes()
                    ]
                }
            )

    shards = map_partitions(vectors, serialize_batches, "shard binary").withColumn(
        "lot", F.xxhash64("shard")
    )
    shards, metrics = checkpoint_with_metrics(shards, shards=F.count("*"))
    return shards, metrics["shards"]


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for tile in (tile for batch in batches for tile in batch.to_pylist()):
        queries = Shard.from_bytes(tile["shard"])
        search = ShardSearch(Shard.from_bytes(tile["index"]), queries, k)
        hits = np.nonzero(search.scores > -math.inf)
        scores = search.scores[hits].astype(np.int64)
        yield pa.record_batch(
            {
                "query_id": queries.ids[hits[0]],
                "vec_id": search.ids[hits],
                "score": scores,
            }
        )
