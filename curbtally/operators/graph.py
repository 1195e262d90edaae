"""Connected components and shortest paths."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbtally.operators.materialize import (
    checkpoint,
    prepare_lookup_side,
    checkpoint_with_metrics,
)

ROWS_PER_TASK_SETTING = "spark.curbtally.componentRowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

_HOPS_PER_CHECKPOINT = 10
_MAX_PASSES = 100


def connected_components(
    memberships: DataFrame, item_col: str, keys: Sequence[str]
) -> DataFrame:
    """Compute the connected components of items linked by shared keys.

    Returns each distinct ``item_col`` value (a bigint) with its ``component``, identified by one of its members.

    Rows are range-partitioned by key into fixed-size partitions, splitting hot keys if needed. Each task computes
    the local components of its partition. Items in more than one local component form a smaller instance of the same
    problem for the next pass. Local components are labelled by a random member, so the problem shrinks geometrically
    regardless of graph diameter. With locality-preserving keys, such as coordinates, two or three passes suffice.
    """
    rows_per_task = int(
        memberships.sparkSession.conf.get(
            ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)
        )
    )
    pending = memberships.select(*keys, F.col(item_col).alias("item"))
    parents: list[DataFrame] = []
    for _ in range(_MAX_PASSES):
        pending, metrics = checkpoint_with_metrics(pending, rows=F.count("*"))
        num_partitions = max(1, math.ceil(metrics["rows"] / rows_per_task))
        merged = checkpoint(
            _merge_within_slices(pending, num_partitions, seed=len(parents))
        )
        if num_partitions == 1:
            break
        local_components = checkpoint(_collect_pieces_per_item(merged))
        parents.append(
            local_components.select("item", F.array_min("pieces").alias("piece"))
        )
        pending = local_components.filter(F.size("pieces") > 1).selectExpr(
            "item AS shared", "explode(pieces) AS item"
        )
    else:
        raise RuntimeError(f"Components do not settle. Raise {ROWS_PER_TASK_SETTING}.")

    labels = reduce(
        _propagate_labels,
        reversed(parents),
        merged.filter("is_first").select("item", "piece"),
    )
    return labels.toDF(item_col, "component")


def nearest_source(edges: DataFrame, sources: DataFrame, max_hops: int) -> DataFrame:
    """Find each node's nearest source using multi-source breadth-first search.

    ``edges`` has undirected edges between ``a`` and ``b``; ``sources`` has ``node`` and its label ``source``. Returns
    each ``node`` within ``max_hops`` with its minimum ``hops`` and the smallest ``source`` at that distance.
    """
    directed_edges = edges.filter("a != b").selectExpr(
        "stack(2, a, b, b, a) AS (origin, neighbour)"
    )
    adjacency = prepare_lookup_side(directed_edges.distinct())
    visited = sources.groupBy("node").agg(
        F.lit(0).alias("hops"), F.min("source").alias("source")
    )
    for depth in range(max_hops):
        if depth and depth % _HOPS_PER_CHECKPOINT == 0:
            visited = checkpoint(visited)
        visited = _expand_frontier(visited, adjacency, depth)
    return visited


def _expand_frontier(visited: DataFrame, adjacency: DataFrame, depth: int) -> DataFrame:
    """Add the neighbours of the nodes at ``depth`` to the visited set.

    ``visited`` is read only once, so hops chain into one plan in which ``adjacency`` is shuffled or broadcast once.
    """
    source_expr = (
        f"coalesce(min(source) FILTER (WHERE hops <= {depth}), min(source)) AS source"
    )
    return (
        visited.join(adjacency, F.expr(f"node = origin AND hops = {depth}"), "left")
        .selectExpr(
            "stack(2, node, hops, neighbour, hops + 1) AS (node, hops)", "source"
        )
        .filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.min("hops").alias("hops"), F.expr(source_expr))
    )


def _merge_within_slices(df: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    """Label each row with its partition-local component (``piece``).

    Each partition keeps only the first row per item (``is_first``) and its two boundary rows (``at_cut``).
    """
    keys = df.drop("item").columns
    partitioned = df.repartitionByRange(
        num_partitions, *keys, "item"
    ).sortWithinPartitions(*keys)
    schema = df.selectExpr(
        "*", "item AS piece", "true AS is_first", "true AS at_cut"
    ).schema.toNullable()
    return partitioned.withColumn("lot", F.xxhash64("item", F.lit(seed))).mapInArrow(
        _make_slice_merger(keys), schema
    )


def _make_slice_merger(
    keys: Sequence[str],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    # Nested functions are pickled by value, so the executors do not need this package installed.
    def merge_partition(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        items, first_rows, row_to_node = np.unique(
            table["item"].to_numpy(), return_index=True, return_inverse=True
        )
        hash_order = np.argsort(table["lot"].to_numpy()[first_rows])
        row_to_node = np.argsort(hash_order)[row_to_node]
        same_key = np.logical_and.reduce(
            [key[1:] == key[:-1] for key in (table[name].to_numpy() for name in keys)]
        )
        left = row_to_node[:-1][same_key]
        right = row_to_node[1:][same_key]

        root = np.arange(len(items))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root != root[root]).any():
                root = root[root]

        is_first, is_boundary = np.zeros((2, len(table)), dtype=bool)
        is_first[first_rows] = is_boundary[[0, -1]] = True
        new_columns = {
            "piece": items[hash_order[root[row_to_node]]],
            "is_first": is_first,
            "at_cut": is_boundary,
        }
        merged = pa.table(
            {**{name: table[name] for name in (*keys, "item")}, **new_columns}
        )
        yield from merged.filter(is_first | is_boundary).to_batches()

    return merge_partition


def _collect_pieces_per_item(merged: DataFrame) -> DataFrame:
    """Collect the local components (``pieces``) each item links: at most a few per partition, for any number of keys."""
    key_window = Window.partitionBy(
        *merged.drop("item", "piece", "is_first", "at_cut").columns
    )
    boundary_links = merged.filter("at_cut").select(
        "item", F.min("piece").over(key_window).alias("piece")
    )
    links = merged.select("item", "piece").unionByName(boundary_links)
    return links.groupBy("item").agg(F.collect_set("piece").alias("pieces"))


def _propagate_labels(labels: DataFrame, parents: DataFrame) -> DataFrame:
    """Assign each item the label of its local component. Components that were not merged further keep their own id."""
    labelled = parents.join(
        prepare_lookup_side(labels.toDF("piece", "label")), "piece", "left"
    )
    return labelled.select("item", F.coalesce("label", "piece").alias("piece"))
