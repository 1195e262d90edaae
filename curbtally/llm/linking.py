"""Cluster sets into connected components by Jaccard similarity, avoiding all-pairs comparison within a group.

Only DataFrame operations are used. A set is an ``item`` (a bigint) with its distinct ``elements`` (bigints).
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbtally.operators.lookups import HotKeys, Lookup, lookup_join
from curbtally.operators.materialize import checkpoint, observe, materialize_as_parquet

_FIRST_PIVOTS, _PIVOT_GROWTH = 4, 16
_TIEBREAK_BITS = 40
_ROWS_PER_TASK = 100_000
# Tolerance so that floating-point error does not exclude values exactly on a bound.
_EPSILON = 1e-6


def jaccard(first: Column | str, second: Column | str) -> Column:
    """Return the Jaccard similarity of two arrays of distinct values. At least one must be non-empty."""
    union_size = F.size(F.array_union(first, second))
    return (F.size(first) + F.size(second) - union_size) / union_size


@dataclass(frozen=True)
class EquivalenceClasses:
    """Maps each linked ``item`` to its class ``label``. Unlinked items use their own id as the label."""

    known: Lookup | None = None

    def label(self, rows: DataFrame) -> DataFrame:
        """Add the ``label`` of each row's ``item``."""
        rows = rows.withColumn("label", F.col("item"))
        return _remap_values(rows, "label", self.known) if self.known else rows

    def joined(self, edges: DataFrame) -> EquivalenceClasses:
        """Return the classes after merging those connected by ``edges``, which are pairs of labels.

        Each iteration replaces every label with the lowest-hash label among itself and its neighbours, until no edge
        connects different labels. The hash is reseeded every two iterations: that is enough to collapse a star of
        any size, and it shrinks a chain geometrically.
        """
        edges, edge_count = _materialize_and_count(edges.toDF("a", "b").distinct())
        if not edge_count:
            return self
        vertices = edges.selectExpr("explode(array(a, b)) AS old", "NULL AS new")
        vertices = (
            vertices.union(self.known.table) if self.known else vertices
        ).groupBy("old")
        # Store vertices alongside the edges, with their label in ``a`` and a null ``b``, so one pass relabels both.
        vertices = vertices.agg(F.coalesce(F.max("new"), "old").alias("a"))
        graph, _ = _materialize_and_count(
            vertices.unionByName(edges, allowMissingColumns=True)
        )
        for iteration in count():
            neighbours = graph.filter("b IS NOT NULL").selectExpr(
                "stack(4, a, a, a, b, b, a, b, b) AS (old, new)"
            )
            new_label = F.min_by("new", F.xxhash64("new", F.lit(iteration // 2))).alias(
                "new"
            )
            label_map = Lookup.of(neighbours.groupBy("old").agg(new_label))
            relabelled = _remap_values(
                _remap_values(graph, "a", label_map), "b", label_map
            ).filter("a IS DISTINCT FROM b")
            graph, remaining_edges = _materialize_and_count(relabelled, "b")
            if not remaining_edges:
                return EquivalenceClasses(
                    Lookup.of(graph.selectExpr("old", "a AS new"))
                )


def similar_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return the ``pairs`` whose ``item`` and ``pivot`` sets have a Jaccard similarity of at least ``threshold``."""
    pairs, _ = _materialize_and_count(pairs)
    paired_items = pairs.selectExpr("explode(array(item, pivot)) AS item").distinct()
    item_sets = _non_broadcast_lookup(lookup_join(sets, paired_items, ["item"], "semi"))
    pivot_sets = Lookup(item_sets.table.toDF("pivot", "pivot_elements"), item_sets.size)
    joined = pivot_sets.join(
        item_sets.join(pairs, ["item"], "inner", None),
        ["pivot"],
        "inner",
        HotKeys(pairs, ["pivot"]),
    )
    return joined.filter(jaccard("elements", "pivot_elements") >= threshold).select(
        pairs.columns
    )


def link_similar(
    sets: DataFrame,
    threshold: float,
    classes: EquivalenceClasses = EquivalenceClasses(),
) -> EquivalenceClasses:
    """Merge the ``classes`` of every pair of sets whose similarity meets the threshold, with no false negatives.

    Similar sets share a bucket in `_build_prefix_index`. Each pass picks a few pivots per bucket, compares them with
    the members of other classes and removes them. A bucket is dropped once it holds only one class, so a group of
    near-duplicates needs only a few comparisons per member. The pivot count grows with each pass, so only members
    that repeatedly pass all filters but fail verification are compared with all others.
    """
    entries = _materialize_and_count(_build_prefix_index(sets, threshold))[0]
    num_pivots = _FIRST_PIVOTS
    while True:
        entries, active_count = _materialize_and_count(
            _select_active_entries(classes.label(entries), num_pivots)
        )
        if not active_count:
            return classes
        pivots = entries.filter("is_pivot").selectExpr(
            "bucket",
            "item AS pivot",
            "label AS pivot_label",
            "size AS pivot_size",
            "reach AS pivot_reach",
        )
        pairs = (
            lookup_join(entries, pivots, ["bucket"])
            .filter(
                "label != pivot_label AND size <= pivot_reach AND pivot_size <= reach"
            )
            .filter("NOT is_pivot OR item < pivot")
            .select("item", "pivot", "label", "pivot_label")
        )
        classes = classes.joined(
            similar_pairs(pairs.distinct(), sets, threshold).select(
                "label", "pivot_label"
            )
        )
        entries = entries.filter("NOT is_pivot").drop("is_pivot")
        num_pivots = num_pivots * _PIVOT_GROWTH


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Index each set by its rarest elements and its size, returning ``bucket``, ``item``, ``size`` and ``reach``.

    Two sets have nothing in common before their rarest shared element, which bounds their overlap. ``reach`` is the
    maximum size of a set that could still meet the threshold; elements with too small a reach are not indexed.
    Sizes are partitioned by powers of a ratio that no two similar sets exceed, so a set is indexed in its own
    partition and, if its reach extends that far, in the next.
    """
    postings = sets.select(
        "item", F.size("elements").alias("size"), F.explode("elements").alias("element")
    )
    frequencies = _non_broadcast_lookup(
        postings.groupBy("element").count().filter("count > 1")
    )
    shared_postings = frequencies.join(
        postings, ["element"], "inner", HotKeys(postings, ["element"])
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "element")))[
        "element"
    ].alias("shared")
    ordered = shared_postings.groupBy("item", "size").agg(rarest_first)
    entries = ordered.selectExpr(
        "item",
        "size",
        "size(shared) AS overlap",
        "posexplode(shared) AS (skipped, element)",
    )

    size = F.col("size")
    overlap = F.col("overlap") - F.col("skipped")
    max_match_size = F.floor(overlap * (1 + 1 / threshold) - size + _EPSILON)
    entries = entries.filter(overlap >= threshold * size - _EPSILON).withColumn(
        "reach", max_match_size
    )
    first_bin, last_bin = (
        F.floor(F.log(max(2.0, 1 / threshold), n))
        for n in (size, F.greatest(size, "reach"))
    )
    entries = entries.withColumn(
        "partition", F.explode(F.sequence(first_bin, last_bin))
    )
    return entries.select(
        F.xxhash64("element", "partition").alias("bucket"), "item", "size", "reach"
    )


def _select_active_entries(entries: DataFrame, num_pivots: int) -> DataFrame:
    """Return the entries that could still link two classes, with an ``is_pivot`` flag.

    A bucket's pivots are the member with the highest reach-to-size ratio, plus a sample of about ``num_pivots``
    members from outside its largest class.
    """
    item_hash = F.pmod(F.xxhash64("item"), F.lit(1 << _TIEBREAK_BITS))
    priority = (
        F.shiftleft(F.floor(100 * F.col("reach") / F.col("size")), _TIEBREAK_BITS)
        + item_hash
    )
    class_stats = entries.groupBy("bucket", "label").agg(
        F.count("*").alias("members"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.max(priority).alias("most_promise"),
    )
    bucket_stats = class_stats.groupBy("bucket").agg(
        F.max_by("label", "members").alias("largest"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.min("least_size").alias("least_size"),
        F.max("most_reach").alias("most_reach"),
        F.max("most_promise").alias("most_promise"),
    )
    is_sampled = (F.col("label") != F.col("largest")) & (
        item_hash / (1 << _TIEBREAK_BITS) * F.col("outsiders") < num_pivots
    )
    return (
        lookup_join(
            entries,
            bucket_stats.filter("outsiders > 0 AND least_size <= most_reach"),
            ["bucket"],
        )
        .filter("least_size <= reach AND size <= most_reach")
        .select(
            *entries.columns,
            (is_sampled | (priority == F.col("most_promise"))).alias("is_pivot"),
        )
    )


def _materialize_and_count(df: DataFrame, counted: str = "*") -> tuple[DataFrame, int]:
    """Materialize ``df`` as Parquet, coalesce it by row count, and return it with the count of column ``counted``.

    A checkpoint would propagate join size estimates, which compound across iterations until query planning stalls.
    """
    observed, metrics = observe(df, rows=F.count("*"), counted=F.count(counted))
    return (
        materialize_as_parquet(observed).coalesce(
            metrics.get["rows"] // _ROWS_PER_TASK + 1
        ),
        metrics.get["counted"],
    )


def _non_broadcast_lookup(table: DataFrame) -> Lookup:
    """Build a lookup that is never broadcast, for tables that scale with corpus size, not just near-duplicate count."""
    return Lookup(checkpoint(table), sys.maxsize)


def _remap_values(rows: DataFrame, column: str, names: Lookup) -> DataFrame:
    """Map ``old`` values in ``column`` to ``new`` ones using ``names``, leaving unmatched values unchanged."""
    mapping = Lookup(names.table.toDF(column, "renamed"), names.size)
    joined = mapping.join(rows, [column], "left", HotKeys(rows, [column]))
    return joined.withColumn(column, F.coalesce("renamed", column)).drop("renamed")
