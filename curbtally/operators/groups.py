"""Skew-resistant alternatives to window functions, for groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curbtally.operators.materialize import checkpoint, get_shuffle_partitions

# Number of low bits in which monotonically_increasing_id() stores the row index within a partition.
_ROW_INDEX_BITS = 33


class MergeableAggregate(NamedTuple):
    """An aggregate function paired with a function that merges two partial results. Nulls are ignored."""

    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    value: Column | str


def sum_aggregate(value: Column | str) -> MergeableAggregate:
    """Return a `MergeableAggregate` for the sum of ``value``."""
    return MergeableAggregate(
        F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b), value
    )


def least(value: Column | str) -> MergeableAggregate:
    """Return a `MergeableAggregate` for the minimum of ``value``."""
    return MergeableAggregate(F.min, F.least, value)


def max_aggregate(value: Column | str) -> MergeableAggregate:
    """Return a `MergeableAggregate` for the maximum of ``value``."""
    return MergeableAggregate(F.max, F.greatest, value)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_by: str, **totals: MergeableAggregate
) -> DataFrame:
    """Add group-level aggregates to every row.

    Groups are salted by ``salt_by``, a column that varies within each group, so only a group's partial aggregates
    are shuffled to a single task. ``df`` is read twice, and its keys must not be null.
    """
    salted_df = df.withColumn(
        "_salt",
        F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df.sparkSession))),
    )
    partials_df = salted_df.groupBy(*keys, "_salt").agg(*_partial_aggregates(totals))
    group_window = Window.partitionBy(*keys)
    totals_df = partials_df.withColumns(
        {name: agg.aggregate(name).over(group_window) for name, agg in totals.items()}
    )
    return salted_df.join(totals_df, [*keys, "_salt"]).select(*df.columns, *totals)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: Mapping[str, MergeableAggregate],
    after: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add running aggregates over the rows ``before`` and ``after`` each row in its group.

    Rows are range-partitioned into partitions of similar size, regardless of group size. Windows run within each
    partition, and partial aggregates carry over when a group spans several partitions. Rows that tie on ``order_by``
    stay in one partition, and keys must not be null. ``df`` is read an extra time to sample the range boundaries.
    """
    aggregates = {**before, **(after or {})}

    def build_window(
        name: str, partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> WindowSpec:
        direction = F.asc if name in before else F.desc
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*map(direction, sort_cols))
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    slice_keys = [*keys, "_slice"]
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    carryover_cols = {
        f"_carried_{name}": agg.aggregate(name).over(
            build_window(name, keys, ["_slice"])
        )
        for name, agg in aggregates.items()
    }
    # Only a partition's first and last groups can cross its boundaries, so at most two rows each are broadcast.
    carryover_df = (
        partitioned_df.groupBy(*slice_keys)
        .agg(*_partial_aggregates(aggregates))
        .withColumns(carryover_cols)
        .filter(" OR ".join(f"`{name}` IS NOT NULL" for name in carryover_cols))
        .select(*slice_keys, *carryover_cols)
    )
    running_cols = (
        agg.combine(
            F.col(f"_carried_{name}"),
            agg.aggregate(agg.value).over(build_window(name, slice_keys, order_by)),
        ).alias(name)
        for name, agg in aggregates.items()
    )
    return partitioned_df.join(F.broadcast(carryover_df), slice_keys, "left").select(
        *df.columns, *running_cols
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add global 1-based row numbers using a distributed sort. Only per-partition row counts are collected."""
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_INDEX_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    first_row_number = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return sorted_df.withColumn(
        output_col, first_row_number + F.col("_id") % (1 << _ROW_INDEX_BITS)
    ).drop("_id")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their row number in a new ``place`` column.

    Spark applies the group limit within each partition before the shuffle, so no task receives an entire group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def _partial_aggregates(aggregates: Mapping[str, MergeableAggregate]) -> list[Column]:
    return [agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
