"""Point-in-range joins implemented as binned equi-joins.

Joining on the key alone and filtering on ``low <= position <= high`` compares all points and ranges of a key in a
single task. Instead, positions are binned into *cells* of 50 *slots*. Each range is indexed under the cells it
overlaps, with a bitmask of the slots it covers, and each point probes only its own cell. One side of a
hundred-block has 50 addresses, so a typical address range fills exactly one cell.

Slots come in several *widths* so that very wide ranges do not explode into millions of cells. The middle of a range
uses the widest slots that fit and its two edges use narrower ones, covering each position exactly once.

Positions must be between 0 and 2**62 - 1. Range bounds are inclusive, and an inverted range is empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbtally.operators.lookups import HighFanoutKeys, HotKeys, Lookup, lookup_join
from curbtally.operators.materialize import (
    checkpoint,
    fits_broadcast,
    checkpoint_with_metrics,
    estimate_row_bytes,
    repartition_evenly,
)

SLOTS_PER_CELL = 50
# Positions per slot. Each width is a multiple of the cell size at the previous width.
SLOT_WIDTHS = (1, 10**3, 10**7, 10**11, 10**15)
_POSITION_UPPER_BOUND = 10**19


class _RangeIndex:
    """Checkpointed index cells, with the measured size in bytes for each slot width in use."""

    def __init__(self, cells_df: DataFrame, keys: Sequence[str]):
        row_bytes = estimate_row_bytes(cells_df.schema)
        size_metrics = {
            str(width): F.sum(F.when(F.expr(f"_width = {width}"), row_bytes))
            for width in SLOT_WIDTHS
        }
        self._cells, sizes = checkpoint_with_metrics(cells_df, **size_metrics)
        self._cell_key = [*keys, "_width", "_cell"]
        self._point_key = [*keys, "_position"]
        self._sizes = {int(width): size for width, size in sizes.items() if size} or {
            SLOT_WIDTHS[0]: 0
        }

    @property
    def is_broadcast(self) -> bool:
        """Whether the whole index can be broadcast, so that lookups need no shuffle."""
        return fits_broadcast(self._cells.sparkSession, sum(self._sizes.values()))

    def _at_every_width(self, points_df: DataFrame) -> DataFrame:
        return _with_width_and_cell(
            points_df,
            f"explode(array({', '.join(f'{width}L' for width in self._sizes)}))",
        )

    def _probe(
        self,
        probe_df: DataFrame,
        cell_lookup: Lookup,
        how: str,
        hot_keys: HotKeys | None,
    ) -> DataFrame:
        in_range = F.expr(
            f"bit_get(_slots, int(_position div _width % {SLOTS_PER_CELL})) = 1"
        )
        return cell_lookup.join(probe_df, self._cell_key, how, hot_keys, in_range).drop(
            "_width", "_cell", "_slots"
        )


class MinValueRangeIndex(_RangeIndex):
    """Finds the minimum ``value_col`` among the ranges that contain a point.

    Overlaps are resolved at build time by keeping each slot's minimum value, which leaves at most one row per slot.
    Lookups therefore never fan out and need no aggregation, so they also work on streaming DataFrames.
    ``ranges_df`` must have the ``keys``, ``low``, ``high`` and ``value_col`` columns.
    """

    def __init__(self, ranges_df: DataFrame, keys: Sequence[str], value_col: str):
        cells_df = _cells(
            ranges_df.select(*keys, "low", "high", F.col(value_col).alias("_value"))
        )
        super().__init__(
            _remove_dominated_slots(
                cells_df, keys, "_value", unconditional=F.lit(True)
            ),
            keys,
        )

    def lookup(
        self,
        points_df: DataFrame,
        position: Column,
        output_col: str,
        *,
        added_up: bool = False,
    ) -> DataFrame:
        """Return each point once, with its minimum matching value in ``output_col``, or null if no range matches.

        Set ``added_up`` for pre-aggregated points to skip hot key detection on a large index. Otherwise, points are
        shuffled at most once: if several widths are too large to broadcast, only distinct points are joined to them.
        """
        points_df = points_df.withColumn("_position", position)
        num_shuffles = sum(
            not fits_broadcast(points_df.sparkSession, size)
            for size in self._sizes.values()
        )
        if added_up or points_df.isStreaming or num_shuffles < 2:
            return self._with_least(points_df, output_col, salted=not added_up).drop(
                "_position"
            )
        resolved_df = self._with_least(
            checkpoint(points_df.select(self._point_key).distinct()),
            output_col,
            salted=True,
        )
        return lookup_join(
            points_df,
            resolved_df.filter(F.isnotnull(output_col)),
            self._point_key,
            "left",
        ).drop("_position")

    def _with_least(self, df: DataFrame, output_col: str, *, salted: bool) -> DataFrame:
        hot_keys = (
            HotKeys(self._at_every_width(df), self._cell_key)
            if salted and not self.is_broadcast
            else None
        )
        for width, size in self._sizes.items():
            cells_df = self._cells.filter(f"_width = {width}").withColumnRenamed(
                "_value", f"_value_{width}"
            )
            df = self._probe(
                _with_width_and_cell(df, f"{width}L"),
                Lookup(cells_df, size),
                "left",
                hot_keys,
            )
        value_cols = [f"_value_{width}" for width in self._sizes]
        min_value = (
            F.least(*value_cols) if len(value_cols) > 1 else F.col(value_cols[0])
        )
        return df.withColumn(output_col, min_value).drop(*value_cols)


class AllRangesIndex(_RangeIndex):
    """Finds all ranges that contain a point.

    ``ranges_df`` must have the ``keys``, ``low`` and ``high`` columns. Its other columns pass through to the output.

    Callers that filter the matches and then take a column's minimum can pass that column as ``least``, and a predicate
    for ranges that always pass the filter as ``unconditional``. Ranges that cannot yield the minimum are then pruned.
    """

    def __init__(
        self,
        ranges_df: DataFrame,
        keys: Sequence[str],
        least: str | None = None,
        unconditional: Column | bool = False,
    ):
        cells_df = _cells(ranges_df)
        super().__init__(
            (
                _remove_dominated_slots(cells_df, keys, least, F.lit(unconditional))
                if least
                else cells_df
            ),
            keys,
        )

    def join(self, points_df: DataFrame, position: Column) -> DataFrame:
        """Return one row per point and matching range. Duplicate points should be aggregated first.

        A few points may match a very large number of ranges, so points are distributed across tasks by join fan-out.
        """
        points_df = checkpoint(repartition_evenly(points_df)).withColumn(
            "_position", position
        )
        probe_df = self._at_every_width(points_df)
        cell_lookup = Lookup(self._cells, sum(self._sizes.values()))
        return self._probe(
            probe_df,
            cell_lookup,
            "inner",
            HighFanoutKeys(probe_df, self._cell_key, self._cells),
        ).drop("_position")


def _with_width_and_cell(points_df: DataFrame, width: str) -> DataFrame:
    """Add ``_width`` from the SQL expression ``width``, and the ``_cell`` containing the point at that width."""
    cell_sql = f"_position div _width div {SLOTS_PER_CELL}"
    return points_df.selectExpr("*", f"{width} AS _width").selectExpr(
        "*", f"{cell_sql} AS _cell"
    )


def _cells(ranges_df: DataFrame) -> DataFrame:
    """Explode each range into the widths, cells and slot bitmasks that cover it, dropping ``low`` and ``high``."""
    passthrough_cols = [
        f"`{name}`" for name in ranges_df.columns if name not in ("low", "high")
    ]
    width_pairs = pairwise((*SLOT_WIDTHS, _POSITION_UPPER_BOUND))
    widths_sql = ", ".join(
        f"struct({width}L, {next_width // width}L)" for width, next_width in width_pairs
    )
    middle_start = "least((_first + _per_wider - 1) div _per_wider * _per_wider, _end)"
    middle_end = f"greatest(_end div _per_wider * _per_wider, {middle_start})"
    start_bit = f"greatest(_first - _cell * {SLOTS_PER_CELL}, 0)"
    end_bit = f"least(_end - _cell * {SLOTS_PER_CELL}, {SLOTS_PER_CELL})"
    mask = f"shiftleft(1L, int({end_bit})) - shiftleft(1L, int({start_bit}))"
    return (
        ranges_df.selectExpr(
            "*", f"inline(array({widths_sql})) AS (_width, _per_wider)"
        )
        .filter("high - low + 1 >= _width")
        # The slots fully contained in the range form the half-open interval [_first, _end).
        .selectExpr(
            "*",
            "(low + _width - 1) div _width AS _first",
            "(high + 1) div _width AS _end",
        )
        # Wider slots cover the middle, so keep only the two edges at this width.
        .selectExpr(
            *passthrough_cols,
            "_width",
            f"stack(2, _first, {middle_start}, {middle_end}, _end) AS (_first, _end)",
        )
        .filter("_first < _end")
        .selectExpr(
            "*",
            f"explode(sequence(_first div {SLOTS_PER_CELL}, (_end - 1) div {SLOTS_PER_CELL})) AS _cell",
        )
        .selectExpr(*passthrough_cols, "_width", "_cell", f"{mask} AS _slots")
    )


def _remove_dominated_slots(
    df: DataFrame, keys: Sequence[str], value_col: str, unconditional: Column
) -> DataFrame:
    """Clear the slots of each row that are also covered by an ``unconditional`` row with a smaller ``value_col``."""
    # First merge rows that differ only in value. A cell has 1275 possible masks, which bounds the window size.
    merged_df = df.groupBy([name for name in df.columns if name != value_col]).agg(
        F.min(value_col).alias(value_col)
    )
    cell_window = Window.partitionBy(*keys, "_width", "_cell").orderBy(
        value_col, "_slots"
    )
    covered_slots = F.bit_or(F.when(unconditional, F.col("_slots")))
    return (
        merged_df.withColumn(
            "_taken",
            covered_slots.over(cell_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn("_slots", F.expr("_slots & ~coalesce(_taken, 0)"))
        .filter("_slots != 0")
        .drop("_taken")
    )
