"""Aggregate yearly ticket counts onto a spatial grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.operators.materialize import evaluate_once
from curbtally.operators.yearly import year_columns
from curbtally.plans.report import join_segment_counts
from curbtally.plans.shapes import read_segments_with_geometry, with_legs
from curbtally.plans.tickets import read_clean_tickets
from curbtally.sources.filesystem import create_scratch_dir
from curbtally.sources.sinks import overwrite_table

CELL_SIZES_FT = (500, 2000, 8000)

_MIN_STREET_LENGTH_FT = 0.01
# Floating-point error can assign this much length to a cell when a line only touches its corner.
_ROUNDING_TOLERANCE_FT = 1e-9


def heat_map(
    segment_counts: DataFrame, cell_sizes_ft: Sequence[int] = CELL_SIZES_FT
) -> DataFrame:
    """Allocate each segment's yearly counts to square grid cells in proportion to its length in each cell."""
    legs = (
        with_legs(segment_counts)
        .selectExpr(*year_columns(), "length_ft", "explode(legs) AS leg")
        .withColumn("cell_ft", F.explode(F.lit(list(cell_sizes_ft))))
    )
    split_fractions = F.sort_array(
        F.concat(
            F.lit([0.0, 1.0]),
            _grid_crossing_fractions("x"),
            _grid_crossing_fractions("y"),
        )
    )
    clipped_legs = (
        evaluate_once(legs, cuts=split_fractions)
        .selectExpr(
            *legs.columns,
            "inline(arrays_zip(cuts, slice(cuts, 2, size(cuts)))) AS (enters, leaves)",
        )
        .withColumn("feet", F.expr("(leaves - enters) * leg.length"))
        .filter(F.col("feet") > _ROUNDING_TOLERANCE_FT)
    )
    midpoint_template = (
        "leg.start.{0} + (enters + leaves) / 2 * (leg.end.{0} - leg.start.{0})"
    )
    cell_indices = (
        F.expr(f"floor(({midpoint_template.format(axis)}) / cell_ft) AS cell_{axis}")
        for axis in "xy"
    )
    weighted_counts = (
        F.expr(f"sum({year} * feet / length_ft) AS {year}") for year in year_columns()
    )
    cells = clipped_legs.groupBy("cell_ft", *cell_indices).agg(
        F.sum("feet").alias("street_ft"), *weighted_counts
    )
    return cells.filter(F.col("street_ft") > _MIN_STREET_LENGTH_FT)


def _grid_crossing_fractions(axis: str) -> Column:
    """Return the fractions of a leg's length at which it crosses the grid lines of one axis."""
    start = F.col(f"leg.start.{axis}")
    end = F.col(f"leg.end.{axis}")
    cell_size = F.col("cell_ft")
    first = F.floor(F.least(start, end) / cell_size) + 1
    last = F.floor(F.greatest(start, end) / cell_size)
    fractions = F.transform(
        F.sequence(first, last),
        lambda grid_line: (grid_line * cell_size - start) / (end - start),
    )
    return F.when(first <= last, fractions).otherwise(F.array())


def ticket_heat_map(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write yearly counts per grid cell at three zoom levels, distributing counts evenly along each segment.

    ``output`` is partitioned by ``cell_ft`` so a map viewer reads only its zoom level. A rerun overwrites it.
    """
    segment_counts = join_segment_counts(
        read_clean_tickets(spark, data_dir),
        read_segments_with_geometry(spark, data_dir),
    )
    return overwrite_table(
        heat_map(segment_counts),
        output or create_scratch_dir(spark, "heat-map"),
        ["cell_ft"],
    )
