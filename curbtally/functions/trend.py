"""Least-squares linear regression over counts.

Sums use integer arithmetic with a single final division. As a result, a constant series has a slope of exactly 0,
slopes that are equal as fractions are equal as doubles, and results do not depend on the aggregation order.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class _RegressionSums(NamedTuple):
    """SQL expressions for the point count and the sums needed to fit a regression line."""

    n: str
    x: str
    y: str
    xx: str
    xy: str

    @property
    def x_spread(self) -> str:
        return f"({self.n} * {self.xx} - {self.x} * {self.x})"

    @property
    def joint_spread(self) -> str:
        return f"({self.n} * {self.xy} - {self.x} * {self.y})"

    def slope(self) -> Column:
        return F.expr(f"coalesce(try_divide({self.joint_spread}, {self.x_spread}), 0D)")


def slope(count_cols: Sequence[str], *, count_zeros: bool = False) -> Column:
    """Compute the regression slope across columns holding the counts of consecutive periods.

    Periods with a count of 0 are excluded unless ``count_zeros`` is set. Returns 0 for fewer than two periods.
    """
    return _column_sums(count_cols, count_zeros).slope()


def grouped_slope(period_col: str, count_col: str) -> Column:
    """Compute `slope` as an aggregate over a group with one row per period. Periods must be small integers."""
    x, y = f"`{period_col}`", f"`{count_col}`"
    return _RegressionSums(
        "count(*)", f"sum({x})", f"sum({y})", f"sum({x} * {x})", f"sum({x} * {y})"
    ).slope()


def total(count_cols: Sequence[str]) -> Column:
    """Return the sum of the count columns."""
    return F.expr(_column_sums(count_cols).y)


def count_active_periods(count_cols: Sequence[str]) -> Column:
    """Return the number of periods with a count above 0."""
    return F.expr(_column_sums(count_cols).n)


def fit_quality(count_cols: Sequence[str]) -> tuple[Column, Column]:
    """Return R squared and the standard error of `slope`, each null if undefined (too few periods or no variance)."""
    sums = _column_sums(count_cols)
    # Use decimals: squaring counts in the billions overflows a bigint, and doubles would not preserve exact zeros.
    sum_squares = " + ".join(_square_as_decimal(f"`{name}`") for name in count_cols)
    total_ss = f"(({sums.n} * ({sum_squares}) - {_square_as_decimal(sums.y)}) * {sums.x_spread})"
    explained_ss = _square_as_decimal(sums.joint_spread)
    slope_variance = f"double({total_ss} - {explained_ss}) / (({sums.n} - 2) * {sums.x_spread} * {sums.x_spread})"
    return (
        F.expr(f"try_divide(double({explained_ss}), double({total_ss}))"),
        F.expr(f"CASE WHEN {sums.n} > 2 THEN sqrt({slope_variance}) END"),
    )


def _square_as_decimal(expr: str) -> str:
    return f"(CAST({expr} AS DECIMAL(18)) * CAST({expr} AS DECIMAL(18)))"


def _column_sums(
    count_cols: Sequence[str], count_zeros: bool = False
) -> _RegressionSums:
    values = [f"`{name}`" for name in count_cols]
    weights = ["1" if count_zeros else f"int({value} > 0)" for value in values]

    def moment(terms: list[str], power: int) -> str:
        return (
            "("
            + " + ".join(
                f"{period**power} * {term}" for period, term in enumerate(terms)
            )
            + ")"
        )

    return _RegressionSums(
        moment(weights, 0),
        moment(weights, 1),
        moment(values, 0),
        moment(weights, 2),
        moment(values, 1),
    )
