"""Ticket counts pivoted by year, and their linear trend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbtally.functions.trend import slope

# Default reporting years.
REPORT_YEARS = range(2015, 2020)


def year_columns(years: range = REPORT_YEARS) -> list[str]:
    """Return the names of the yearly count columns: ``y2015``, ``y2016`` and so on."""
    return [f"y{year}" for year in years]


def pivot_ticket_columns(years: range = REPORT_YEARS) -> list[Column]:
    """Return one column per year, equal to the row's ``tickets`` if ``issue_year`` matches and 0 otherwise."""
    return [F.expr(f"if(issue_year = {year}, tickets, 0) AS y{year}") for year in years]


def count_by_year(
    rows: DataFrame,
    keys: Sequence[str],
    years: range = REPORT_YEARS,
    **extra_aggs: Column,
) -> DataFrame:
    """Return one row per key with ``tickets`` summed per ``issue_year`` and in total, plus any ``extra_aggs``.

    Conditional sums need only one aggregation, whereas a pivot needs two.
    """
    extra_cols = (agg.alias(name) for name, agg in extra_aggs.items())
    pivoted_df = rows.select("*", *pivot_ticket_columns(years))
    return pivoted_df.groupBy(*keys).agg(
        *year_sums(years), F.sum("tickets").alias("tickets"), *extra_cols
    )


def year_sums(years: range = REPORT_YEARS) -> list[Column]:
    """Return aggregate expressions that sum the existing yearly count columns."""
    return [F.expr(f"sum({name}) AS {name}") for name in year_columns(years)]


def join_counts_to_spine(
    spine_df: DataFrame, counts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``counts_df`` onto ``spine_df``, filling missing counts with 0."""
    return spine_df.join(counts_df, list(keys), "left").fillna(
        0, subset=counts_df.drop(*keys).columns
    )


def with_trend(counts_df: DataFrame, years: range = REPORT_YEARS) -> DataFrame:
    """Add ``ols_coef``, the least-squares slope of count on year, excluding years with no tickets."""
    return counts_df.withColumn("ols_coef", slope(year_columns(years)))
