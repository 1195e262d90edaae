"""Time series analysis of tagged ticket counts.

Tickets are pre-aggregated by segment and period, so a segment's window partition holds at most one row per period,
regardless of data skew.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbtally.functions.dates import extract_month
from curbtally.functions.trend import (
    count_active_periods,
    fit_quality,
    grouped_slope,
    slope,
)
from curbtally.operators.lookups import lookup_join
from curbtally.operators.materialize import checkpoint
from curbtally.operators.yearly import REPORT_YEARS, count_by_year, year_columns
from curbtally.plans.tickets import read_clean_tagged_tickets


def count_by_month(tickets: DataFrame) -> DataFrame:
    """Sum ``tickets`` by segment and ``month_no``, where 0 is January of the first report year."""
    month_no = (
        (F.col("issue_year") - REPORT_YEARS[0]) * 12
        + extract_month(F.col("issue_date"))
        - 1
    )
    return tickets.groupBy("physicalid", month_no.alias("month_no")).agg(
        F.sum("tickets").alias("tickets")
    )


def month_start(month_no: Column) -> Column:
    """Convert a ``month_no`` from `count_by_month` to the first day of that month."""
    return F.add_months(F.lit(date(REPORT_YEARS[0], 1, 1)), month_no)


def compute_monthly_trend(tickets: DataFrame) -> DataFrame:
    """Compute each segment's slope over its active months and its peak month (the earliest, if tied)."""
    return (
        count_by_month(tickets)
        .groupBy("physicalid")
        .agg(
            F.sum("tickets").alias("tickets"),
            F.count("*").cast("int").alias("active_months"),
            grouped_slope("month_no", "tickets").alias("monthly_slope"),
            month_start(
                F.expr(
                    f"max_by(month_no, tickets * {12 * len(REPORT_YEARS)} - month_no)"
                )
            ).alias("peak_month"),
            F.max("tickets").alias("peak_tickets"),
        )
    )


def find_monthly_spikes(
    tickets: DataFrame, min_tickets: int = 10, factor: int = 3
) -> DataFrame:
    """Find months with at least ``min_tickets`` and more than ``factor`` times the mean of the previous 12 months."""
    trailing_window = (
        Window.partitionBy("physicalid").orderBy("month_no").rangeBetween(-12, -1)
    )
    return (
        count_by_month(tickets)
        .withColumn("earlier", F.zeroifnull(F.sum("tickets").over(trailing_window)))
        .filter(
            f"month_no >= 12 AND tickets >= {min_tickets} AND 12 * tickets > {factor} * earlier"
        )
        .withColumn("issue_month", month_start(F.col("month_no")))
        .selectExpr("physicalid", "issue_month", "tickets", "earlier / 12 AS baseline")
    )


def compute_year_over_year(tickets: DataFrame) -> DataFrame:
    """Compute the year-over-year change and citywide rank for each segment and year.

    Ranks are derived from a histogram of the counts. With n tickets there are fewer than sqrt(2n) distinct counts, so
    no single task has to sort all of a year's segments.
    """
    year_cols = year_columns()
    year_structs = ", ".join(
        f"struct({year} AS issue_year, {current_col} AS tickets, {previous_col} AS previous)"
        for year, current_col, previous_col in zip(
            REPORT_YEARS, year_cols, ["bigint(NULL)", *year_cols]
        )
    )
    yearly_counts = checkpoint(count_by_year(tickets, ["physicalid"])).selectExpr(
        "physicalid", f"inline(array({year_structs}))"
    )
    rank_keys = ["issue_year", "tickets"]
    rank_window = (
        Window.partitionBy("issue_year")
        .orderBy(F.desc("tickets"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = F.zeroifnull(F.sum("count").over(rank_window)) + 1
    ranks = (
        yearly_counts.groupBy(rank_keys)
        .count()
        .select(*rank_keys, rank.alias("city_rank"))
    )
    return lookup_join(yearly_counts, ranks, rank_keys).selectExpr(
        "physicalid",
        *rank_keys,
        "tickets - previous AS difference",
        "try_divide(tickets - previous, previous) AS growth",
        "city_rank",
    )


def fit_trend(tickets: DataFrame) -> DataFrame:
    """Fit a linear trend to each segment's active years and compute goodness-of-fit statistics."""
    year_cols = year_columns()
    r_squared, slope_error = fit_quality(year_cols)
    return count_by_year(tickets, ["physicalid"]).select(
        "physicalid",
        count_active_periods(year_cols).alias("active_years"),
        (F.col("tickets") / count_active_periods(year_cols)).alias("mean_tickets"),
        slope(year_cols).alias("ols_coef"),
        r_squared.alias("r_squared"),
        slope_error.alias("slope_error"),
        slope(year_cols, count_zeros=True).alias("zero_filled_slope"),
    )


def segment_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tagged segment's monthly slope, fitted over months with tickets, and its peak month."""
    return compute_monthly_trend(read_clean_tagged_tickets(spark, data_dir))


def segment_month_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spikes that could be mistaken for a trend: months with at least 10 tickets and over 3 times the baseline.

    The ``baseline`` is the tagged segment's mean over the previous 12 months.
    """
    return find_monthly_spikes(read_clean_tagged_tickets(spark, data_dir))


def segment_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tagged segment's year-over-year change and citywide rank for the five report years.

    Tied counts share a rank, and ``growth`` is null after a year without tickets.
    """
    return compute_year_over_year(read_clean_tagged_tickets(spark, data_dir))


def segment_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tagged segment's slope with its R-squared and standard error.

    ``zero_filled_slope`` is the slope when years without tickets are counted as 0.
    """
    return fit_trend(read_clean_tagged_tickets(spark, data_dir))
