"""Ticket counts per street segment and year, with their trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.functions.trend import total
from curbtally.operators.groups import with_row_numbers
from curbtally.operators.materialize import checkpoint_with_metrics
from curbtally.operators.yearly import (
    REPORT_YEARS,
    count_by_year,
    join_counts_to_spine,
    with_trend,
    year_columns,
)
from curbtally.plans.matching import SegmentMatcher, read_matcher
from curbtally.plans.segments import read_segments
from curbtally.plans.tickets import read_clean_tickets, read_clean_tagged_tickets
from curbtally.sources.filesystem import create_scratch_dir
from curbtally.sources.merged_table import DeliveryId, PartialAggregateTable
from curbtally.sources.sinks import write_csv_dir

SEGMENT_YEAR_KEY = ["physicalid", "issue_year"]


class ReportReconciliationError(RuntimeError):
    """Raised when a report's counts do not sum to the number of matched tickets."""


class SegmentCountTable:
    """Persisted ``tickets`` counts per segment and year, excluding zero counts."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "physicalid bigint, issue_year int, tickets bigint"
        self._table = PartialAggregateTable(
            spark, path, schema, lambda df: to_long_counts(df).filter("tickets != 0")
        )

    def add(self, delivery: DeliveryId, counts: DataFrame) -> bool:
        """Add counts, which may be negative. Return False if the delivery was already added."""
        return self._table.add(delivery, counts)

    def replace(self, counts: DataFrame, delivery: DeliveryId = None) -> bool:
        """Overwrite all stored counts. Return False if the delivery was already applied."""
        return self._table.parts.rewrite(
            delivery, lambda _: to_long_counts(counts).filter("tickets != 0")
        )

    def read(self) -> DataFrame:
        """Return the counts as of the last completed delivery."""
        return self._table.read()


def report_schema(years: range = REPORT_YEARS) -> str:
    """Return the DDL schema for reading a report that was written without a header."""
    return ", ".join(
        [
            "physicalid bigint",
            *(f"{name} bigint" for name in year_columns(years)),
            "ols_coef double",
        ]
    )


def join_segment_counts(tickets: DataFrame, segments: DataFrame) -> DataFrame:
    """Join `yearly_counts` onto every segment, keeping the segment columns."""
    return join_counts_to_spine(
        segments, SegmentMatcher(segments).yearly_counts(tickets), ["physicalid"]
    )


def to_long_counts(counts: DataFrame) -> DataFrame:
    """Sum ``tickets`` for each segment and year present in the input."""
    return counts.groupBy(SEGMENT_YEAR_KEY).agg(F.sum("tickets").alias("tickets"))


def build_reconciled_report(
    counts: DataFrame, segments: DataFrame, years: range = REPORT_YEARS
) -> DataFrame:
    """Build one row per segment from yearly counts, raising if the reported and matched totals differ."""
    year_cols = year_columns(years)
    joined = (
        segments.selectExpr("physicalid", "true AS listed")
        .join(counts, "physicalid", "full")
        .fillna(0)
    )
    checkpointed, metrics = checkpoint_with_metrics(
        joined,
        matched=F.sum("tickets"),
        reported=F.sum(F.when(F.col("listed"), total(year_cols)).otherwise(0)),
    )
    if metrics["matched"] != metrics["reported"]:
        raise ReportReconciliationError(
            f"{metrics['matched']} tickets were matched, but the report holds {metrics['reported']}."
        )
    return with_trend(checkpointed.select("physicalid", *year_cols), years)


def build_trend_report(
    tickets: DataFrame, segments: DataFrame, years: range = REPORT_YEARS
) -> DataFrame:
    """Return yearly counts and ``ols_coef`` for every segment, including those without tickets."""
    return build_reconciled_report(
        SegmentMatcher(segments).yearly_counts(tickets, years), segments, years
    )


def tagged_report(tagged_tickets: DataFrame, years: range = REPORT_YEARS) -> DataFrame:
    """Return the report columns for every segment id in the tagged tickets."""
    return with_trend(
        count_by_year(tagged_tickets, ["physicalid"], years).drop("tickets"), years
    )


def build_sparse_series(tagged_tickets: DataFrame) -> DataFrame:
    """Return each segment's years with tickets as the parallel arrays ``issue_years`` and ``counts``."""
    year_counts = F.array(
        *(F.expr(f"struct({year} AS year, y{year} AS count)") for year in REPORT_YEARS)
    )
    return (
        count_by_year(tagged_tickets, ["physicalid"])
        .withColumn("series", F.filter(year_counts, lambda entry: entry["count"] > 0))
        .selectExpr(
            "physicalid",
            "series.year AS issue_years",
            "series.count AS counts",
            "tickets",
        )
    )


def export_long_counts(counts: DataFrame, output: str) -> DataFrame:
    """Number `to_long_counts` rows by segment and year, write them as CSV in that order and read them back."""
    numbered = with_row_numbers(counts, SEGMENT_YEAR_KEY, "row_no")
    write_csv_dir(numbered, output, replace=True)
    return counts.sparkSession.read.csv(output, schema=numbered.schema)


def segment_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly ticket counts and their trend, for the whole street map.

    One row per segment, with zeros where it has no tickets. ``ols_coef`` is the change in tickets per year, fitted over
    the years that have any: counts of 0, 1, 2, 0, 0 give 1. Fails if the counts do not add up to the matches.
    """
    return build_trend_report(
        read_clean_tickets(spark, data_dir), read_segments(spark, data_dir)
    )


def segment_year_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the report's counts in long format, for tools that expect one row per segment and year.

    Years without tickets are omitted. The rows are numbered by segment and year and written to ``output`` as CSV in
    that order.
    """
    counts = read_matcher(spark, data_dir).tally(read_clean_tickets(spark, data_dir))
    return export_long_counts(
        counts, output or create_scratch_dir(spark, "year-counts")
    )


def tagged_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report for the tagged feed, whose devices record the segment id, so no address matching is needed.

    Returns one row per positive segment id in the feed, whether or not it exists in the street map.
    """
    return tagged_report(read_clean_tagged_tickets(spark, data_dir))


def segment_sparse_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tagged counts as two parallel arrays per segment, a compact format for charts and exports.

    ``issue_years`` holds the years with tickets in ascending order and ``counts`` holds the corresponding counts.
    """
    return build_sparse_series(read_clean_tagged_tickets(spark, data_dir))
