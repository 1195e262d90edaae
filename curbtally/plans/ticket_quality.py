"""Data quality profiles for the ticket fields used in segment matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbtally.functions.addresses import borough_code, house_number, street_side
from curbtally.functions.dates import is_date, parse_date
from curbtally.functions.text import null_to_empty
from curbtally.operators.materialize import checkpoint_with_metrics
from curbtally.operators.yearly import REPORT_YEARS
from curbtally.plans.matching import MATCH_FAILURE_REASONS, DiagnosticMatcher
from curbtally.plans.segments import read_segments
from curbtally.plans.tickets import filter_by_issue_year, read_clean_tickets
from curbtally.sources.tables import read_table

# Sentinel used in the profiles for values that cannot be parsed.
INVALID_HOUSE_NO = -1


def profile_counties(tickets: DataFrame) -> DataFrame:
    """Return each raw county value with its ``borocode``, ``tickets`` count and ``share`` of all tickets."""
    counts, metrics = checkpoint_with_metrics(
        _count_raw_values(tickets, "violation_county"), tickets=F.sum("tickets")
    )
    return counts.select(
        "violation_county",
        F.coalesce(
            borough_code(F.col("violation_county")), F.lit(INVALID_HOUSE_NO)
        ).alias("borocode"),
        "tickets",
        (F.col("tickets") / (metrics["tickets"] or 1)).alias("share"),
    )


def profile_house_numbers(tickets: DataFrame) -> DataFrame:
    """Return each raw house number with its parsed ``house_no``, ``side`` and ``tickets`` count."""
    return (
        _count_raw_values(tickets, "house_number")
        .withColumn("house_no", house_number(F.col("house_number")))
        .select(
            "house_number",
            "house_no",
            street_side(F.col("house_no")).alias("side"),
            "tickets",
        )
        .fillna({"house_no": INVALID_HOUSE_NO})
    )


def profile_issue_dates(tickets: DataFrame) -> DataFrame:
    """Count tickets by issue date pattern (``shape``: digits as 9, letters as a) and validation ``verdict``."""
    issue_date = F.col("issue_date")
    pattern = F.regexp_replace(
        F.regexp_replace(issue_date, "[0-9]", "9"), "[A-Za-z]", "a"
    )
    validation_status = (
        F.when(is_date(issue_date, REPORT_YEARS), "accepted")
        .when(is_date(issue_date), "out_of_years")
        .when(issue_date.contains("/"), "bad_date")
        .otherwise("no_slash")
    )
    return (
        _count_raw_values(tickets, "issue_date")
        .withColumns({"shape": pattern, "verdict": validation_status})
        .groupBy("shape", "verdict")
        .agg(F.sum("tickets").alias("tickets"), F.count("*").alias("spellings"))
    )


def compute_match_rates(
    tickets: DataFrame, segments: DataFrame, group_col: str
) -> DataFrame:
    """Compute match rates and failure counts for clean tickets, by the string column ``group_col`` and year."""
    outcomes = (
        DiagnosticMatcher(segments)
        .count(tickets.fillna({group_col: ""}), group_col, "issue_year")
        .fillna({"failure": "matched"})
    )
    count_exprs = (
        F.expr(f"sum(if(failure = '{outcome}', tickets, 0)) AS {outcome}")
        for outcome in ("matched", *MATCH_FAILURE_REASONS)
    )
    return (
        outcomes.groupBy(group_col, "issue_year")
        .agg(F.sum("tickets").alias("tickets"), *count_exprs)
        .withColumn("match_rate", F.col("matched") / F.col("tickets"))
    )


def profile_arrivals(tickets: DataFrame) -> DataFrame:
    """Compute the ticket count, maximum load lag and cumulative share loaded, by issue year and load month."""
    load_date = F.col("loaded_at").cast("date")
    lag_days = F.datediff(load_date, parse_date(F.col("issue_date")))
    year_window = Window.partitionBy("issue_year")
    return (
        filter_by_issue_year(tickets)
        .groupBy("issue_year", F.trunc(load_date, "month").alias("load_month"))
        .agg(F.count("*").alias("tickets"), F.max(lag_days).alias("max_lag_days"))
        .withColumn(
            "arrived_share",
            F.sum("tickets").over(year_window.orderBy("load_month"))
            / F.sum("tickets").over(year_window),
        )
    )


def _count_raw_values(tickets: DataFrame, column: str) -> DataFrame:
    return tickets.groupBy(null_to_empty(column).alias(column)).agg(
        F.count("*").alias("tickets")
    )


def county_spelling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets by county spelling, to find spellings worth adding to the borough code mapping.

    Includes all tickets, regardless of issue date. Unknown spellings get a ``borocode`` of -1.
    """
    return profile_counties(read_table(spark, data_dir, "parking_tickets"))


def house_number_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed value and ticket count for each raw house number.

    Includes all tickets. Unparseable values get a ``house_no`` of -1 and no ``side``.
    """
    return profile_house_numbers(read_table(spark, data_dir, "parking_tickets"))


def late_ticket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving tickets to show when each year's counts stabilize.

    Returns one row per issue year and load month, with the cumulative share of that year's tickets loaded.
    """
    return profile_arrivals(read_table(spark, data_dir, "parking_tickets"))


def issue_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile issue date formats and their validation results, to show what the date filter drops."""
    return profile_issue_dates(read_table(spark, data_dir, "parking_tickets"))


def precinct_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute match rates by precinct and year. A changing match rate can be mistaken for a ticket trend."""
    return compute_match_rates(
        read_clean_tickets(spark, data_dir),
        read_segments(spark, data_dir),
        "violation_precinct",
    )
