"""Ticket cleaning and address normalization."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.functions.addresses import borough_code, house_number
from curbtally.functions.dates import is_date, extract_year
from curbtally.functions.names import street_key
from curbtally.operators.materialize import evaluate_once
from curbtally.operators.yearly import REPORT_YEARS
from curbtally.sources.tables import read_table

# Input fields and derived columns of the cleaning step.
RAW_FIELDS = ["issue_date", "violation_county", "house_number", "street_name"]
STREET_COLUMNS = ["borocode", "street"]
ADDRESS_COLUMNS = [*STREET_COLUMNS, "house_no"]
CLEAN_TICKET_COLUMNS = ["summons_number", "issue_year", *ADDRESS_COLUMNS]

# Join and window key for a street. Spark sorts by a prefix of the first key, so the street name goes first.
STREET_KEY = ["street", "borocode"]

HouseNumberParser = Callable[[Column], Column]


def filter_by_issue_year(tickets: DataFrame, years: range = REPORT_YEARS) -> DataFrame:
    """Keep tickets with a valid ``issue_date`` in the given years, and add ``issue_year``."""
    issue_date = F.col("issue_date")
    return tickets.filter(is_date(issue_date, years)).withColumn(
        "issue_year", extract_year(issue_date)
    )


def with_address(
    tickets: DataFrame, read_number: HouseNumberParser = house_number
) -> DataFrame:
    """Add ``borocode`` (null for an unknown county), ``street`` and ``house_no`` (null if unparseable)."""
    return evaluate_once(tickets, **_address_columns(read_number))


@cache
def _address_columns(read_number: HouseNumberParser) -> dict[str, Column]:
    """Build the address expressions. Cached because this takes hundreds of JVM calls and some jobs run it per batch."""
    return {
        "borocode": borough_code(F.col("violation_county")),
        "street": street_key("street_name"),
        "house_no": read_number(F.col("house_number")),
    }


def clean_tickets(tickets: DataFrame, years: range = REPORT_YEARS) -> DataFrame:
    """Keep tickets in the given years with a known county, and add the year and address columns."""
    return with_address(filter_by_issue_year(tickets, years)).filter(
        "borocode IS NOT NULL"
    )


def clean_tagged_tickets(
    tagged_tickets: DataFrame, years: range = REPORT_YEARS
) -> DataFrame:
    """Keep tickets in the given years with a device-recorded segment ID, and add a ``tickets`` weight of 1."""
    return filter_by_issue_year(
        tagged_tickets.filter("physicalid > 0"), years
    ).withColumn("tickets", F.lit(1))


def count_by_address(tickets: DataFrame, *extra_keys: str) -> DataFrame:
    """Count ``tickets`` by address and any extra grouping keys."""
    return tickets.groupBy(*ADDRESS_COLUMNS, *extra_keys).agg(
        F.count("*").alias("tickets")
    )


def read_clean_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged tickets and apply `clean_tickets`."""
    return clean_tickets(read_table(spark, data_dir, "parking_tickets"))


def read_clean_tagged_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged tagged tickets and apply `clean_tagged_tickets`."""
    return clean_tagged_tickets(read_table(spark, data_dir, "tagged_tickets"))


def ticket_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summons number, year and address of the tickets used as input to matching.

    Keeps every row with a valid date in the report years and a known county, including duplicates. ``house_no`` is 0
    if the house number is missing and null if it cannot be parsed.
    """
    return read_clean_tickets(spark, data_dir).select(CLEAN_TICKET_COLUMNS)
