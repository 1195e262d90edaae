"""Sensitivity analysis: how the parsing rules affect the report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.functions.addresses import (
    house_number,
    strict_house_number,
    ticket_style_range_bound,
)
from curbtally.functions.text import null_to_empty
from curbtally.functions.trend import slope
from curbtally.operators.yearly import REPORT_YEARS, count_by_year, with_trend
from curbtally.plans.ingest import (
    accepted,
    validate_segment_lines,
    validate_ticket_lines,
    parse_strict_segment_versions,
)
from curbtally.plans.matching import SegmentMatcher, build_matchers, read_matcher
from curbtally.plans.segments import clean_segments, deduplicate_segments
from curbtally.plans.tickets import count_by_address, read_clean_tickets
from curbtally.sources.csv_files import get_header_from_table
from curbtally.sources.tables import read_table

# Sentinel segment id for unmatched tickets.
UNMATCHED_SEGMENT_ID = -1


def compute_blank_number_impact(
    tickets: DataFrame, matcher: SegmentMatcher
) -> DataFrame:
    """Compute the trend with and without tickets that lack a house number, for each segment that has any."""
    non_blank_aggs = {
        f"numbered_{year}": f"sum(if(issue_year = {year} AND NOT blank, tickets, 0))"
        for year in REPORT_YEARS
    }
    counts = count_by_year(
        matcher.tally(
            tickets.withColumn("blank", null_to_empty("house_number") == ""), "blank"
        ),
        ["physicalid"],
        blank_tickets=F.expr("sum(if(blank, tickets, 0))"),
        **{name: F.expr(agg_expr) for name, agg_expr in non_blank_aggs.items()},
    )
    return with_trend(counts.filter("blank_tickets > 0")).select(
        "physicalid",
        "tickets",
        "blank_tickets",
        "ols_coef",
        slope(list(non_blank_aggs)).alias("ols_without_blanks"),
    )


def find_reassigned_tickets(
    tickets: DataFrame,
    old_matcher: SegmentMatcher,
    new_matcher: SegmentMatcher,
    *extra_keys: str,
) -> DataFrame:
    """Count ``tickets`` per address where ``old_physicalid`` and ``new_physicalid`` differ; either may be null."""
    reassigned = _locate_old_and_new(
        count_by_address(tickets, *extra_keys), old_matcher, new_matcher
    ).filter("old IS DISTINCT FROM new")
    return reassigned.withColumnsRenamed(
        {"old": "old_physicalid", "new": "new_physicalid"}
    )


def compute_strict_rule_diff(
    ticket_lines: DataFrame, segment_lines: DataFrame
) -> DataFrame:
    """Count the tickets each segment loses and gains in the strict report relative to the main report.

    The strict rules reject house numbers containing anything but digits and hyphens (``lost_by_number``). They also
    read segment columns by name and match against every row of a segment, which reassigns tickets (``lost_by_map``,
    ``gained``).
    """
    segment_rows = accepted(
        validate_segment_lines(segment_lines, get_header_from_table(segment_lines))
    )
    default_matcher, strict_matcher = build_matchers(
        deduplicate_segments(segment_rows), parse_strict_segment_versions(segment_lines)
    )
    tickets = accepted(
        validate_ticket_lines(
            ticket_lines,
            get_header_from_table(ticket_lines),
            read_number=_parse_default_and_strict,
        )
    )
    flagged = tickets.withColumns(
        {"house_no": F.col("house_no.usual"), "refused": F.isnull("house_no.strict")}
    )
    matches = _locate_old_and_new(
        count_by_address(flagged, "refused"), default_matcher, strict_matcher
    )
    reassigned = matches.withColumn("new", F.expr("if(refused, NULL, new)")).filter(
        "old IS DISTINCT FROM new"
    )
    loss_type = "if(refused, 'lost_by_number', 'lost_by_map')"
    changes = reassigned.selectExpr(
        "tickets", f"stack(2, old, {loss_type}, new, 'gained') AS (physicalid, change)"
    )
    change_types = ("lost_by_number", "lost_by_map", "gained")
    sums = (
        F.expr(f"sum(if(change = '{change}', tickets, 0)) AS {change}")
        for change in change_types
    )
    return changes.filter("physicalid IS NOT NULL").groupBy("physicalid").agg(*sums)


def _parse_default_and_strict(text: Column) -> Column:
    return F.struct(
        house_number(text).alias("usual"), strict_house_number(text).alias("strict")
    )


def _locate_old_and_new(
    counts: DataFrame, old_matcher: SegmentMatcher, new_matcher: SegmentMatcher
) -> DataFrame:
    return new_matcher.locate(
        old_matcher.locate(counts, "old", added_up=True), "new", added_up=True
    )


def blank_house_number_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how tickets with a blank house number, which is treated as 0, affect each segment's trend.

    Returns one row per segment that has such tickets, with its slope including and excluding them.
    """
    return compute_blank_number_impact(
        read_clean_tickets(spark, data_dir), read_matcher(spark, data_dir)
    )


def hyphen_bound_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of parsing a range bound like ``64-05`` as 6405, as on a ticket, instead of 645.

    Returns the number of reassigned tickets per pair of old and new segment; -1 means unmatched.
    """
    raw_segments = read_table(spark, data_dir, "street_segments")
    old_matcher, new_matcher = build_matchers(
        clean_segments(raw_segments),
        clean_segments(raw_segments, ticket_style_range_bound),
    )
    id_cols = ["old_physicalid", "new_physicalid"]
    reassigned = find_reassigned_tickets(
        read_clean_tickets(spark, data_dir), old_matcher, new_matcher
    ).fillna(UNMATCHED_SEGMENT_ID, subset=id_cols)
    return reassigned.groupBy(id_cols).agg(F.sum("tickets").alias("tickets"))


def strict_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickets each segment loses and gains under the strict rules, to reconcile the main and strict reports.

    Reads the raw lines, as both reports do. For each segment, main count - losses + gains = strict count.
    """
    return compute_strict_rule_diff(
        *(
            read_table(spark, data_dir, name)
            for name in ("ticket_lines", "segment_lines")
        )
    )
