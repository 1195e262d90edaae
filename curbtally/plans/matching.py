"""Match tickets to street segments.

A segment is a candidate for a ticket if it is in the same borough, either of its names equals the ticket's street,
and its left range (odd numbers) or right range (even numbers) contains the house number. The candidate with the
smallest id is selected.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.functions.addresses import street_side
from curbtally.operators.concurrency import run_concurrently
from curbtally.operators.lookups import HotKeys, Lookup
from curbtally.operators.materialize import checkpoint, prepare_lookup_side
from curbtally.operators.ranges import AllRangesIndex, MinValueRangeIndex
from curbtally.operators.yearly import REPORT_YEARS, count_by_year
from curbtally.plans.segments import (
    build_address_ranges,
    explode_street_names,
    filter_matchable_segments,
    house_number_to_position,
    read_segments,
    segment_dimension,
)
from curbtally.plans.tickets import (
    ADDRESS_COLUMNS,
    CLEAN_TICKET_COLUMNS,
    STREET_KEY,
    count_by_address,
    read_clean_tickets,
)

STREET_SIDE_KEY = [*STREET_KEY, "side"]
# Reasons an address fails to match a segment, in the order they are checked.
MATCH_FAILURE_REASONS = ("unknown_street", "unreadable_number", "out_of_range")
MATCHED_TICKET_SCHEMA = "summons_number bigint, issue_year int, borocode bigint, street string, house_no bigint, physicalid bigint"


class SegmentMatcher:
    """An address index over clean segments, built once and reusable across batches and streams."""

    def __init__(self, segments: DataFrame):
        self._index = MinValueRangeIndex(
            build_address_ranges(segments), STREET_SIDE_KEY, "physicalid"
        )

    def locate(
        self,
        addresses: DataFrame,
        output_col: str = "physicalid",
        *,
        added_up: bool = False,
    ) -> DataFrame:
        """Return each row once, with its segment id in the new column ``output_col`` (null if unmatched).

        Set ``added_up`` if the input is pre-aggregated, which skips hot key detection.
        """
        return self._index.lookup(
            with_side(addresses),
            house_number_to_position("house_no"),
            output_col,
            added_up=added_up,
        ).drop("side")

    def matched(self, addresses: DataFrame, *, added_up: bool = False) -> DataFrame:
        """Return the rows that match a segment, with its ``physicalid``."""
        return self.locate(addresses, added_up=added_up).filter(
            "physicalid IS NOT NULL"
        )

    def unmatched(self, addresses: DataFrame, *, added_up: bool = False) -> DataFrame:
        """Return the rows that do not match any segment."""
        return (
            self.locate(addresses, added_up=added_up)
            .filter("physicalid IS NULL")
            .drop("physicalid")
        )

    def count(self, tickets: DataFrame, *group_cols: str) -> DataFrame:
        """Count ``tickets`` by ``physicalid`` (null if unmatched) and ``group_cols``."""
        return (
            self._weighted(tickets, *group_cols)
            .groupBy("physicalid", *group_cols)
            .agg(F.sum("tickets").alias("tickets"))
        )

    def tally(self, tickets: DataFrame, *group_cols: str) -> DataFrame:
        """Count matched ``tickets`` by ``physicalid``, ``issue_year`` and ``group_cols``."""
        return self.count(tickets, "issue_year", *group_cols).filter(
            "physicalid IS NOT NULL"
        )

    def yearly_counts(
        self, tickets: DataFrame, years: range = REPORT_YEARS
    ) -> DataFrame:
        """Return the yearly count columns and total ``tickets`` for each segment with at least one ticket."""
        matched = self._weighted(tickets, "issue_year").filter("physicalid IS NOT NULL")
        return count_by_year(matched, ["physicalid"], years)

    def _weighted(self, tickets: DataFrame, *keep_cols: str) -> DataFrame:
        """Return addresses with their segment id, ``keep_cols`` and a ``tickets`` weight that callers must sum.

        If the lookup requires a shuffle, rows are pre-aggregated, which also removes skew from hot addresses. For a
        broadcast lookup, pre-aggregating would add the only shuffle of the tickets, so each row gets a weight of 1.
        """
        extra_cols = [name for name in keep_cols if name not in ADDRESS_COLUMNS]
        if self._index.is_broadcast:
            return self.locate(
                tickets.select(
                    *ADDRESS_COLUMNS,
                    *extra_cols,
                    F.lit(1).cast("bigint").alias("tickets"),
                )
            )
        return self.locate(count_by_address(tickets, *extra_cols), added_up=True)


class DiagnosticMatcher:
    """A `SegmentMatcher` combined with a lookup of known streets to report why an address fails to match."""

    def __init__(self, segments: DataFrame):
        self._matcher, self._streets = run_concurrently(
            segments.sparkSession,
            lambda: SegmentMatcher(segments),
            lambda: Lookup.of(
                get_known_streets(segments).withColumn("known", F.lit(True))
            ),
        )

    def count(self, tickets: DataFrame, *group_cols: str) -> DataFrame:
        """Count ``tickets`` by ``group_cols`` and first ``failure`` reason (null if matched)."""
        outcomes = self._with_failure(
            self._matcher._weighted(tickets, *group_cols), hot=None
        )
        return outcomes.groupBy(*group_cols, "failure").agg(
            F.sum("tickets").alias("tickets")
        )

    def failures(self, addresses: DataFrame) -> DataFrame:
        """Return the unmatched rows, each with the first applicable ``failure`` reason."""
        unmatched = self._matcher.locate(addresses).filter("physicalid IS NULL")
        return self._with_failure(unmatched, HotKeys(addresses, STREET_KEY))

    def _with_failure(self, match_results: DataFrame, hot: HotKeys | None) -> DataFrame:
        failure = (
            F.when(F.isnull("known"), "unknown_street")
            .when(F.isnull("house_no"), "unreadable_number")
            .when(F.isnull("physicalid"), "out_of_range")
        )
        return (
            self._streets.join(match_results, STREET_KEY, "left", hot)
            .withColumn("failure", failure)
            .drop("known")
        )


def build_matchers(*segment_dfs: DataFrame) -> list[SegmentMatcher]:
    """Build matchers concurrently, one for each DataFrame of clean segments."""
    return run_concurrently(
        segment_dfs[0].sparkSession,
        *(partial(SegmentMatcher, segments) for segments in segment_dfs),
    )


def with_side(addresses: DataFrame) -> DataFrame:
    """Add the ``side`` of the street that the house number is on."""
    return addresses.withColumn("side", street_side(F.col("house_no")))


def get_known_streets(segments: DataFrame) -> DataFrame:
    """Return the distinct borough and street name pairs of matchable segments."""
    return (
        explode_street_names(filter_matchable_segments(segments))
        .select(STREET_KEY)
        .distinct()
    )


def find_ambiguous_addresses(tickets: DataFrame, segments: DataFrame) -> DataFrame:
    """Return one row per candidate segment for each ticketed address with multiple candidates."""
    matched_on = F.expr(
        "if(st_label = full_stree, 'both', if(street = st_label, 'label', 'full'))"
    )
    ranges = build_address_ranges(segments).select(
        *STREET_SIDE_KEY, "low", "high", "physicalid", matched_on.alias("matched_on")
    )
    index = AllRangesIndex(ranges, STREET_SIDE_KEY)
    candidates = checkpoint(
        index.join(
            with_side(count_by_address(tickets)), house_number_to_position("house_no")
        )
    )
    best_matches = candidates.groupBy(ADDRESS_COLUMNS).agg(
        F.min("physicalid").alias("winner"), F.count("*").alias("rivals")
    )
    return candidates.join(
        prepare_lookup_side(best_matches.filter("rivals > 1")), ADDRESS_COLUMNS
    ).selectExpr(
        *ADDRESS_COLUMNS,
        "physicalid",
        "matched_on",
        "physicalid = winner AS chosen",
        "tickets",
    )


def read_matcher(spark: SparkSession, data_dir: str) -> SegmentMatcher:
    """Build a matcher from the staged segments."""
    return SegmentMatcher(segment_dimension(spark, data_dir))


def ticket_segment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean ticket that matches a segment, with the segment id.

    Duplicate tickets are preserved, and overlapping ranges never cause join fan-out.
    """
    return read_matcher(spark, data_dir).matched(
        read_clean_tickets(spark, data_dir).select(CLEAN_TICKET_COLUMNS)
    )


def unmatched_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean ticket excluded from the report, with the reason it failed to match.

    The ``reason`` is the first that applies of ``unknown_street``, ``unreadable_number`` and ``out_of_range``.
    """
    failures = DiagnosticMatcher(read_segments(spark, data_dir)).failures(
        read_clean_tickets(spark, data_dir)
    )
    return failures.selectExpr(*CLEAN_TICKET_COLUMNS, "failure AS reason")


def ambiguous_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticketed addresses that match multiple segments, where the smallest id is an arbitrary tie-breaker.

    One row per address and candidate, with the name it was ``matched_on`` and whether it was ``chosen``.
    """
    return find_ambiguous_addresses(
        read_clean_tickets(spark, data_dir), segment_dimension(spark, data_dir)
    )
