"""Tests for data skew, using one synthetic street segment duplicated under thousands of IDs."""

import math

import pytest
from pyspark.sql import functions as F

from curbtally.operators.materialize import BROADCAST_LIMIT_SETTING
from curbtally.operators.ranges import AllRangesIndex
from curbtally.plans.corners import match_corners
from curbtally.plans.matching import SegmentMatcher
from curbtally.plans.segment_quality import find_overlapping_ranges
from curbtally.plans.shapes import clean_segments_with_geometry
from curbtally.plans.tickets import clean_tickets
from tests.support import (
    get_final_plan,
    create_dataframe,
    linestring,
    collect_sorted_rows,
    count_rows_per_partition,
    segment,
    settings,
    table,
    ticket,
)

NUM_COPIES = 3000


@pytest.fixture(scope="module")
def mapped(spark):
    duplicates = [
        segment(n, the_geom=linestring((0, 0), (0, 9)))
        for n in range(10, 10 + NUM_COPIES)
    ]
    side_street = segment(1, name="OAK ST", the_geom=linestring((0, 0), (5, 5), (0, 9)))
    return clean_segments_with_geometry(
        table(spark, "street_segments", [*duplicates, side_street])
    )


def test_index_stays_broadcastable_with_overlapping_segments(spark, mapped):
    tickets_df = clean_tickets(table(spark, "parking_tickets", [ticket(), ticket()]))
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert "BroadcastHashJoin" in get_final_plan(
            SegmentMatcher(mapped).matched(tickets_df)
        )


def test_tally_returns_one_row_per_segment_and_year_regardless_of_index_size(
    spark, mapped, at_either_size
):
    tickets_df = clean_tickets(
        table(
            spark, "parking_tickets", [ticket(), ticket(), ticket("5"), ticket("999")]
        )
    )
    assert collect_sorted_rows(SegmentMatcher(mapped).tally(tickets_df)) == [
        (10, 2016, 3)
    ]


def test_each_duplicate_segment_counts_as_one_intersection_candidate(spark, mapped):
    intersections = [
        ("ELM ST", "ELM ST"),
        ("ELM ST", "OAK ST"),
        ("OAK ST", "ELM ST"),
        ("OAK ST", "OAK ST"),
    ]
    rows = [
        ticket(None, street, intersecting_street=cross_street)
        for street, cross_street in intersections
    ]
    result_df = match_corners(
        clean_tickets(table(spark, "parking_tickets", rows)), mapped
    )
    assert collect_sorted_rows(
        result_df, "street", "cross_street", "candidates", "physicalid"
    ) == [
        ("elm st", "elm st", NUM_COPIES, 10),
        ("elm st", "oak st", NUM_COPIES, 10),
        ("oak st", "elm st", 1, 1),
        ("oak st", "oak st", 0, None),
    ]


def test_skewed_overlap_pairs_are_emitted_once_and_spread_across_partitions(
    spark, mapped, at_either_size
):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        partition_sizes = count_rows_per_partition(
            find_overlapping_ranges(mapped.filter("physicalid < 2010"))
        )
    assert sum(partition_sizes) == 2 * math.comb(2000, 2) and max(
        partition_sizes
    ) < 0.2 * sum(partition_sizes)


def test_wide_range_join_is_spread_across_partitions(spark, at_either_size):
    wide_range_df = create_dataframe(
        spark, "key string, low bigint, high bigint", [("a", 0, 49_999)]
    )
    points_df = spark.range(50_000, numPartitions=1).selectExpr("'a' AS key", "id")
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": True,
        },
    ):
        partition_sizes = count_rows_per_partition(
            AllRangesIndex(wide_range_df, ["key"]).join(points_df, F.col("id"))
        )
    assert sum(partition_sizes) == 50_000 and max(partition_sizes) < 0.2 * sum(
        partition_sizes
    )
