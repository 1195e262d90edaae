"""Test segment matching and reporting: known cases, invariants and physical plans."""

import pytest
from pyspark.sql import functions as F

from curbtally.plans.matching import SegmentMatcher, ticket_segment_match
from curbtally.plans.report import (
    ReportReconciliationError,
    build_reconciled_report,
    segment_year_counts,
    tagged_report,
    build_trend_report,
)
from curbtally.plans.segments import clean_segments
from curbtally.plans.tickets import clean_tickets, clean_tagged_tickets
from curbtally.sources.tables import read_table
from tests.support import (
    get_final_plan,
    collect_sorted_rows,
    segment,
    settings,
    table,
    ticket,
)

# Street name -> (right range, left range, matching house numbers, non-matching house numbers).
RANGE_CASES = {
    "plain": (("178", "200"), ("1", "3"), ["3", "190"], ["W", "S"]),
    "hyphens": (
        ("178-10", "200-12"),
        ("178-11", "200-13"),
        ["178-10", "200-12", "190-22", "178-11", "200-13", "190-21"],
        ["168-22", "222-22", "168-09", "200-15"],
    ),
    "zero": (("0", "0"), ("178-11", "200-13"), [""], []),
    "blank": (("", ""), ("178-11", "200-13"), [""], []),
    "padded": (
        ("178-012", "200-004"),
        ("178-011", "200-003"),
        ["200-03", "178-11", "192-11", "200-04", "178-12", "199-12"],
        ["999-99", "102-01", "999-98", "102-00"],
    ),
}


def create_clean_segments(spark, *rows):
    return clean_segments(table(spark, "street_segments", rows))


def create_clean_tickets(spark, *rows):
    return clean_tickets(table(spark, "parking_tickets", rows))


def test_house_numbers_match_range_for_their_street_side(spark):
    cases = RANGE_CASES.items()
    segments = (
        segment(n, left, right, name)
        for n, (name, (right, left, _, _)) in enumerate(cases, 1)
    )
    tickets = (
        ticket(house, name)
        for name, (_, _, matching, non_matching) in cases
        for house in matching + non_matching
    )
    matched_df = SegmentMatcher(create_clean_segments(spark, *segments)).matched(
        create_clean_tickets(spark, *tickets)
    )
    assert collect_sorted_rows(matched_df, "street", "house_number") == sorted(
        (name, h) for name, case in cases for h in case[2]
    )


def test_report_matches_smallest_positive_id_and_includes_all_segments(
    spark, at_either_size
):
    segments_df = create_clean_segments(
        spark,
        segment(-1),
        segment(0),
        segment(9),
        segment(4, ("1", "9"), full_stree="ELM STREET"),
    )
    tickets_df = create_clean_tickets(
        spark,
        ticket(),
        ticket(street="Elm Street", year=2018),
        ticket(year=2018),
        ticket("11"),
    )
    assert collect_sorted_rows(build_trend_report(tickets_df, segments_df)) == [
        (-1, 0, 0, 0, 0, 0, 0.0),
        (0, 0, 0, 0, 0, 0, 0.0),
        (4, 0, 1, 0, 2, 0, 0.5),
        (9, 0, 1, 0, 0, 0, 0.0),
    ]


def test_tagged_counts_and_slopes(spark):
    expected = [
        (1000, 0, 0, 0, 2, 3, 1.0),
        (2000, 0, 1, 2, 0, 0, 1.0),
        (3000, 0, 1, 2, 3, 0, 1.0),
        (4000, 0, 0, 3, 2, 1, -1.0),
    ]
    rows = [
        {"physicalid": physicalid, "issue_date": f"1/1/{year}"}
        for physicalid, *counts, _ in expected
        for year, count in enumerate(counts, 2015)
        for _ in range(count)
    ]
    assert (
        collect_sorted_rows(
            tagged_report(clean_tagged_tickets(table(spark, "tagged_tickets", rows)))
        )
        == expected
    )


def test_duplicated_and_repartitioned_inputs_double_report_values(spark, sample_dir):
    tickets_df = clean_tickets(read_table(spark, sample_dir, "parking_tickets"))
    segments_df = read_table(spark, sample_dir, "street_segments")
    baseline = collect_sorted_rows(
        build_trend_report(tickets_df, clean_segments(segments_df))
    )
    doubled_df = build_trend_report(
        tickets_df.union(tickets_df).repartition(5),
        clean_segments(segments_df.union(segments_df).repartition(7)),
    )
    assert collect_sorted_rows(doubled_df) == [
        (physicalid, *(2 * value for value in values))
        for physicalid, *values in baseline
    ]


def test_reconciliation_fails_when_report_drops_tickets(spark):
    counts_df = spark.sql("SELECT 2L AS physicalid, 3L AS y2016, 3L AS tickets")
    with pytest.raises(ReportReconciliationError):
        build_reconciled_report(
            counts_df, create_clean_segments(spark, segment(1)), range(2016, 2017)
        )


def test_segment_year_counts_are_exported_in_order(
    spark, sample_dir, tmp_path, as_if_large
):
    row_count = segment_year_counts(spark, sample_dir, str(tmp_path)).count()
    part_files = sorted(tmp_path.glob("part-*"))
    row_numbers = [
        int(line.split(",")[-1])
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    assert len(part_files) > 1 and row_numbers == list(range(1, row_count + 1))


def test_small_segment_table_is_broadcast_without_shuffling_tickets(spark, sample_dir):
    plan = get_final_plan(ticket_segment_match(spark, sample_dir))
    assert "BroadcastHashJoin" in plan
    assert not any(
        fragment in plan
        for fragment in (
            "ShuffleQueryStage",
            "NestedLoop",
            "Python",
            "violation_description",
        )
    )


def test_skewed_address_is_split_when_segment_table_is_large(spark, as_if_large):
    tickets_df = spark.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS summons_number",
        "1L AS borocode",
        "'elm st' AS street",
        "if(id % 9 = 0, id, 3) AS house_no",
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    matcher = SegmentMatcher(create_clean_segments(spark, segment(1)))
    with settings(spark, skew_join_conf):
        # Pre-aggregated rows are not salted, so adaptive query execution must split the skewed partitions.
        assert "skew=true" in get_final_plan(
            matcher.matched(tickets_df, added_up=True).agg(F.max("summons_number"))
        )
    partition_counts = [
        count
        for _, count in matcher.matched(tickets_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert max(partition_counts) < 0.8 * sum(partition_counts)
    assert matcher._weighted(tickets_df).filter("house_no = 3").count() == 1


def test_duplicate_tickets_are_spread_across_partitions_when_segment_table_is_large(
    spark, as_if_large
):
    tickets_df = spark.range(60_000, numPartitions=24).selectExpr(
        "1L AS borocode",
        "if(id % 2 = 0, 'elm st', string(id)) AS street",
        "3L AS house_no",
    )
    matcher = SegmentMatcher(
        create_clean_segments(spark, segment(2), segment(1, ("1", "99999")))
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        partition_sums = (
            matcher.locate(tickets_df)
            .groupBy(F.spark_partition_id())
            .agg(F.sum("physicalid"))
            .collect()
        )
    duplicate_counts = [count or 0 for _, count in partition_sums]
    assert sum(duplicate_counts) == 30_000 and max(duplicate_counts) <= 10_000
