"""Tests for stored tables with duplicate, out-of-order and interrupted deliveries."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from curbtally.plans.corrections import CorrectedReport
from curbtally.plans.deliveries import (
    CurrentTickets,
    IncrementalReport,
    MatchedTicketTable,
    matched_year_backfill,
)
from curbtally.plans.matching import SegmentMatcher
from curbtally.plans.report import SegmentCountTable
from curbtally.plans.segments import clean_segments
from curbtally.plans.street_edits import (
    StreetMapTable,
    rematch_after_segment_updates,
    segment_updates_upsert,
)
from curbtally.sources.merged_table import (
    MAX_DIRS_PER_TIER,
    MergedTable,
    PartialAggregateTable,
)
from tests.support import (
    create_dataframe,
    collect_sorted_rows,
    segment,
    table,
    ticket,
    write_tables,
)

SCHEMA = "key bigint, n bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def update(update_id, year, change_type="upsert", **values):
    return {
        "update_id": update_id,
        "change_type": change_type,
        "effective_on": date(year, 1, 1),
        **values,
    }


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


@pytest.fixture
def segments(spark):
    return clean_segments(
        table(spark, "street_segments", [segment(1), segment(2, name="OAK ST")])
    )


def test_merge_is_idempotent_and_removes_superseded_data(spark, tmp_path):
    merged_table = MergedTable(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(merged_table.read()) == []
    merged_table.merge(
        "first", create_dataframe(spark, SCHEMA, [(0, 1), (1, 1)]), add_up
    )
    for delivery in ("second", "third", "third"):
        merged_table.merge(delivery, create_dataframe(spark, SCHEMA, [(1, 1)]), add_up)
    assert collect_sorted_rows(merged_table.read()) == [(0, 1), (1, 3)]
    assert len(list(tmp_path.glob("data/*"))) == 2


def test_appends_and_later_runs_preserve_existing_files(spark, tmp_path):
    merged_table = MergedTable(spark, str(tmp_path), SCHEMA)
    merged_table.append("first", lambda _: create_dataframe(spark, SCHEMA, [(0, 1)]))
    initial_mtimes = get_parquet_mtimes(tmp_path)
    for delivery in ("second", "third", "third"):
        merged_table.append(
            delivery,
            lambda rows: rows.selectExpr("max(key) + 1 AS key", "count(*) AS n"),
        )
    assert collect_sorted_rows(merged_table.read()) == [(0, 1), (1, 1), (2, 2)]
    reopened_table = MergedTable(spark, str(tmp_path), SCHEMA)
    for delivery in ("fourth", "fifth"):
        reopened_table.merge(delivery, create_dataframe(spark, SCHEMA, []), add_up)
    assert (
        initial_mtimes
        and initial_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    )


def test_conflicting_concurrent_write_fails_without_changing_table(spark, tmp_path):
    slow_writer, fast_writer = (
        MergedTable(spark, str(tmp_path), SCHEMA) for _ in range(2)
    )

    def commit_concurrent_write(rows):
        fast_writer.merge("fast", create_dataframe(spark, SCHEMA, [(1, 1)]), add_up)
        return rows

    with pytest.raises(Exception, match="already exists"):
        slow_writer.merge(
            "slow", create_dataframe(spark, SCHEMA, [(2, 2)]), commit_concurrent_write
        )
    assert collect_sorted_rows(slow_writer.read()) == [(1, 1)]
    assert (
        slow_writer.deliveries() == ["fast"] and len(slow_writer.unused_folders()) == 1
    )


def test_report_recovers_from_failure_between_write_and_commit(
    spark, segments, tmp_path, monkeypatch
):
    early_df = table(spark, "parking_tickets", [ticket(year=2015), ticket(year=2016)])
    late_df = table(spark, "parking_tickets", [ticket(year=2015), ticket(year=2015)])
    report = IncrementalReport(str(tmp_path), segments)
    assert report.merge(2016, early_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(MergedTable, "_publish", lambda *_: 1 / 0)
        report.merge(2017, late_df)

    resumed = IncrementalReport(str(tmp_path), segments)
    assert collect_sorted_rows(resumed.read())[0] == (1, 1, 1, 0, 0, 0, 0.0, 2016)
    assert [
        resumed.merge(2016, early_df),
        resumed.merge(2017, late_df),
        resumed.merge(2017, late_df),
    ] == [False, True, False]
    assert collect_sorted_rows(resumed.read()) == [
        (1, 3, 1, 0, 0, 0, -2.0, 2017),
        (2, 0, 0, 0, 0, 0, 0.0, None),
    ]


def test_catch_up_skips_already_merged_deliveries(spark, segments, tmp_path):
    first = ticket(year=2015)
    late = ticket(year=2015, loaded_at=datetime(2018, 1, 1))
    report = IncrementalReport(str(tmp_path), segments)
    report.merge(2015, table(spark, "parking_tickets", [first]))
    for _ in range(2):
        report.catch_up(
            table(spark, "parking_tickets", [first, late, ticket(year=2016)])
        )
    assert collect_sorted_rows(report.read())[0] == (1, 2, 1, 0, 0, 0, -1.0, 2018)


@pytest.mark.parametrize("order", [(2016, 2017, 2016), (2017, 2016)])
def test_corrections_take_precedence_regardless_of_delivery_order(
    spark, tmp_path, order
):
    corrected_at = datetime(2017, 3, 1, 9)
    deliveries = {
        2016: [ticket("1"), ticket("5", summons_number=2**40)],
        2017: [
            ticket("7", loaded_at=corrected_at),
            ticket(None, loaded_at=corrected_at),
        ],
    }
    for year in order:
        CurrentTickets(spark, str(tmp_path)).merge(
            year, table(spark, "parking_tickets", deliveries[year])
        )
    current_df = CurrentTickets(spark, str(tmp_path)).read()
    assert collect_sorted_rows(
        current_df, "summons_number", "house_number", "loaded_on", "copies"
    ) == [
        (1, None, date(2017, 3, 1), 3),
        (2**40, "5", date(2016, 7, 1), 1),
    ]


def test_catch_up_corrects_tickets_from_previous_run(spark, tmp_path):
    first = [ticket("1"), ticket("5", summons_number=2)]
    later = [
        ticket("7", year=2019),
        ticket("8", year=2017, summons_number=3),
        ticket("9", year=2018, summons_number=3),
    ]
    for rows in (first, first + later, first + later):
        current_tickets = CurrentTickets(spark, str(tmp_path))
        current_tickets.catch_up(table(spark, "parking_tickets", rows))
    expected = [(1, "7", 2), (2, "5", 1), (3, "9", 2)]
    assert (
        collect_sorted_rows(
            current_tickets.read(), "summons_number", "house_number", "copies"
        )
        == expected
    )


def test_rebuild_year_preserves_other_partitions(spark, segments, tmp_path):
    matched_table = MatchedTicketTable(spark, str(tmp_path), SegmentMatcher(segments))
    matched_table.load(
        table(spark, "parking_tickets", [ticket(year=2017), ticket(year=2018)])
    )
    initial_mtimes = get_parquet_mtimes(tmp_path / "issue_year=2017")
    for _ in range(2):
        matched_table.rebuild_year(
            2018,
            table(spark, "parking_tickets", [ticket(year=2017), ticket(year=2018)] * 2),
        )
    assert collect_sorted_rows(matched_table.read(), "issue_year") == [
        (2017,),
        (2018,),
        (2018,),
    ]
    matched_table.rebuild_year(
        2018, table(spark, "parking_tickets", [ticket(year=2017)])
    )
    assert collect_sorted_rows(matched_table.read(), "issue_year") == [(2017,)]
    assert (
        initial_mtimes
        and get_parquet_mtimes(tmp_path / "issue_year=2017") == initial_mtimes
    )


def test_late_arriving_stale_update_does_not_restore_deleted_segment(
    spark, segments, tmp_path
):
    first_df = table(
        spark,
        "segment_updates",
        [update(1, 2018, "delete", physicalid=1), update(2, 2018, **segment(3))],
    )
    invalid_update = update(4, 2019, **segment(2, borocode="X"))
    second_df = table(
        spark, "segment_updates", [update(3, 2016, **segment(1)), invalid_update]
    )
    assert StreetMapTable(str(tmp_path), segments).apply("first", first_df)
    reopened_table = StreetMapTable(str(tmp_path), segments)
    assert [
        reopened_table.apply("second", second_df),
        reopened_table.apply("first", first_df),
    ] == [True, False]
    assert collect_sorted_rows(
        reopened_table.read(), "physicalid", "st_label", "update_id"
    ) == [(2, "oak st", None), (3, "elm st", 2)]
    assert collect_sorted_rows(
        reopened_table.quarantined(), "update_id", "bad_field", "delivery"
    ) == [(4, "borocode", "second")]


def test_rematch_does_not_store_zero_counts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        parking_tickets=[ticket(), ticket(), ticket(street="OAK ST")],
        street_segments=[segment(1), segment(5), segment(2, name="OAK ST")],
        segment_updates=[update(1, 2019, "delete", physicalid=1)],
    )
    for _ in range(2):
        changes_df = rematch_after_segment_updates(
            spark, data_dir, f"{tmp_path}/counts"
        )
        assert collect_sorted_rows(changes_df) == [
            (1, 2016, 2, 0, True),
            (5, 2016, 0, 2, False),
        ]
    assert collect_sorted_rows(
        SegmentCountTable(spark, f"{tmp_path}/counts").read()
    ) == [(2, 2016, 1), (5, 2016, 2)]


def test_rematch_after_further_updates_matches_fresh_run(spark, tmp_path):
    base_tables = {
        "parking_tickets": [ticket(), ticket()],
        "street_segments": [segment(1), segment(5), segment(7)],
    }
    deletes = [
        update(1, 2019, "delete", physicalid=1),
        update(2, 2019, "delete", physicalid=5),
    ]
    for feed, expected_id in ((deletes[:1], 5), (deletes, 7), (deletes[:1], 5)):
        data_dir = write_tables(tmp_path, **base_tables, segment_updates=feed)
        changes_df = rematch_after_segment_updates(
            spark, data_dir, f"{tmp_path}/counts"
        )
        assert collect_sorted_rows(changes_df) == [
            (1, 2016, 2, 0, True),
            (expected_id, 2016, 0, 2, False),
        ]
        assert collect_sorted_rows(
            SegmentCountTable(spark, f"{tmp_path}/counts").read()
        ) == [(expected_id, 2016, 2)]


def test_upsert_applies_late_and_new_updates_across_runs(spark, segments, tmp_path):
    invalid_update = update(4, 2016, **segment(2, borocode="X"))
    first = [
        update(1, 2016, **segment(3)),
        invalid_update,
        invalid_update,
        update(9, 2016, **segment(4)),
    ]
    late = update(5, 2017, "delete", physicalid=1)
    new = update(21, 2017, **segment(6))
    for feed, expected_ids in (
        (first, [1, 3, 4]),
        ([*first, late], [3, 4]),
        ([*first, late, new], [3, 4, 6]),
    ):
        data_dir = write_tables(
            tmp_path, street_segments=[segment(1)], segment_updates=feed
        )
        assert [
            row[0]
            for row in collect_sorted_rows(
                segment_updates_upsert(spark, data_dir, f"{tmp_path}/map")
            )
        ] == expected_ids
    assert collect_sorted_rows(
        StreetMapTable(f"{tmp_path}/map", segments).quarantined(), "update_id"
    ) == [(4,)]


def test_backfill_preserves_previously_backfilled_year(spark, tmp_path):
    on_time = [ticket(year=year) for year in range(2015, 2019)]
    late = [row | {"loaded_at": datetime(2020, 1, 1)} for row in on_time]
    data_dir = write_tables(
        tmp_path, parking_tickets=on_time + late, street_segments=[segment(1)]
    )
    output = tmp_path / "matched"
    matched_year_backfill(spark, data_dir, str(output))
    other_year_mtimes = {
        path: mtime
        for path, mtime in get_parquet_mtimes(output).items()
        if path.parent.name != "issue_year=2016"
    }
    backfilled_df = matched_year_backfill(spark, data_dir, str(output), year=2016)
    assert collect_sorted_rows(backfilled_df.groupBy("issue_year").count()) == [
        (2015, 1),
        (2016, 2),
        (2017, 1),
        (2018, 2),
    ]
    assert (
        len(other_year_mtimes) == 3
        and other_year_mtimes.items() <= get_parquet_mtimes(output).items()
    )


def test_compaction_bounds_data_directories_and_commit_files(spark, tmp_path):
    aggregate_table = PartialAggregateTable(spark, str(tmp_path), SCHEMA, add_up)
    num_batches = 2 * MAX_DIRS_PER_TIER + 2
    for batch_id in range(num_batches):
        assert aggregate_table.add(
            batch_id, create_dataframe(spark, SCHEMA, [(batch_id % 2, 1)])
        )
    assert not aggregate_table.add(3, create_dataframe(spark, SCHEMA, [(0, 1)]))
    assert collect_sorted_rows(aggregate_table.read()) == [
        (0, num_batches // 2),
        (1, num_batches // 2),
    ]
    assert len(list(tmp_path.glob("data/*"))) == 4
    assert [path.stat().st_size < 400 for path in tmp_path.glob("commits/*.json")] == [
        True,
        True,
    ]


def test_corrections_retract_counts_exactly_once_after_failure(
    spark, segments, tmp_path, monkeypatch
):
    originals = [ticket(summons_number=number) for number in (1, 2, 3)]
    corrections = [
        originals[0] | {"street_name": "OAK ST"},
        originals[1] | {"violation_county": "?"},
        originals[2],
    ]
    combined_df = table(
        spark,
        "parking_tickets",
        [
            *originals,
            *(row | {"loaded_at": datetime(2018, 1, 1)} for row in corrections),
        ],
    )
    report = CorrectedReport(str(tmp_path), segments)
    report.catch_up(table(spark, "parking_tickets", originals))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CurrentTickets, "add_winners", lambda *_: 1 / 0)
        report.catch_up(combined_df)
    for _ in range(2):
        report.catch_up(combined_df)
    assert collect_sorted_rows(report.read(), "physicalid", "y2016", "withdrawn") == [
        (1, 1, 2),
        (2, 1, 0),
    ]


def test_loading_corrections_does_not_read_existing_data(spark, tmp_path):
    current_tickets = CurrentTickets(spark, str(tmp_path))
    current_tickets.merge(2016, table(spark, "parking_tickets", [ticket()]))
    for path in get_parquet_mtimes(tmp_path):
        path.write_text("would fail if it were read")
    current_tickets.catch_up(
        table(spark, "parking_tickets", [ticket(), ticket("7", year=2017)])
    )
    assert current_tickets.deliveries() == ["2016", "2017"]


def delivered_ticket(year, summons_number, **fields):
    return ticket(
        summons_number=summons_number, loaded_at=datetime(year, 8, 1), **fields
    )


def test_corrected_report_does_not_reread_newly_written_tickets(
    spark, segments, tmp_path, monkeypatch
):
    original_add_winners = CurrentTickets.add_winners

    def write_and_corrupt(*args):
        original_add_winners(*args)
        # Deliberately corrupt the files so that any read fails.
        for path in get_parquet_mtimes(tmp_path / "tickets"):
            path.write_text("would fail if it were read")

    monkeypatch.setattr(CurrentTickets, "add_winners", write_and_corrupt)
    ticket_versions = [
        delivered_ticket(2016, 1),
        delivered_ticket(2017, 1, street="OAK ST"),
        delivered_ticket(2018, 1),
    ]
    report = CorrectedReport(str(tmp_path), segments)
    report.catch_up(table(spark, "parking_tickets", ticket_versions))
    assert collect_sorted_rows(report.read(), "physicalid", "y2016", "withdrawn") == [
        (1, 1, 1),
        (2, 0, 1),
    ]


def test_corrected_report_matches_once_and_tracks_only_duplicate_summonses(
    spark, segments, tmp_path, monkeypatch
):
    original_matched = SegmentMatcher.matched
    summonses_per_call = []

    def spy_matched(matcher, addresses_df):
        summonses_per_call.append(
            collect_sorted_rows(
                addresses_df.select("summons_number").dropna().distinct()
            )
        )
        return original_matched(matcher, addresses_df)

    monkeypatch.setattr(SegmentMatcher, "matched", spy_matched)
    rows = [
        *(delivered_ticket(2016 + number % 2, number) for number in range(10)),
        delivered_ticket(2017, 4, street="OAK ST"),
    ]
    report = CorrectedReport(str(tmp_path), segments)
    report.catch_up(table(spark, "parking_tickets", rows))
    assert collect_sorted_rows(report.read(), "physicalid", "y2016", "withdrawn") == [
        (1, 9, 1),
        (2, 1, 0),
    ]
    assert summonses_per_call == [[(4,)]]


def test_catch_up_handles_older_newer_and_unmatched_deliveries(
    spark, segments, tmp_path, at_either_size
):
    first = [delivered_ticket(2017, number) for number in (1, 2, 3)]
    older = [delivered_ticket(2016, number, street="OAK ST") for number in (1, 2, 4)]
    newer = [
        delivered_ticket(2018, 2),
        delivered_ticket(2018, 3, issue_date="6/15/2017"),
        delivered_ticket(2018, 4, house="999"),
    ]
    for rows in (
        first,
        [*first, *older, *newer, delivered_ticket(2019, 5, street="NOWHERE")],
    ):
        report = CorrectedReport(str(tmp_path), segments)
        report.catch_up(table(spark, "parking_tickets", rows))
    assert collect_sorted_rows(
        report.read(), "physicalid", "y2016", "y2017", "withdrawn"
    ) == [(1, 2, 1, 1), (2, 0, 0, 1)]
    assert CurrentTickets(spark, f"{tmp_path}/tickets").deliveries() == [
        "2017",
        "2016",
        "2018",
        "2019",
    ]
