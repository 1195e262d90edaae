"""Tests for matching tickets to the street map as of their issue date. All tickets and updates are synthetic."""

import random
from datetime import date, timedelta

from curbtally import plain_sql
from curbtally.plans.street_edits import (
    count_as_of,
    match_as_of_issue_date,
    segment_history,
)
from tests.support import (
    assert_matches_sql,
    checkpoints,
    get_final_plan,
    create_dataframe,
    collect_sorted_rows,
    segment,
    ticket,
    write_tables,
)


def segment_update(update_id, effective_on, row, change_type="upsert"):
    return {
        **row,
        "update_id": update_id,
        "effective_on": effective_on,
        "change_type": change_type,
    }


def ticket_on(issue_date, *address):
    return ticket(*address, issue_date=f"{issue_date:%m/%d/%Y}")


def test_checkpoints_address_day_grain_only_for_tickets_updates_may_affect(
    spark, tmp_path, at_either_size
):
    days = [
        date(year, month, 1) for year in range(2015, 2020) for month in range(1, 13)
    ]
    data_dir = write_tables(
        tmp_path,
        parking_tickets=[
            ticket_on(day, str(house)) for day in days for house in range(1, 51)
        ],
        street_segments=[segment(1), segment(2)],
        segment_updates=[segment_update(1, days[-1], segment(1), "delete")],
    )
    with checkpoints(spark) as captured_checkpoints:
        actual = collect_sorted_rows(match_as_of_issue_date(spark, data_dir))
    assert actual == [
        *((1, year, 600) for year in range(2015, 2019)),
        (1, 2019, 550),
        (2, 2019, 50),
    ]
    assert (
        max(checkpointed_df.count() for _, checkpointed_df in captured_checkpoints)
        < 100
    )


def test_skewed_address_is_scanned_once_and_preaggregated_before_shuffle_join(
    spark, tmp_path, as_if_large
):
    data_dir = write_tables(
        tmp_path, parking_tickets=[ticket()] * 3000, street_segments=[segment(1)]
    )
    with checkpoints(spark) as captured_checkpoints:
        assert collect_sorted_rows(match_as_of_issue_date(spark, data_dir)) == [
            (1, 2016, 3000)
        ]
    (scan_plan,) = [
        plan
        for df, _ in captured_checkpoints
        if "violation_county" in (plan := get_final_plan(df))
    ]
    assert "partial_count" in scan_plan.partition("SortMergeJoin")[2]


def test_overlapping_histories_with_nulls_and_duplicates_match_sql(
    spark, tmp_path, at_either_size
):
    rng = random.Random(3)
    days = [date(2016, 12, 27) + timedelta(n) for n in range(10)]
    names = ["ELM ST", "OAK ST", "", None]

    def make_random_segment():
        low = rng.choice([0, 1, 40, 95, 130])
        bounds = (
            str(low) if low else None,
            str(low + rng.choice([-2, 0, 10, 120, 9000])),
        )
        return segment(
            rng.randint(-1, 12),
            bounds,
            bounds,
            rng.choice(names),
            full_stree=rng.choice(names),
        )

    house_numbers = [
        None,
        "",
        "3A",
        *map(str, (1, 2, 40, 45, 50, 99, 100, 101, 135, 250, 4001, 9000, 9999)),
    ]
    tickets = [
        ticket_on(day, house, name)
        for day in days
        for house in house_numbers
        for name in names
    ]
    segments = [make_random_segment() for _ in range(12)]
    updates = [
        segment_update(
            n,
            rng.choice(days),
            make_random_segment(),
            rng.choice(["upsert", "upsert", "delete"]),
        )
        for n in range(20)
    ]
    data_dir = write_tables(
        tmp_path,
        parking_tickets=[
            *tickets,
            *tickets[::3],
            ticket(issue_date=None),
            ticket(violation_county=None),
        ],
        street_segments=[*segments, *segments[:4], segment(None)],
        segment_updates=updates + updates[:5],
    )
    statement = plain_sql.load_sql_statements()["match_as_of_issue_date"]
    assert_matches_sql(match_as_of_issue_date(spark, data_dir), data_dir, statement)


def test_excludes_tickets_with_invalid_date_or_incomplete_address(spark, tmp_path):
    versions_df = segment_history(
        spark, write_tables(tmp_path, street_segments=[segment(1)])
    )
    valid_row = (1, "elm st", 3, "1/2/2016")
    rows = [
        valid_row,
        (*valid_row[:3], "2/30/2016"),
        *((*valid_row[:n], None, *valid_row[n + 1 :]) for n in range(4)),
    ]
    tickets_df = create_dataframe(
        spark,
        "borocode bigint, street string, house_no bigint, issue_date string",
        rows,
    )
    assert collect_sorted_rows(count_as_of(tickets_df, versions_df)) == [(1, 2016, 1)]
