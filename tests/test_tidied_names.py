"""Test recovery of unmatched tickets using normalized street names. All tickets and streets are synthetic."""

import random

from curbtally import plain_sql
from curbtally.operators.materialize import BROADCAST_LIMIT_SETTING
from curbtally.plans.recovery import match_with_tidied_names
from tests.support import (
    assert_matches_sql,
    checkpoints,
    get_final_plan,
    collect_sorted_rows,
    segment,
    settings,
    ticket,
    write_tables,
)


def test_tickets_are_scanned_once_and_filtered_before_shuffle_when_index_is_large(
    spark, tmp_path
):
    segments = [
        segment(n, (f"{n}01", f"{n}99"), (f"{n}00", f"{n}98")) for n in range(1, 21)
    ]
    tickets = [
        *(ticket(str(house)) for house in range(3000)),
        ticket("105", "Elm Street."),
    ]
    data_dir = write_tables(tmp_path, parking_tickets=tickets, street_segments=segments)
    with settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}), checkpoints(
        spark
    ) as recorded_checkpoints:
        result_df = match_with_tidied_names(spark, data_dir)
    assert collect_sorted_rows(result_df, "street", "physicalid") == [
        ("elm street.", 1)
    ]
    plans = [
        get_final_plan(result_df),
        *(get_final_plan(source_df) for source_df, _ in recorded_checkpoints),
    ]
    ticket_scans = [plan for plan in plans if "violation_county" in plan]
    assert len(ticket_scans) == 1 and "ShuffleQueryStage" not in ticket_scans[0]
    assert (
        max(checkpointed_df.count() for _, checkpointed_df in recorded_checkpoints)
        < 100
    )


def test_known_street_name_matches_segments_with_alternate_spelling(spark, tmp_path):
    segments = [
        segment(1, full_stree="ELM STREET"),
        segment(2, ("101", "199"), name="ELM STREET"),
    ]
    tickets = [
        ticket(house, name)
        for house in ("3", "105")
        for name in ("ELM ST", "ELM ST", "ELM STREET")
    ]
    result_df = match_with_tidied_names(
        spark, write_tables(tmp_path, parking_tickets=tickets, street_segments=segments)
    )
    assert (
        collect_sorted_rows(result_df, "street", "house_no", "physicalid")
        == [("elm st", 105, 2)] * 2
    )


def test_mixed_spellings_with_nulls_and_duplicates(spark, tmp_path, at_either_size):
    rng = random.Random(5)
    street_variants = [
        [f"{n} ST", f"{n}TH STREET", f" {n} St.", f"{n + 1} ST", None, "", " . "]
        for n in range(30)
    ]

    def make_random_segment(names):
        low = rng.choice([0, 100, 200])
        bounds = (str(low) if low else None, str(low + rng.choice([-1, 99, 150, 5000])))
        label, full_name = rng.choices(names, k=2)
        return segment(
            rng.randint(-9, 200),
            bounds,
            bounds,
            label,
            full_stree=full_name,
            borocode=rng.choice("12"),
        )

    segments = [
        make_random_segment(names) for names in street_variants for _ in range(5)
    ]
    tickets = [
        ticket(house, name, violation_county=county, summons_number=rng.randrange(50))
        for names in street_variants
        for name in names
        for house in (None, "3A", "7", "120", "231", "4000")
        for county in ("NY", "BX", None)
    ]
    data_dir = write_tables(
        tmp_path,
        parking_tickets=tickets + tickets[::4],
        street_segments=[*segments, *segments[:9], segment(None)],
    )
    statement = plain_sql.load_sql_statements()["match_with_tidied_names"]
    assert_matches_sql(match_with_tidied_names(spark, data_dir), data_dir, statement)
