"""Test the diagnostic queries on small inputs with hand-calculated expected results."""

from collections import Counter

import pytest

from curbtally.plans import (
    breakdowns,
    file_reports,
    heat_map,
    recovery,
    segment_quality,
    sensitivity,
    ticket_quality,
)
from curbtally.plans.staging import stage_segments, stage_tickets
from tests.support import (
    SEGMENT_HEADER,
    TICKET_HEADER,
    linestring,
    collect_sorted_rows,
    segment,
    segment_line,
    ticket,
    ticket_line,
    write_lines,
    write_tables,
)


def test_strict_rule_impact_reconciles_main_and_strict_reports(spark, tmp_path):
    segment_lines = [
        SEGMENT_HEADER,
        segment_line(segment(1, right=("0", "98"))),
        segment_line(segment(1, left=("101", "199"))),
        segment_line(segment(2, left=("101", "199"))),
        segment_line(segment(3, name="OAK ST"), width=29),
    ]
    tickets = [
        ticket("3"),
        ticket(""),
        ticket("1 1"),
        ticket("105"),
        ticket("3", "OAK ST"),
    ]
    segment_file = write_lines(tmp_path / "segments.csv", segment_lines)
    ticket_file = write_lines(
        tmp_path / "tickets.csv", [TICKET_HEADER, *map(ticket_line, tickets)]
    )
    stage_segments(spark, segment_file, str(tmp_path))
    stage_tickets(spark, ticket_file, str(tmp_path), tickets[0]["loaded_at"])
    impact = collect_sorted_rows(sensitivity.strict_rule_impact(spark, str(tmp_path)))
    assert impact == [(1, 2, 0, 1), (2, 0, 1, 0), (3, 0, 0, 1)]

    def compute_report_counts(write_fn, name):
        write_fn(spark, segment_file, ticket_file, f"{tmp_path}/{name}")
        return Counter(
            dict(
                collect_sorted_rows(
                    file_reports.read_report(spark, f"{tmp_path}/{name}"),
                    "physicalid",
                    "y2016",
                )
            )
        )

    counts = compute_report_counts(file_reports.write_report, "main")
    counts.update(
        {
            physicalid: gained - lost_by_number - lost_by_map
            for physicalid, lost_by_number, lost_by_map, gained in impact
        }
    )
    assert counts == compute_report_counts(
        file_reports.write_strict_report, "strict.csv"
    )


def test_recovered_report_includes_matches_from_both_recovery_methods(spark, tmp_path):
    segments = [
        segment(1),
        segment(2, name="ELM STREET", borocode="2"),
        segment(3, name="OAK AVE", borocode="2"),
    ]
    tickets_without_county = [
        ticket(street=name, violation_county=None)
        for name in ("ELM ST", "ELM  ST", "OAK AVENUE")
    ]
    tickets = [ticket(), ticket(street="Elm Street."), *tickets_without_county]
    data_dir = write_tables(tmp_path, parking_tickets=tickets, street_segments=segments)
    assert collect_sorted_rows(
        recovery.borough_from_address(spark, data_dir).dropna(), "physicalid"
    ) == [(1,)]
    assert collect_sorted_rows(
        recovery.match_with_tidied_names(spark, data_dir), "physicalid"
    ) == [(1,)]
    report_df = recovery.recovered_trend_report(spark, data_dir)
    assert collect_sorted_rows(report_df, "physicalid", "y2016", "recovered") == [
        (1, 3, 2),
        (2, 0, 0),
        (3, 1, 1),
    ]


def test_precinct_match_rates(spark, tmp_path):
    addresses = [
        ("3", "ELM ST"),
        ("5", "ELM ST"),
        ("3A", "OAK ST"),
        ("3A", "ELM ST"),
        ("999", "ELM ST"),
    ]
    tickets = [
        *(ticket(*address, violation_precinct="7") for address in addresses),
        ticket(year=2017),
    ]
    data_dir = write_tables(
        tmp_path, parking_tickets=tickets, street_segments=[segment(1)]
    )
    assert collect_sorted_rows(
        ticket_quality.precinct_match_rates(spark, data_dir)
    ) == [
        ("", 2017, 1, 1, 0, 0, 0, 1.0),
        ("7", 2016, 5, 2, 1, 1, 1, pytest.approx(0.4)),
    ]


def test_issue_date_formats(spark, tmp_path):
    dates = [
        "1/2/2015",
        "1/2/2015",
        "3/4/2019",
        "1/2/2020",
        "2/30/2016",
        "2016-01-02",
        None,
    ]
    data_dir = write_tables(
        tmp_path, parking_tickets=[ticket(issue_date=text) for text in dates]
    )
    assert collect_sorted_rows(ticket_quality.issue_date_formats(spark, data_dir)) == [
        ("", "no_slash", 1, 1),
        ("9/9/9999", "accepted", 3, 2),
        ("9/9/9999", "out_of_years", 1, 1),
        ("9/99/9999", "bad_date", 1, 1),
        ("9999-99-99", "no_slash", 1, 1),
    ]


def test_range_bound_values(spark, tmp_path):
    segments = [
        segment(1, ("64-05", "64-005"), (None, "")),
        segment(2, ("64-05", "1 2"), ("9A", "9A")),
    ]
    result_df = segment_quality.range_bound_values(
        spark, write_tables(tmp_path, street_segments=segments)
    )
    assert collect_sorted_rows(result_df) == [
        ("", 0, 0, 2),
        ("1 2", None, 12, 1),
        ("64-005", 6405, 64005, 1),
        ("64-05", 645, 6405, 2),
        ("9A", None, None, 2),
    ]


def test_enforcement_hours(spark, tmp_path):
    issue_times = [
        ("1/2/2015", "1205A"),
        ("01/02/2015", "1259A"),
        ("1/9/2015", "1200A"),
        ("1/5/2015", "0752P"),
    ]
    tickets = [
        ticket(issue_date=day, violation_time=time)
        for day, time in [*issue_times, ("1/5/2015", "1300P")]
    ]
    data_dir = write_tables(
        tmp_path, parking_tickets=tickets, street_segments=[segment(1)]
    )
    expected = [
        (1, 1, -1, 1, 1, 1 / 261),
        (1, 1, 19, 1, 1, 1 / 261),
        (1, 5, 0, 3, 2, 2 / 261),
    ]
    assert (
        collect_sorted_rows(breakdowns.segment_enforcement_hours(spark, data_dir))
        == expected
    )


def test_heat_map_handles_segment_across_and_along_cell_boundaries(spark, tmp_path):
    street_segment = segment(
        1, the_geom=linestring((-250, 0), (500, 0), (500, 0), (500, 250))
    )
    data_dir = write_tables(
        tmp_path, parking_tickets=[ticket()] * 8, street_segments=[street_segment]
    )
    for _ in range(2):
        heat_map.ticket_heat_map(spark, data_dir, f"{tmp_path}/map")
    finest_grid_df = spark.read.parquet(f"{tmp_path}/map/cell_ft=500")
    rounded_df = finest_grid_df.selectExpr(
        "cell_x", "cell_y", "round(street_ft, 6)", "round(y2016, 6)", "y2017"
    )
    assert collect_sorted_rows(rounded_df) == [
        (-1, 0, 250, 2, 0),
        (0, 0, 500, 4, 0),
        (1, 0, 250, 2, 0),
    ]
