"""CLI tests for jobs that read raw CSV files. The malformed lines are synthetic."""

import json
from datetime import datetime

import pytest

from curbtally.cli import main
from curbtally.plans.deliveries import filter_pending_deliveries
from curbtally.plans.ingest import build_lookup, ingest_tickets
from curbtally.plans.segments import clean_segments
from curbtally.sources.csv_files import (
    NamedLayout,
    read_first_lines,
    get_header_from_files,
    read_lines,
    read_numbered_lines,
)
from curbtally.sources.tables import read_table
from tests.support import (
    SEGMENT_HEADER,
    TICKET_HEADER,
    get_final_plan,
    create_dataframe,
    collect_sorted_rows,
    count_rows_per_partition,
    segment,
    segment_line,
    settings,
    table,
    ticket,
    ticket_line,
    write_lines,
)

SEGMENT_LINES = [
    SEGMENT_HEADER,
    segment_line(segment(10, right=("", "98"))),
    segment_line(segment("010", left=("101", "199"))),
    segment_line(segment(2, name="OAK, OLD")),
    segment_line(segment(-3, name="DOCK")),
    segment_line(segment(4, name="SHORT"), width=29),
    segment_line(segment(5, left=("1A", "9"))),
    '6,"unclosed',
]
TICKET_LINES = [
    TICKET_HEADER,
    ticket_line(ticket(year=2015)),
    ticket_line(ticket(year=2018)),
    ticket_line(ticket("", year=2018)),
    ticket_line(ticket("101", year=2019)),
    ticket_line(ticket(street="oak, old"), width=25),
    TICKET_HEADER,
    "",
    ticket_line(ticket()) + '"x',
    ticket_line(ticket(issue_date="2016-01-01")),
    ticket_line(ticket(issue_date="2/30/2016")),
    ticket_line(ticket(year=2020)),
    ticket_line(ticket(violation_county="ny")),
]


@pytest.fixture
def inputs(spark, tmp_path):
    segments_path = write_lines(tmp_path / "segments.csv", SEGMENT_LINES)
    return segments_path, write_lines(tmp_path / "in/a.csv", TICKET_LINES, "\r\n")


def read_output_lines(output_dir):
    return [
        line
        for part in sorted(output_dir.glob("part-*"))
        for line in part.read_text().splitlines()
    ]


def test_report_overwrites_partial_output_and_reconciles_line_counts(
    spark, inputs, tmp_path, capsys, as_if_large
):
    write_lines(tmp_path / "out/part-99999.csv", ["1,2,"])
    main(["report", inputs[0], str(tmp_path / "in/*.csv"), str(tmp_path / "out")])
    assert read_output_lines(tmp_path / "out") == [
        "-3,0,0,0,0,0,0.0",
        "2,0,1,0,0,0,0.0",
        f"10,1,0,0,2,0,{1 / 3}",
    ]
    rejection_counts = dict.fromkeys(
        ["broken", "short", "no_slash", "bad_date", "out_of_years", "unknown_county"], 1
    )
    assert json.loads(capsys.readouterr().out) == {
        "segments": {
            "accepted": 4,
            "header": 1,
            "broken": 1,
            "short": 1,
            "unreadable": 1,
        },
        "tickets": {"accepted": 5, "header": 2, **rejection_counts},
    }
    quarantined_df = spark.read.parquet(str(tmp_path / "out_ingest/tickets")).filter(
        "outcome = 'quarantined'"
    )
    assert collect_sorted_rows(quarantined_df, "line_text") == sorted(
        (line,) for line in [TICKET_HEADER, *TICKET_LINES[6:]]
    )


@pytest.mark.parametrize("output", ["in", "in/a.csv"])
def test_report_does_not_overwrite_non_report_paths(inputs, tmp_path, output):
    original_bytes = (tmp_path / "in/a.csv").read_bytes()
    with pytest.raises(FileExistsError):
        main(["report", *inputs, str(tmp_path / output)])
    assert (tmp_path / "in/a.csv").read_bytes() == original_bytes


def test_publish_reads_duplicate_input_paths_and_never_overwrites(inputs, tmp_path):
    segments_path, tickets_path = inputs
    expected = ["2,0,2,0,0,0,0.0", f"10,2,0,0,4,0,{2 / 3}"]
    main(
        [
            "publish",
            segments_path,
            f"{tickets_path},{tickets_path}",
            str(tmp_path / "out"),
        ]
    )
    assert read_output_lines(tmp_path / "out") == expected
    with pytest.raises(FileExistsError):
        main(["publish", segments_path, tickets_path, str(tmp_path / "out")])
    assert read_output_lines(tmp_path / "out") == expected


def test_strict_report_overwrites_single_output_file(inputs, tmp_path, as_if_large):
    output = tmp_path / "out/report.csv"
    main(
        [
            "strict-report",
            *inputs,
            write_lines(output, ["stale"]),
            "--first-year",
            "2018",
        ]
    )
    assert output.read_text().splitlines() == [
        "-3,0,0,0.0",
        "2,0,0,0.0",
        "4,0,0,0.0",
        "10,1,1,0.0",
    ]
    assert [path.name for path in output.parent.glob("[!.]*")] == ["report.csv"]


def test_tagged_report_enforces_field_count_option(spark, tmp_path):
    lines = [
        "id,date,note",
        "7,1/1/2015,a",
        '7,1/1/2017,"a,b"',
        "7,2/2/2017,",
        "7,1/1/2019",
        "7,1/1/2019,a,b",
        "x,,",
    ]
    main(
        [
            "tagged-report",
            write_lines(tmp_path / "tagged.csv", lines),
            str(tmp_path / "out"),
            "--field-count",
            "3",
        ]
    )
    assert read_output_lines(tmp_path / "out") == ["7,1,0,2,0,0,0.5"]


def test_staged_files_can_be_queried(spark, inputs, tmp_path):
    data_dir = str(tmp_path / "staged")
    output = str(tmp_path / "out")
    main(
        [
            "stage",
            data_dir,
            "--segments",
            inputs[0],
            "--tickets",
            inputs[1],
            "--loaded-at",
            "2020-01-01",
        ]
    )
    main(["query", "ticket_segment_match", data_dir, "--output", output])
    matches = collect_sorted_rows(
        spark.read.parquet(output), "summons_number", "physicalid", "issue_year"
    )
    assert matches == [(1, 2, 2016), (1, 10, 2015), (1, 10, 2018), (1, 10, 2018)]


def test_staging_is_incremental_and_catch_up_prunes_processed_partitions(
    spark, tmp_path
):
    data_dir = str(tmp_path / "staged")
    for year in (2019, 2020):
        write_lines(
            tmp_path / f"raw/{year}.csv",
            [TICKET_HEADER, ticket_line(ticket(summons_number=year))],
        )
        main(
            [
                "stage",
                data_dir,
                "--tickets",
                str(tmp_path / "raw"),
                "--loaded-at",
                f"{year}-03-04T05:06:07.25",
            ]
        )
    tickets_df = read_table(spark, data_dir, "parking_tickets")
    expected = [(year, datetime(year, 3, 4, 5, 6, 7, 250_000)) for year in (2019, 2020)]
    assert collect_sorted_rows(tickets_df, "summons_number", "loaded_at") == expected
    assert collect_sorted_rows(
        read_table(spark, data_dir, "ticket_lines"), "line_no"
    ) == [(1,), (1,), (2,), (2,)]
    for path in tmp_path.glob(
        "staged/parking_tickets.parquet/*/loaded_at=2019*/*.parquet"
    ):
        path.write_text("would fail if it were read")
    pending_df = filter_pending_deliveries(tickets_df, ["segments", "2019"])
    assert collect_sorted_rows(pending_df, "summons_number", "delivery") == [
        (2020, 2020)
    ]
    assert "PartitionFilters: [((loaded_at" in get_final_plan(pending_df)


def test_single_large_file_is_parsed_in_parallel(spark, at_either_size):
    lines_df = spark.range(60_000, numPartitions=24).selectExpr(
        "'one' AS file_name",
        "id AS line_no",
        "if(id = 0, 'a,b', concat('x,', id)) AS line_text",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        partition_sizes = count_rows_per_partition(
            NamedLayout({"second": "b"}).parse(lines_df)
        )
    assert sum(partition_sizes) == 59_999 and max(partition_sizes) < 0.3 * sum(
        partition_sizes
    )


def test_header_is_read_from_first_non_empty_file(spark, tmp_path):
    write_lines(tmp_path / "A.csv", [])
    write_lines(tmp_path / "B [1] 100%.csv", ["first", *["later"] * 500])
    write_lines(tmp_path / "a.csv", ["other"] * 2000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert get_header_from_files(read_lines(spark, str(tmp_path))) == "first"
        assert collect_sorted_rows(
            read_first_lines(spark, str(tmp_path)), "line_text"
        ) == [("first",), ("other",)]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    for name in "ab":
        write_lines(tmp_path / name, [str(line_no) for line_no in range(1, 700)])
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        numbered_lines = collect_sorted_rows(
            read_numbered_lines(spark, str(tmp_path)), "line_no", "line_text"
        )
    assert numbered_lines == sorted(
        [(line_no, str(line_no)) for line_no in range(1, 700)] * 2
    )


def test_columns_are_resolved_from_per_file_headers(spark):
    files = {
        "twice": ["B,A,B", "1,2,3", "4,", "B,A,B", "", '"x'],
        "lacks": ['"A",b', "5,6"],
        "broken": ['"A,B', "7,8"],
    }
    lines = [
        (name, line_no, text)
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines)
    ]
    lines_df = create_dataframe(
        spark, "file_name string, line_no bigint, line_text string", lines
    )
    assert collect_sorted_rows(NamedLayout({"a": "A", "b": "B"}).parse(lines_df)) == [
        ("broken", 1, None, None),
        ("lacks", 1, "5", None),
        ("twice", 1, "2", "3"),
        ("twice", 2, "", None),
    ]


def test_ingest_is_idempotent_and_partitions_by_year(spark, inputs, tmp_path):
    lines_df = read_lines(spark, inputs[1])
    output_dir = tmp_path / "stored"
    first, second = (
        collect_sorted_rows(
            ingest_tickets(lines_df, TICKET_HEADER, str(output_dir)).accepted
        )
        for _ in range(2)
    )
    assert len(first) == 5 and first == second
    partitions = sorted(
        path.name for path in (output_dir / "outcome=accepted").iterdir()
    )
    assert partitions == [f"issue_year={year}" for year in (2015, 2016, 2018, 2019)]


def test_build_lookup_reports_sizes_and_overwrites_previous_output(spark, tmp_path):
    rows = [segment(1), segment(2, full_stree="ELM STREET"), segment(3, borocode="2")]
    build_lookup(
        clean_segments(table(spark, "street_segments", [segment(9)])), str(tmp_path)
    )
    lookup_df, sizes = build_lookup(
        clean_segments(table(spark, "street_segments", rows)), str(tmp_path)
    )
    assert sizes == {"segments": 3, "keys": 3, "entries": 4}
    assert collect_sorted_rows(lookup_df, "physicalid", "candidates") == [
        (1, 2),
        (2, 1),
        (2, 2),
        (3, 1),
    ]


def test_cli_lists_query_descriptions_and_rejects_unknown_query(capsys):
    main(["list"])
    assert "segment_trend_report: Yearly ticket counts" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no query"):
        main(["query", "nonsense", "anywhere"])
