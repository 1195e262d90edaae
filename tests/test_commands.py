"""End-to-end tests for the CLI commands that persist results. All tickets are synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from curbtally import catalog
from curbtally.cli import main
from tests.support import (
    SEGMENT_HEADER,
    create_arrow_table,
    collect_sorted_rows,
    segment,
    segment_line,
    ticket,
    ticket_line,
    write_lines,
    write_tables,
)

TICKETS = [ticket(year=2015), ticket(year=2016), ticket(year=2016), ticket("999")]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path, parking_tickets=TICKETS, street_segments=[segment(1)])


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        main([*map(str, args), "--output", output_path])
        return collect_sorted_rows(spark.read.parquet(output_path))

    return run_command


def create_inbox(base_dir, table_name, rows):
    (base_dir / "inbox").mkdir()
    pq.write_table(
        create_arrow_table(table_name, rows), base_dir / "inbox/rows.parquet"
    )
    return base_dir / "inbox"


def test_merge_is_idempotent(run, data_dir, tmp_path, capsys):
    batch_dir = create_inbox(tmp_path, "parking_tickets", TICKETS)
    for _ in range(2):
        assert run("merge", data_dir, tmp_path / "report", batch_dir, 7) == [
            (1, 1, 2, 0, 0, 0, 1.0, 7)
        ]
    assert capsys.readouterr().out.splitlines() == ["merged", "already merged"]


def test_backfill_writes_only_requested_year(spark, data_dir, tmp_path):
    main(["backfill", data_dir, str(tmp_path / "matched"), "2016"])
    assert (
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "matched")), "issue_year", "physicalid"
        )
        == [(2016, 1)] * 2
    )


def test_watch_writes_report_to_output(run, tmp_path):
    segments_path = write_lines(
        tmp_path / "segments.csv", [SEGMENT_HEADER, segment_line(segment(1))]
    )
    for count in (1, 2):
        write_lines(tmp_path / f"inbox/{count}.csv", [ticket_line(ticket())])
        assert run("watch", segments_path, tmp_path / "inbox", tmp_path / "job") == [
            (1, 0, count, 0, 0, 0, 0.0)
        ]


def test_stream_writes_table_to_output(run, data_dir, tmp_path):
    input_dir = create_inbox(tmp_path, "parking_tickets", TICKETS)
    assert run("stream", "distinct-counts", data_dir, input_dir, tmp_path / "job") == [
        (1, 2015, 1),
        (1, 2016, 1),
    ]


def test_alerts_command_writes_alerts_to_output(run, tmp_path):
    input_dir = create_inbox(
        tmp_path, "tagged_tickets", [{"physicalid": 4, "issue_date": "3/9/2017"}] * 11
    )
    assert run("alerts", input_dir, tmp_path / "job") == [(4, date(2017, 3, 1), 11)]


def test_describe_prints_query_description(capsys):
    main(["describe", "unmatched_tickets"])
    assert "unknown_street" in capsys.readouterr().out


def test_readme_lists_every_query(pytestconfig):
    readme = (pytestconfig.rootpath / "README.md").read_text(encoding="utf-8")
    assert [name for name in catalog.queries() if f"`{name}`" not in readme] == []
