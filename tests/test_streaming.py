"""Test each streaming job with late and duplicate rows, restarting it after a batch is written but not committed."""

import os
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest

from curbtally.plans.matching import SegmentMatcher
from curbtally.plans.segments import clean_segments
from curbtally.streaming.alerts import HotspotAlerts
from curbtally.streaming.folder_report import FileStreamReport
from curbtally.streaming.matching import (
    DistinctTicketCounts,
    MatchedTicketSink,
    WeeklyMatchRate,
)
from curbtally.streaming.runner import read_table_stream
from tests.support import (
    TICKET_HEADER,
    create_arrow_table,
    collect_sorted_rows,
    segment,
    table,
    ticket,
    ticket_line,
    write_lines,
)

SUNDAY = datetime(2018, 1, 7, 23, 59)
MONDAY = datetime(2018, 1, 8)
TICKET_BATCHES = [
    [
        ticket(loaded_at=MONDAY),
        ticket(loaded_at=MONDAY),
        ticket("999", loaded_at=MONDAY),
    ],
    [
        ticket(street="Elm St", loaded_at=MONDAY),
        ticket("5", loaded_at=SUNDAY),
        ticket(year=2014),
    ],
]


@pytest.fixture(scope="module")
def segments(spark):
    return clean_segments(
        table(spark, "street_segments", [segment(1), segment(2, name="OAK ST")])
    )


@pytest.fixture(scope="module")
def matcher(segments):
    return SegmentMatcher(segments)


def delete_last_commit(job_dir):
    """Simulate a crash between writing a batch and committing it to the checkpoint, so Spark replays the batch."""
    last_commit = max(
        (job_dir / "progress/commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_with_restarts(spark, job_dir, job_factory, table_name, batches):
    (job_dir / "inbox").mkdir()
    for batch_index, rows in enumerate(batches):
        pq.write_table(
            create_arrow_table(table_name, rows),
            job_dir / f"inbox/{batch_index}.parquet",
        )
        job = job_factory(str(job_dir))
        job.start(
            read_table_stream(spark, str(job_dir / "inbox"), table_name)
        ).awaitTermination()
        delete_last_commit(job_dir)
    return collect_sorted_rows(job.read())


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            MatchedTicketSink,
            [(1, 2016, 1, "elm st", 3, 1)] * 3 + [(1, 2016, 1, "elm st", 5, 1)],
        ),
        (DistinctTicketCounts, [(1, 2016, 2)]),
        (
            WeeklyMatchRate,
            [(date(2018, 1, 1), 1, 1, 1, 1.0), (date(2018, 1, 8), 1, 4, 3, 0.75)],
        ),
    ],
)
def test_ticket_streams_count_rows_exactly_once(
    spark, matcher, tmp_path, job, expected
):
    job_factory = partial(job, spark, matcher=matcher)
    assert (
        run_with_restarts(
            spark, tmp_path, job_factory, "parking_tickets", TICKET_BATCHES
        )
        == expected
    )


def test_alert_is_emitted_once_in_triggering_batch(spark, tmp_path):
    def make_tagged_tickets(physicalid, month, count):
        return [{"physicalid": physicalid, "issue_date": f"{month}/2/2015"}] * count

    batches = [
        make_tagged_tickets(1, 1, 12)
        + make_tagged_tickets(2, 1, 9)
        + make_tagged_tickets(0, 1, 20),
        make_tagged_tickets(1, 1, 10) + make_tagged_tickets(2, 2, 9),
        make_tagged_tickets(2, 1, 1),
    ]
    alerts = run_with_restarts(
        spark,
        tmp_path,
        lambda job_dir: HotspotAlerts(spark, job_dir),
        "tagged_tickets",
        batches,
    )
    assert alerts == [(1, date(2015, 1, 1), 12), (2, date(2015, 1, 1), 10)]


def test_file_stream_report_ingests_raw_files_incrementally(segments, tmp_path):
    input_dir = tmp_path / "inbox"
    write_lines(input_dir / "new.csv", [TICKET_HEADER, ticket_line(ticket(year=2017))])
    report = FileStreamReport(str(tmp_path), segments)
    report.start(str(input_dir)).awaitTermination()
    assert collect_sorted_rows(report.read())[0] == (1, 0, 0, 1, 0, 0, 0.0)

    delete_last_commit(tmp_path)
    backdated_file = write_lines(
        input_dir / "old.csv", [*[ticket_line(ticket(year=2015))] * 2, "too,short"]
    )
    os.utime(backdated_file, (10**9, 10**9))
    report = FileStreamReport(str(tmp_path), segments)
    report.start(str(input_dir)).awaitTermination()
    assert collect_sorted_rows(report.read()) == [
        (1, 2, 0, 1, 0, 0, -0.5),
        (2, 0, 0, 0, 0, 0, 0.0),
    ]
    assert collect_sorted_rows(report.quarantined(), "reason", "line_text") == [
        ("no_slash", TICKET_HEADER),
        ("short", "too,short"),
    ]
