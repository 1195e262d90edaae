"""Tests for retries of tasks that fail after processing all rows, simulating executor loss. Tickets are synthetic."""

from pyspark import TaskContext

from curbtally.plans.ingest import ingest_tickets
from curbtally.plans.matching import SegmentMatcher
from curbtally.plans.report import build_trend_report
from curbtally.plans.segments import clean_segments
from curbtally.plans.tickets import clean_tickets
from tests.support import collect_sorted_rows, segment, table, ticket, ticket_line

TICKETS = [ticket(year=2015)] * 300 + [ticket(year=2016)] * 500 + [ticket("999")] * 40


def inject_task_failure(df):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    return df.mapInArrow(fail_first_attempt, df.schema)


def test_ingest_writes_and_counts_each_line_once_after_task_retry(spark, tmp_path):
    lines = [*map(ticket_line, TICKETS), "too,short"]
    lines_df = table(
        spark,
        "ticket_lines",
        [{"line_no": n, "line_text": text} for n, text in enumerate(lines)],
    )
    result = ingest_tickets(inject_task_failure(lines_df), None, str(tmp_path))
    assert {status: count for status, count in result.line_counts.items() if count} == {
        "accepted": 840,
        "short": 1,
    }
    assert collect_sorted_rows(result.accepted, "line_no") == [(n,) for n in range(840)]


def test_matching_does_not_drop_or_duplicate_tickets_after_task_retry(
    spark, as_if_large
):
    tickets_df = clean_tickets(
        inject_task_failure(table(spark, "parking_tickets", TICKETS))
    )
    segments_df = clean_segments(table(spark, "street_segments", [segment(1)]))
    assert collect_sorted_rows(build_trend_report(tickets_df, segments_df)) == [
        (1, 300, 500, 0, 0, 0, 200.0)
    ]
    assert SegmentMatcher(segments_df).matched(tickets_df).count() == 800
