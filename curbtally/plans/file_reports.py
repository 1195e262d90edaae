"""End-to-end jobs that read raw CSV files and write each variant of the report as CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.functions.addresses import house_number, strict_house_number
from curbtally.functions.text import integer
from curbtally.operators.concurrency import run_concurrently
from curbtally.operators.materialize import checkpoint
from curbtally.operators.yearly import REPORT_YEARS
from curbtally.plans.ingest import (
    IngestResult,
    accepted,
    ingest_segments,
    ingest_tickets,
    validate_segment_lines,
    validate_ticket_lines,
    parse_strict_segment_versions,
)
from curbtally.plans.matching import SegmentMatcher
from curbtally.plans.report import (
    build_reconciled_report,
    report_schema,
    tagged_report,
    build_trend_report,
)
from curbtally.plans.segments import deduplicate_segments
from curbtally.plans.tickets import HouseNumberParser, clean_tagged_tickets
from curbtally.sources.csv_files import (
    read_first_lines,
    get_header_from_files,
    read_lines,
)
from curbtally.sources.filesystem import StoragePath
from curbtally.sources.layouts import tagged_layout
from curbtally.sources.sinks import write_csv_file, write_csv_dir


def write_report(
    spark: SparkSession,
    segment_path: str,
    ticket_pattern: str,
    output: str,
    ingest_folder: str | None = None,
    years: range = REPORT_YEARS,
) -> dict[str, dict[str, int]]:
    """Run the main job, overwriting ``output`` with a headerless CSV directory sorted by segment id.

    Clean rows and quarantined lines from both inputs are written to ``ingest_folder``, which defaults to
    ``<output>_ingest``. Returns the accepted line count and the rejected line counts by reason for each input.
    """
    ingest_dir = ingest_folder or f"{output.rstrip('/')}_ingest"
    segment_lines = read_lines(spark, segment_path)
    ticket_lines = read_lines(spark, ticket_pattern)

    def ingest_and_index_segments() -> tuple[IngestResult, SegmentMatcher]:
        result = ingest_segments(
            segment_lines,
            get_header_from_files(segment_lines),
            f"{ingest_dir}/segments",
        )
        return result, SegmentMatcher(result.accepted)

    def run_ticket_ingest() -> IngestResult:
        return ingest_tickets(
            ticket_lines,
            get_header_from_files(ticket_lines),
            f"{ingest_dir}/tickets",
            years,
        )

    (segments, matcher), tickets = run_concurrently(
        spark, ingest_and_index_segments, run_ticket_ingest
    )
    report = build_reconciled_report(
        matcher.yearly_counts(tickets.accepted, years), segments.accepted, years
    )
    write_csv_dir(report, output, ["physicalid"], replace=True)
    return {"segments": segments.line_counts, "tickets": tickets.line_counts}


def publish_report(
    spark: SparkSession,
    segment_path: str,
    ticket_files: str,
    output: str,
    years: range = REPORT_YEARS,
) -> None:
    """Write the report for a comma-separated list of ticket files, failing if ``output`` already exists.

    A file is counted once for each time it is listed. Segments whose id is not all digits are excluded.
    """
    if StoragePath(spark, output).exists():
        raise FileExistsError(f"A report is already published at {output}.")
    lines = read_lines(spark, segment_path)
    segment_rows = accepted(
        validate_segment_lines(lines, get_header_from_files(lines), unsigned_ids=True)
    )
    tickets = _read_tickets(
        spark, [path for path in ticket_files.split(",") if path], years, house_number
    )
    report = build_trend_report(
        tickets, checkpoint(deduplicate_segments(segment_rows)), years
    )
    write_csv_dir(report, output, ["physicalid"], replace=False)


def write_strict_report(
    spark: SparkSession,
    segment_path: str,
    ticket_pattern: str,
    output_file: str,
    years: range = REPORT_YEARS,
) -> None:
    """Write the report using strict parsing rules, overwriting ``output_file`` with a single CSV file.

    Segment columns are resolved by name, and every version of a segment can match, not just one per id. House
    numbers must consist of digits and hyphens, so tickets without a house number are not counted.
    """
    versions = checkpoint(
        parse_strict_segment_versions(
            read_lines(spark, segment_path), read_first_lines(spark, segment_path)
        )
    )
    tickets = _read_tickets(spark, ticket_pattern, years, strict_house_number)
    counts = SegmentMatcher(versions).yearly_counts(tickets, years)
    report = build_reconciled_report(
        counts, versions.select("physicalid").distinct(), years
    )
    write_csv_file(report, output_file, ["physicalid"])


def write_tagged_report(
    spark: SparkSession,
    ticket_pattern: str,
    output: str,
    field_count: int | None = None,
    years: range = REPORT_YEARS,
) -> None:
    """Write the report for tickets already tagged with a segment id, failing if ``output`` already exists."""
    lines = read_lines(spark, ticket_pattern)
    rows = accepted(
        tagged_layout(field_count).parse(lines, get_header_from_files(lines))
    )
    tagged_tickets = clean_tagged_tickets(
        rows.withColumn("physicalid", integer(F.col("physicalid"))), years
    )
    write_csv_dir(
        tagged_report(tagged_tickets, years), output, ["physicalid"], replace=False
    )


def read_report(
    spark: SparkSession, path: str, years: range = REPORT_YEARS
) -> DataFrame:
    """Read a CSV report using the report schema, failing on malformed rows."""
    return spark.read.csv(path, schema=report_schema(years), mode="FAILFAST")


def _read_tickets(
    spark: SparkSession,
    paths: str | Sequence[str],
    years: range,
    read_number: HouseNumberParser,
) -> DataFrame:
    lines = read_lines(spark, paths)
    return accepted(
        validate_ticket_lines(lines, get_header_from_files(lines), years, read_number)
    )
