"""Command-line interface."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from curbtally import catalog
from curbtally.operators.yearly import REPORT_YEARS
from curbtally.plans import file_reports, staging
from curbtally.plans.deliveries import IncrementalReport, MatchedTicketTable
from curbtally.plans.ingest import ingest_segments
from curbtally.plans.matching import read_matcher
from curbtally.plans.segments import read_segments
from curbtally.session import get_session
from curbtally.sources.csv_files import get_header_from_files, read_lines
from curbtally.sources.tables import SCHEMAS, read_table
from curbtally.streaming.alerts import HotspotAlerts
from curbtally.streaming.folder_report import FileStreamReport
from curbtally.streaming.matching import (
    DistinctTicketCounts,
    MatchedTicketSink,
    WeeklyMatchRate,
)
from curbtally.streaming.runner import read_table_stream

_STREAMING_JOBS = {
    "match": MatchedTicketSink,
    "distinct-counts": DistinctTicketCounts,
    "match-rate": WeeklyMatchRate,
}

_ARGUMENTS = {
    "segments": {"help": "segment CSV file, folder or pattern"},
    "tickets": {"help": "ticket CSV file, folder or pattern"},
    "ticket_files": {"help": "comma-separated list of ticket CSV files"},
    "data_dir": {"help": "folder of the staged tables"},
    "output": {"help": "where the result is written"},
    "folder": {"help": "folder in which the job keeps its table and its progress"},
    "inbox": {"help": "folder in which new files appear"},
    "name": {"help": "a name that 'list' shows"},
    "year": {"type": int, "help": "year of issue"},
    "delivery": {"help": "Parquet files with the columns of parking_tickets"},
    "number": {"type": int, "help": "number of the delivery, such as its year or date"},
    "job": {"choices": list(_STREAMING_JOBS)},
    "--segments": {"help": "segment CSV file, folder or pattern"},
    "--tickets": {"help": "ticket CSV file, folder or pattern"},
    "--output": {
        "help": "new folder for the result as Parquet (default: show its first rows)"
    },
    "--first-year": {"type": int, "default": REPORT_YEARS[0]},
    "--last-year": {"type": int, "default": REPORT_YEARS[-1]},
    "--ingest-folder": {
        "help": "where clean rows and quarantined lines go (default: <output>_ingest)"
    },
    "--field-count": {
        "type": int,
        "help": "ignore lines with any other number of fields",
    },
    "--loaded-at": {
        "type": datetime.fromisoformat,
        "help": "time of arrival of the tickets (default: now)",
    },
    "--every": {
        "help": "keep running and look for files this often, such as '5 minutes' (default: catch up and end)"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="curbtally", description="Parking-ticket analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], arg_names: str
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])

    add_command(
        "report",
        _report,
        "segments tickets output --ingest-folder --first-year --last-year",
    )
    add_command(
        "publish", _publish, "segments ticket_files output --first-year --last-year"
    )
    add_command(
        "strict-report",
        _run_strict_report,
        "segments tickets output --first-year --last-year",
    )
    add_command(
        "tagged-report",
        _run_tagged_report,
        "tickets output --field-count --first-year --last-year",
    )
    add_command("stage", _run_staging, "data_dir --segments --tickets --loaded-at")
    add_command("list", _list_queries, "")
    add_command("describe", _describe_query, "name")
    add_command("query", _run_query, "name data_dir --output")
    add_command("merge", _merge, "data_dir folder delivery number --output")
    add_command("backfill", _run_backfill, "data_dir folder year")
    add_command("watch", _run_watch, "segments inbox folder --every --output")
    add_command("stream", _run_stream, "job data_dir inbox folder --every --output")
    add_command("alerts", _alerts, "inbox folder --every --output")

    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("curbtally").setLevel(logging.INFO)
    args.run(args)


def _get_year_range(args: argparse.Namespace) -> range:
    if args.first_year > args.last_year:
        raise SystemExit("--first-year must not be after --last-year")
    return range(args.first_year, args.last_year + 1)


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _report(args: argparse.Namespace) -> None:
    """Write the report from raw CSV files, overwriting any existing report."""
    line_counts = file_reports.write_report(
        get_session(),
        args.segments,
        args.tickets,
        args.output,
        args.ingest_folder,
        _get_year_range(args),
    )
    print(json.dumps(line_counts))


def _publish(args: argparse.Namespace) -> None:
    """Write the report from a list of ticket files; fail if the output exists."""
    file_reports.publish_report(
        get_session(),
        args.segments,
        args.ticket_files,
        args.output,
        _get_year_range(args),
    )


def _run_strict_report(args: argparse.Namespace) -> None:
    """Write the report under strict rules as a single CSV file."""
    file_reports.write_strict_report(
        get_session(), args.segments, args.tickets, args.output, _get_year_range(args)
    )


def _run_tagged_report(args: argparse.Namespace) -> None:
    """Write the report from CSV files of tickets that already have a segment ID."""
    file_reports.write_tagged_report(
        get_session(),
        args.tickets,
        args.output,
        args.field_count,
        _get_year_range(args),
    )


def _run_staging(args: argparse.Namespace) -> None:
    """Load raw CSV files into the staged tables."""
    if not args.segments and not args.tickets:
        raise SystemExit("Give --segments, --tickets or both.")
    if args.segments:
        staging.stage_segments(get_session(), args.segments, args.data_dir)
    if args.tickets:
        staging.stage_tickets(
            get_session(), args.tickets, args.data_dir, args.loaded_at or datetime.now()
        )


def _list_queries(args: argparse.Namespace) -> None:
    """List the available queries."""
    for name, query in sorted(catalog.queries().items()):
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _get_query(args: argparse.Namespace) -> catalog.Query:
    query = catalog.queries().get(args.name)
    if query is None:
        raise SystemExit(f"There is no query {args.name!r}; 'list' shows them all.")
    return query


def _describe_query(args: argparse.Namespace) -> None:
    """Print a query's description."""
    print(inspect.getdoc(_get_query(args)))


def _run_query(args: argparse.Namespace) -> None:
    """Run a query over the staged tables."""
    _write_or_show(_get_query(args)(get_session(), args.data_dir), args)


def _merge(args: argparse.Namespace) -> None:
    """Merge one batch of tickets into a stored report."""
    spark = get_session()
    tickets = spark.read.schema(SCHEMAS["parking_tickets"]).parquet(args.delivery)
    report = IncrementalReport(args.folder, read_segments(spark, args.data_dir))
    print("merged" if report.merge(args.number, tickets) else "already merged")
    _write_or_show(report.read(), args)


def _run_backfill(args: argparse.Namespace) -> None:
    """Rebuild one year of a stored table of matched tickets."""
    spark = get_session()
    table = MatchedTicketTable(spark, args.folder, read_matcher(spark, args.data_dir))
    table.rebuild_year(args.year, read_table(spark, args.data_dir, "parking_tickets"))


def _run_watch(args: argparse.Namespace) -> None:
    """Incrementally update the report counts from a directory of raw ticket files."""
    lines = read_lines(get_session(), args.segments)
    segments = ingest_segments(
        lines, get_header_from_files(lines), f"{args.folder}/segments"
    ).accepted
    report = FileStreamReport(args.folder, segments)
    report.start(args.inbox, args.every).awaitTermination()
    _write_or_show(report.read(), args)


def _run_stream(args: argparse.Namespace) -> None:
    """Run a streaming job on Parquet files with the parking_tickets schema."""
    spark = get_session()
    job = _STREAMING_JOBS[args.job](
        spark, args.folder, read_matcher(spark, args.data_dir)
    )
    job.start(
        read_table_stream(spark, args.inbox, "parking_tickets"), args.every
    ).awaitTermination()
    _write_or_show(job.read(), args)


def _alerts(args: argparse.Namespace) -> None:
    """Raise hotspot alerts from Parquet files with the tagged_tickets schema."""
    spark = get_session()
    alerts = HotspotAlerts(spark, args.folder)
    alerts.start(
        read_table_stream(spark, args.inbox, "tagged_tickets"), args.every
    ).awaitTermination()
    _write_or_show(alerts.read(), args)
