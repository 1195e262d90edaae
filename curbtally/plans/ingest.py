"""Ingest raw CSV lines into clean tables.

Each line is parsed once. A single write routes it to either the ``outcome=accepted`` partition or, with its reject
reason and raw text, the ``outcome=quarantined`` partition. This requires no shuffle and preserves every line.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.functions.addresses import house_number
from curbtally.functions.dates import is_date, extract_year
from curbtally.functions.text import integer, is_digits
from curbtally.operators.groups import least, sum_aggregate, with_group_totals
from curbtally.operators.materialize import checkpoint, evaluate_once, observe
from curbtally.operators.yearly import REPORT_YEARS
from curbtally.plans.segments import (
    BOUND_COLUMNS,
    explode_street_names,
    parse_segments,
    deduplicate_segments,
    get_valid_versions,
)
from curbtally.plans.tickets import (
    ADDRESS_COLUMNS,
    STREET_COLUMNS,
    HouseNumberParser,
    with_address,
)
from curbtally.sources.csv_files import get_header_from_table
from curbtally.sources.filesystem import create_scratch_dir
from curbtally.sources.layouts import (
    NAMED_SEGMENT_LAYOUT,
    SEGMENT_LAYOUT,
    TICKET_LAYOUT,
)
from curbtally.sources.sinks import overwrite_table
from curbtally.sources.tables import read_table

log = logging.getLogger(__name__)

# Reasons for rejecting a line, in the order they are checked.
TICKET_REJECT_REASONS = (
    "header",
    "broken",
    "short",
    "no_slash",
    "bad_date",
    "out_of_years",
    "unknown_county",
)
SEGMENT_REJECT_REASONS = ("header", "broken", "short", "unreadable")


@dataclass(frozen=True)
class IngestResult:
    """The stored output of an ingest, with line counts for ``accepted`` and for each reject reason."""

    accepted: DataFrame
    quarantined: DataFrame
    line_counts: dict[str, int]


def validate_ticket_lines(
    lines: DataFrame,
    header: str | None,
    years: range = REPORT_YEARS,
    read_number: HouseNumberParser = house_number,
) -> DataFrame:
    """Add ``issue_year``, the address columns and a reject ``reason`` (null for valid tickets) to each line."""
    date = F.col("issue_date")
    parsed = with_address(TICKET_LAYOUT.parse(lines, header), read_number)
    with_year = evaluate_once(
        parsed, issue_year=F.when(is_date(date), extract_year(date))
    )
    reason = (
        F.when(~date.contains("/"), "no_slash")
        .when(F.isnull("issue_year"), "bad_date")
        .when(~F.col("issue_year").between(years[0], years[-1]), "out_of_years")
        .when(F.isnull("borocode"), "unknown_county")
    )
    return with_year.select(
        *lines.columns,
        "issue_year",
        *ADDRESS_COLUMNS,
        F.coalesce("reason", reason).alias("reason"),
    )


def validate_segment_lines(
    lines: DataFrame, header: str | None, *, unsigned_ids: bool = False
) -> DataFrame:
    """Add the parsed values and a reject ``reason`` (null for valid segments) to each line.

    With ``unsigned_ids``, an id that is not all digits is rejected as ``unreadable``.
    """
    raw_id = F.col("physicalid")
    segment_id = (
        F.when(is_digits(raw_id), integer(raw_id)) if unsigned_ids else integer(raw_id)
    )
    parsed = parse_segments(
        SEGMENT_LAYOUT.parse(lines, header).withColumn("physicalid", segment_id)
    )
    reason = F.coalesce("reason", F.when(F.isnotnull("bad_field"), "unreadable"))
    return parsed.select(
        *lines.columns, "physicalid", "segment", "bad_field", reason.alias("reason")
    )


def accepted(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return validated_lines.filter("reason IS NULL").drop("reason", "line_text")


def parse_strict_segment_versions(
    lines: DataFrame, first_lines: DataFrame | None = None
) -> DataFrame:
    """Return all distinct valid segment versions, resolving columns by name; see `NamedLayout.parse`."""
    rows = NAMED_SEGMENT_LAYOUT.parse(lines, first_lines).dropna()
    return get_valid_versions(
        parse_segments(rows.withColumn("physicalid", integer(F.col("physicalid"))))
    )


def ingest_tickets(
    lines: DataFrame, header: str | None, output_dir: str, years: range = REPORT_YEARS
) -> IngestResult:
    """Write clean tickets, partitioned by ``issue_year``, and rejected lines, overwriting any previous run."""
    partition_year = F.expr("if(reason IS NULL, issue_year, NULL)")
    validated_lines = validate_ticket_lines(lines, header, years).withColumn(
        "issue_year", partition_year
    )
    return _write_ingest_output(
        validated_lines,
        lines.columns,
        TICKET_REJECT_REASONS,
        output_dir,
        ["issue_year"],
    )


def ingest_segments(
    lines: DataFrame, header: str | None, output_dir: str
) -> IngestResult:
    """Write validation results to ``lines/`` and deduplicated segments to ``table/``, overwriting any previous run."""
    result = _write_ingest_output(
        validate_segment_lines(lines, header),
        lines.columns,
        SEGMENT_REJECT_REASONS,
        f"{output_dir}/lines",
    )
    return replace(
        result,
        accepted=overwrite_table(
            deduplicate_segments(result.accepted), f"{output_dir}/table"
        ),
    )


def build_lookup(segments: DataFrame, output: str) -> tuple[DataFrame, dict[str, int]]:
    """Write a lookup table with one row per segment and street name, plus the number of ``candidates`` per key.

    Returns the stored table and its ``segments``, ``keys`` and ``entries`` counts.
    """
    segment_names = explode_street_names(checkpoint(segments))
    entries = with_group_totals(
        segment_names,
        STREET_COLUMNS,
        "physicalid",
        candidates=sum_aggregate(F.lit(1)),
        first=least("physicalid"),
    )
    observed, metrics = observe(
        entries,
        segments=F.expr("count_if(street = st_label)"),
        keys=F.expr("count_if(physicalid = first)"),
        entries=F.count("*"),
    )
    stored = overwrite_table(
        observed.select(
            "street", "borocode", "physicalid", *BOUND_COLUMNS, "candidates"
        ),
        output,
    )
    log.info("Address lookup stored in %s: %s", output, metrics.get)
    return stored, metrics.get


def _write_ingest_output(
    validated_lines: DataFrame,
    line_columns: Sequence[str],
    reasons: Sequence[str],
    output_dir: str,
    partition_by: Sequence[str] = (),
) -> IngestResult:
    observed, line_counts = observe(
        validated_lines,
        accepted=F.expr("count_if(reason IS NULL)"),
        **{reason: F.expr(f"count_if(reason = '{reason}')") for reason in reasons},
    )
    outcomes = observed.withColumns(
        {
            "outcome": F.expr("if(reason IS NULL, 'accepted', 'quarantined')"),
            "line_text": F.expr("if(reason IS NULL, NULL, line_text)"),
        }
    )
    stored = overwrite_table(outcomes, output_dir, ["outcome", *partition_by])
    log.info("Lines stored in %s: %s", output_dir, line_counts.get)
    return IngestResult(
        stored.filter("outcome = 'accepted'").drop("outcome", "reason", "line_text"),
        stored.filter("outcome = 'quarantined'").select(*line_columns, "reason"),
        line_counts.get,
    )


def read_validated_ticket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged ticket lines and add their parsed values and any reject reason."""
    lines = read_table(spark, data_dir, "ticket_lines")
    return validate_ticket_lines(lines, get_header_from_table(lines))


def read_segments_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the staged segment lines into one clean row per segment, without writing any output."""
    lines = read_table(spark, data_dir, "segment_lines")
    return deduplicate_segments(
        accepted(validate_segment_lines(lines, get_header_from_table(lines)))
    )


def ticket_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest raw ticket lines into a clean table so downstream jobs do not have to parse them again.

    Returns one row per accepted line. ``output`` holds the tickets, partitioned by issue year, and the quarantined
    lines. A rerun overwrites both.
    """
    lines = read_table(spark, data_dir, "ticket_lines")
    return ingest_tickets(
        lines,
        get_header_from_table(lines),
        output or create_scratch_dir(spark, "tickets"),
    ).accepted


def segment_file_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest raw segment lines into a deduplicated segment table.

    Returns one row per segment, with the number of accepted ``copies``. ``output`` also holds the quarantined lines.
    """
    lines = read_table(spark, data_dir, "segment_lines")
    return ingest_segments(
        lines,
        get_header_from_table(lines),
        output or create_scratch_dir(spark, "segments"),
    ).accepted


def ticket_line_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write rejected ticket lines with their raw text so they can be repaired.

    Each line is labelled with the first applicable reason in `TICKET_REJECT_REASONS`.
    """
    rejects = read_validated_ticket_lines(spark, data_dir).filter("reason IS NOT NULL")
    output_dir = output or create_scratch_dir(spark, "ticket-rejects")
    return overwrite_table(
        rejects.select("file_name", "line_no", "reason", "line_text"), output_dir
    )


def segment_lookup_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a street lookup table for other tools from the raw lines, with one row per segment and distinct name.

    ``candidates`` is the number of segments with the same name and borough. Table size metrics are logged.
    """
    stored, _ = build_lookup(
        read_segments_from_lines(spark, data_dir),
        output or create_scratch_dir(spark, "lookup"),
    )
    return stored
