"""Audits of raw ticket files: line counts per stage, field layouts, and multiline records."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.functions.csv_fields import field_count, has_malformed_quotes, outline
from curbtally.operators.concurrency import run_concurrently
from curbtally.operators.materialize import checkpoint
from curbtally.operators.records import parse_multiline_records
from curbtally.plans.ingest import read_validated_ticket_lines, read_segments_from_lines
from curbtally.plans.matching import DiagnosticMatcher
from curbtally.plans.tickets import ADDRESS_COLUMNS
from curbtally.sources.layouts import (
    NAMED_TICKET_LAYOUT,
    STANDARD_FIELD_COUNT,
    TICKET_LAYOUT,
)
from curbtally.sources.tables import read_table

# Stages of the main job, in order, mapped to the reasons a line is rejected at that stage.
_FUNNEL_STAGES = {
    "not_header": ["header"],
    "well_formed": ["broken"],
    "enough_fields": ["short"],
    "valid_date": ["no_slash", "bad_date"],
    "in_years": ["out_of_years"],
    "known_borough": ["unknown_county"],
    "known_street": ["unknown_street"],
    "readable_number": ["unreadable_number"],
    "matched": ["out_of_range"],
}


def compute_line_funnel(validated_lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Count the lines remaining after each stage, per file, in a single pass."""
    # Null out the address of rejected lines so they aggregate to one row per file and reason before any join.
    lines = validated_lines.withColumns(
        {name: F.when(F.isnull("reason"), F.col(name)) for name in ADDRESS_COLUMNS}
    )
    counts = DiagnosticMatcher(segments).count(lines, "file_name", "reason")
    stage_counts = (
        F.sum(
            F.when(F.coalesce("reason", "failure").isin(reasons), 0).otherwise(
                F.col("tickets")
            )
        ).alias(stage)
        for stage, reasons in zip(_FUNNEL_STAGES, accumulate(_FUNNEL_STAGES.values()))
    )
    return counts.groupBy("file_name").agg(
        F.sum("tickets").alias("all_lines"), *stage_counts
    )


def profile_field_counts(lines: DataFrame) -> DataFrame:
    """Return the layout category, line count and first line number per file and field count (-1 if malformed)."""
    text = F.col("line_text")
    line_outline = F.col("outline")
    num_fields = F.col("field_count")
    layout = (
        F.when(num_fields < 0, "broken")
        .when(num_fields < TICKET_LAYOUT.min_fields, "short")
        .when(num_fields < STANDARD_FIELD_COUNT, "cut")
        .when(num_fields == STANDARD_FIELD_COUNT, "standard")
        .otherwise("long")
    )
    return (
        lines.withColumn("outline", outline(text))
        .withColumn(
            "field_count",
            F.when(has_malformed_quotes(line_outline), -1).otherwise(
                field_count(text, line_outline)
            ),
        )
        .groupBy("file_name", "field_count")
        .agg(F.count("*").alias("line_count"), F.min("line_no").alias("first_line_no"))
        .select(
            "file_name",
            "field_count",
            layout.alias("layout"),
            "line_count",
            "first_line_no",
        )
    )


def ticket_file_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show at which pipeline stages the lines of each ticket file are dropped.

    Returns one row per file, with a column per stage counting the lines that remain after it.
    """
    validated_lines, segments = run_concurrently(
        spark,
        lambda: read_validated_ticket_lines(spark, data_dir),
        lambda: checkpoint(read_segments_from_lines(spark, data_dir)),
    )
    return compute_line_funnel(validated_lines, segments)


def ticket_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field counts of each ticket file to detect schema drift or a corrupt export.

    Returns one row per file and field count, where -1 indicates malformed quoting.
    """
    return profile_field_counts(read_table(spark, data_dir, "ticket_lines"))


def ticket_read_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw fields of each ticket file using its own header, regardless of column order.

    A value is null if the column is missing from the header or the line has too few fields.
    """
    return NAMED_TICKET_LAYOUT.parse(read_table(spark, data_dir, "ticket_lines"))


def ticket_multiline_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble records that span multiple lines because a quoted field contains a newline.

    Returns one row per multiline record, with its first and last line and its raw address fields.
    """
    return parse_multiline_records(
        read_table(spark, data_dir, "ticket_lines"), TICKET_LAYOUT.positions
    )
