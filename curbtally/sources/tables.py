"""Staged input tables, each stored as a ``<name>.parquet`` file or directory under one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
_RANGES_AND_NAMES_SCHEMA = (
    "l_low_hn string, l_high_hn string, r_low_hn string, r_high_hn string, "
    "st_label string, borocode string, full_stree string"
)

SCHEMAS = {
    "parking_tickets": (
        "summons_number bigint, plate_id string, registration_state string, plate_type string, "
        "issue_date string, violation_code string, vehicle_make string, violation_precinct string, "
        "issuer_code string, violation_time string, violation_county string, house_number string, "
        "street_name string, intersecting_street string, violation_description string, loaded_at timestamp_ntz"
    ),
    "street_segments": f"physicalid bigint, the_geom string, {_RANGES_AND_NAMES_SCHEMA}, st_width string, trafdir string",
    "ticket_lines": _LINES_SCHEMA,
    "segment_lines": _LINES_SCHEMA,
    "tagged_tickets": "physicalid bigint, issue_date string",
    "segment_updates": (
        f"update_id bigint, physicalid bigint, change_type string, effective_on date, {_RANGES_AND_NAMES_SCHEMA}"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a staged table with its declared schema, dropping the ``file`` partition column added by staging."""
    return (
        spark.read.schema(SCHEMAS[name])
        .parquet(table_path(data_dir, name))
        .drop("file")
    )
