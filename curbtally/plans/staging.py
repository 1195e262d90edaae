"""Load raw CSV exports into the staged tables that the queries read.

Each source file gets its own partition in each table, keyed by a hash of its path. Restaging a file overwrites those
partitions, so staging is idempotent and a run that was interrupted between two tables can safely be retried.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.functions.text import integer
from curbtally.operators.lookups import lookup_join
from curbtally.sources.csv_files import NamedLayout, read_numbered_lines
from curbtally.sources.filesystem import StoragePath
from curbtally.sources.layouts import SEGMENT_HEADER_NAMES, TICKET_HEADER_NAMES
from curbtally.sources.tables import table_path


def stage_tickets(
    spark: SparkSession, pattern: str, data_dir: str, loaded_at: datetime
) -> None:
    """Load a delivery of ticket files into ``ticket_lines`` (raw) and ``parking_tickets`` (parsed by column name).

    Lines that are malformed or have no valid summons number go only to ``ticket_lines``. A restaged file keeps its
    original ``loaded_at``. That timestamp is a partition column, which lets incremental jobs skip the file.
    """
    lines = _read_lines(spark, pattern)
    path = table_path(data_dir, "parking_tickets")
    tickets = _parse_named_columns(lines, TICKET_HEADER_NAMES).withColumn(
        "summons_number", integer(F.col("summons_number"))
    )
    load_time = F.lit(loaded_at.isoformat()).cast("timestamp_ntz")
    if StoragePath(spark, path).names():
        staged = spark.read.schema(
            "summons_number bigint, file string, loaded_at timestamp_ntz"
        ).parquet(path)
        tickets = lookup_join(
            tickets,
            staged.groupBy("file").agg(F.min("loaded_at").alias("first")),
            ["file"],
            "left",
        )
        load_time = F.coalesce("first", load_time)
    tickets = (
        tickets.filter("summons_number IS NOT NULL")
        .withColumn("loaded_at", load_time)
        .drop("first")
    )
    _overwrite_partitions(lines, table_path(data_dir, "ticket_lines"))
    _overwrite_partitions(tickets, path, "loaded_at")


def stage_segments(spark: SparkSession, pattern: str, data_dir: str) -> None:
    """Load segment files into ``segment_lines`` (raw) and ``street_segments`` (parsed by column name)."""
    lines = _read_lines(spark, pattern)
    segments = _parse_named_columns(lines, SEGMENT_HEADER_NAMES).withColumn(
        "physicalid", integer(F.col("physicalid"))
    )
    _overwrite_partitions(lines, table_path(data_dir, "segment_lines"))
    _overwrite_partitions(segments, table_path(data_dir, "street_segments"))


def _read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    return read_numbered_lines(spark, pattern).withColumn(
        "file", F.concat(F.lit("x"), F.sha1("file_name"))
    )


def _parse_named_columns(lines: DataFrame, header_names: dict[str, str]) -> DataFrame:
    return NamedLayout(header_names).parse(lines).select(*header_names, "file")


def _overwrite_partitions(df: DataFrame, path: str, *extra_partition_cols: str) -> None:
    # Spark would ignore data files stored alongside the partition directories.
    if not all(
        name.startswith("file=") for name in StoragePath(df.sparkSession, path).names()
    ):
        raise FileExistsError(
            f"{path} was not written by staging, so nothing can be staged into it."
        )
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", ["file", *extra_partition_cols]
    )
