"""Helpers for reading file streams, starting streaming queries and writing micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from curbtally.sources.csv_files import as_lines
from curbtally.sources.tables import SCHEMAS


def read_table_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under ``path`` using the declared schema of ``table_name``."""
    return (
        _build_stream_reader(spark, max_files_per_trigger)
        .schema(SCHEMAS[table_name])
        .parquet(path)
    )


def read_line_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the text files under ``path`` as ``file_name`` and ``line_text`` rows, reading each file once."""
    return as_lines(_build_stream_reader(spark, max_files_per_trigger).text(path))


def start(
    writer: DataStreamWriter, folder: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query that runs every ``trigger_interval`` (e.g. ``5 minutes``) or, if unset, stops once caught up."""
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", f"{folder}/progress").start()


def build_batch_writer(
    stream_df: DataFrame, write_batch: Callable[[int, DataFrame], bool]
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch`` with each micro-batch and its ID, which is stable across replays.

    ``write_batch`` returns False if it has already processed that batch ID and did not read the batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_id, batch_df):
            # Upstream stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()

    return stream_df.writeStream.foreachBatch(process_batch)


def _build_stream_reader(
    spark: SparkSession, max_files_per_trigger: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    # By default Spark skips files over a week older than the newest one, which could drop late-arriving files.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    )
