"""Output writers. A directory is overwritten only if it contains nothing but previous Spark output."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from curbtally.sources.filesystem import StoragePath

# Matches the entries Spark's writers create: part files, partition directories and hidden metadata.
_SPARK_OUTPUT_GLOB = "{part-*,*=*,_*,.*.crc,.spark-staging-*}"


def write_csv_dir(
    df: DataFrame, path: str, sort_cols: Sequence[str] = (), *, replace: bool
) -> None:
    """Write headerless CSV part files, sorted by ``sort_cols`` if given. Filename order preserves the row order.

    Unless ``replace`` is set, an existing directory raises an error and is left unchanged.
    """
    _check_safe_to_overwrite(df.sparkSession, path)
    (df.orderBy(*sort_cols) if sort_cols else df).write.csv(
        path, mode="overwrite" if replace else "errorifexists"
    )


def write_csv_file(df: DataFrame, path: str, sort_cols: Sequence[str]) -> None:
    """Write a single headerless CSV file sorted by ``sort_cols``, replacing any existing file on completion.

    Sorting and writing run in parallel; the part files are then concatenated in order as raw bytes.
    """
    spark = df.sparkSession
    target = StoragePath(spark, path)
    if target.is_folder():
        raise IsADirectoryError(path)
    temp_path = f"{path}.draft-{uuid.uuid4().hex}"
    try:
        df.orderBy(*sort_cols).write.csv(temp_path)
        temp_dir = StoragePath(spark, temp_path)
        parts = sorted(temp_dir.names(), key=lambda name: int(name.split("-")[1]))
        (temp_dir / "whole").concatenate(temp_dir / part for part in parts)
        (temp_dir / "whole").move_to(target, replace=True)
    finally:
        StoragePath(spark, temp_path).remove()


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return the stored table."""
    _check_safe_to_overwrite(df.sparkSession, path)
    df.write.parquet(path, mode="overwrite", partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def _check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` holds anything but Spark output, since overwriting a mistyped path would delete its files."""
    target = StoragePath(spark, path)
    if target.exists() and not target.holds_only(_SPARK_OUTPUT_GLOB):
        raise FileExistsError(f"{path} holds files that are not an earlier result.")
