"""Helpers for avoiding recomputation of columns and DataFrames, and for sizing tables before broadcasting them."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from curbtally.sources.filesystem import create_scratch_dir, get_checkpoint_dir

BROADCAST_LIMIT_SETTING = "spark.curbtally.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024

_BROADCASTS_PER_HEAP = 16


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns like ``withColumns``, but evaluate each expensive expression only once per row.

    The optimizer inlines a column's expression into every pushed-down filter, including null checks inferred from
    joins. It cannot push them through a generator, so a single-row generator prevents the repeated evaluation.
    """
    struct_col = F.named_struct(
        *(arg for name, column in columns.items() for arg in (F.lit(name), column))
    )
    return df.select("*", F.inline(F.array(struct_col)))


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Spread distinct rows across all shuffle partitions before expensive per-row work, regardless of data size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *df.columns)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and compute aggregate metrics in the same pass."""
    observed_df, observation = observe(df, **metrics)
    return checkpoint(observed_df), observation.get


def observe(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to be computed during the next action on the returned DataFrame."""
    observation = Observation()
    return (
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def materialize_as_parquet(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet. Use instead of `checkpoint` for large results that benefit from column pruning."""
    path = f"{create_scratch_dir(df.sparkSession, 'table')}/rows"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's size in bytes in a join hash table, using actual string and array lengths."""
    return F.expr(
        " + ".join(
            [
                "16L",
                *(
                    _byte_size_sql(f"`{field.name}`", field.dataType)
                    for field in schema
                ),
            ]
        )
    )


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the broadcast limit. Always false if the session disables broadcasts.

    Broadcasts are built on the driver heap and a job may hold several at once, so a small heap lowers the
    default limit.
    """
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    heap_budget = (
        spark._jvm.java.lang.Runtime.getRuntime().maxMemory() // _BROADCASTS_PER_HEAP
    )
    return size_bytes <= int(
        spark.conf.get(
            BROADCAST_LIMIT_SETTING, str(min(DEFAULT_BROADCAST_LIMIT, heap_budget))
        )
    )


def with_join_hint(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a join hint to a checkpointed DataFrame: broadcast if its measured size fits, otherwise sort-merge.

    Because the input is checkpointed, the sort-merge join sits directly above a shuffle, which AQE requires
    to split skewed partitions.
    """
    return (
        F.broadcast(df)
        if fits_broadcast(df.sparkSession, size_bytes)
        else df.hint("merge")
    )


def prepare_lookup_side(df: DataFrame) -> DataFrame:
    """Checkpoint and measure the smaller side of a join, then apply `with_join_hint`."""
    checkpointed_df, metrics = checkpoint_with_metrics(
        df, size=F.sum(estimate_row_bytes(df.schema))
    )
    return with_join_hint(checkpointed_df, metrics["size"] or 0)


def _byte_size_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return f"16 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _byte_size_sql(f"{expr}.`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, ArrayType):
        return f"24 + coalesce(aggregate({expr}, 0L, (size, item) -> size + {_byte_size_sql('item', data_type.elementType)}), 0)"
    return "8"
