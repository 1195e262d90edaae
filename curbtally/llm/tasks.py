"""Helpers for running vectorised Python in Spark tasks on size-limited Arrow batches."""

from __future__ import annotations

import gc
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from importlib import resources
from typing import Any, TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.sources.filesystem import StoragePath, create_scratch_dir

# Keep batches small: intermediate arrays are roughly a dozen times the size of the input text.
SLICE_BYTES = 1 << 20

_PACKAGE_NAME = __name__.partition(".")[0]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)
Tool = TypeVar("Tool")


def slice_batches(
    batches: Iterable[Rows], max_bytes: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Split batches into slices of at most ``max_bytes`` bytes or a single row, preserving row order."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > max_bytes:
            yield from slice_batches(
                (batch[: len(batch) // 2], batch[len(batch) // 2 :]), max_bytes
            )
        elif len(batch):
            yield batch


def vectorised(
    func: Callable[[pa.Array], pa.Array], return_type: str, column: Column | str
) -> Column:
    """Apply ``func`` to ``column`` as an Arrow UDF, limiting batch size with `slice_batches`."""
    _distribute_package(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, slice_batches(batches))

    # Mark the UDF nondeterministic so the optimizer does not inline it into every expression that uses its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()(column)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition with ``mapInArrow``, limiting batch size with `slice_batches`."""
    _distribute_package(df.sparkSession)
    return df.mapInArrow(lambda batches: iter(func(slice_batches(batches))), schema)


def cache_per_worker(factory: Callable[..., Tool], *args: Any) -> Callable[[], Tool]:
    """Return a getter that lazily calls ``factory(*args)`` and caches the result across tasks in each Python worker.

    The arguments are broadcast, so their size must not depend on the data.
    """
    broadcast = SparkSession.active().sparkContext.broadcast(
        _LazyResource(factory, args)
    )
    return lambda: broadcast.value.product


class _LazyResource:
    def __init__(self, factory: Callable[..., Any], args: tuple):
        self._build, self._arguments = factory, args

    @cached_property
    def product(self) -> Any:
        # The worker may still hold a resource from an earlier job, kept alive by reference cycles through its caches.
        gc.collect()
        pa.default_memory_pool().release_unused()
        return self._build(*self._arguments)


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they do not need it installed."""
    if spark.sparkContext in _contexts_with_package:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [(_PACKAGE_NAME, resources.files(_PACKAGE_NAME))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = f"{create_scratch_dir(spark, 'library')}/{_PACKAGE_NAME}-tasks.zip"
    StoragePath(spark, path).write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)
