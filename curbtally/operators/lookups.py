"""Skew-resistant joins between a large DataFrame and a smaller lookup table of any size.

The lookup table is measured and broadcast if it fits. Otherwise, a sort-merge join is used with hot keys salted.
AQE skew handling is not enough here: it relies on compressed sizes, and duplicate rows compress to almost nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbtally.operators.materialize import (
    fits_broadcast,
    with_join_hint,
    checkpoint_with_metrics,
    estimate_row_bytes,
    get_shuffle_partitions,
)

_SAMPLE_FRACTION = 0.01
# Salt buckets hash to arbitrary tasks, so the load only balances if each task gets several.
_SALT_BUCKETS_PER_TASK = 8


class HotKeys:
    """Lazily detects skewed join keys in ``rows`` and splits them into salt buckets.

    Detection uses a sample, which only affects how work is distributed and never changes the results.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self._keys = list(keys)

    def salt(self, rows: DataFrame) -> DataFrame:
        """Add a ``_salt`` column that distributes rows with hot or null keys across tasks."""
        # Unlike a random salt, the source partition ID is stable across task retries.
        partition_id = F.spark_partition_id()
        has_null_key = F.expr(" OR ".join(f"`{key}` IS NULL" for key in self._keys))
        salt = F.when(has_null_key, partition_id).otherwise(
            partition_id % F.col("_salts")
        )
        return self._with_salts(rows).select(*rows.columns, salt.alias("_salt"))

    def repeat(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row once per ``_salt`` value of its key."""
        return self._with_salts(lookup_df).select(
            *lookup_df.columns, F.expr("explode(sequence(0, _salts - 1)) AS _salt")
        )

    def _with_salts(self, df: DataFrame) -> DataFrame:
        # Each hot key fills more than one salt bucket, so the broadcast size is bounded by the number of tasks.
        return df.join(F.broadcast(self._hot), self._keys, "left").fillna({"_salts": 1})

    @cached_property
    def _hot(self) -> DataFrame:
        counts_df, metrics = checkpoint_with_metrics(self._work(), rows=F.sum("_rows"))
        num_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(
            counts_df.sparkSession
        )
        num_salts = F.ceil(
            F.col("_rows") / ((metrics["rows"] or 0) // num_buckets + 1)
        ).cast("int")
        return counts_df.select(*self._keys, num_salts.alias("_salts")).filter(
            "_salts > 1"
        )

    def _work(self) -> DataFrame:
        sample_df = self._rows.select(self._keys).sample(_SAMPLE_FRACTION, seed=0)
        return sample_df.groupBy(self._keys).agg(F.count("*").alias("_rows"))


class HighFanoutKeys(HotKeys):
    """Detects and salts keys with high join fan-out between distinct ``rows`` and ``lookup_df``."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], lookup_df: DataFrame):
        super().__init__(rows, keys)
        self._table = lookup_df

    def salt(self, rows: DataFrame) -> DataFrame:
        salt = F.pmod(F.hash(*rows.columns), "_salts").alias("_salt")
        # Repartition explicitly, or AQE would coalesce the salted partitions because they are small before the join.
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        return (
            self._with_salts(rows)
            .select(*rows.columns, salt)
            .repartition(num_partitions, *self._keys, "_salt")
        )

    def _work(self) -> DataFrame:
        union_df = self._rows.selectExpr(*self._keys, "true AS _left").union(
            self._table.selectExpr(*self._keys, "false")
        )
        return union_df.groupBy(self._keys).agg(
            F.expr("count_if(_left) * greatest(1, count_if(NOT _left)) AS _rows")
        )


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table and its measured size in bytes."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Create a lookup by checkpointing ``df`` and measuring its size."""
        lookup_df, metrics = checkpoint_with_metrics(
            df, size=F.sum(estimate_row_bytes(df.schema))
        )
        return cls(lookup_df, metrics["size"] or 0)

    def join(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str,
        hot_keys: HotKeys | None,
        condition: Column | None = None,
    ) -> DataFrame:
        """Perform an ``inner``, ``left``, ``semi`` or ``anti`` equi-join on ``keys`` and an optional ``condition``.

        Non-key lookup columns follow the columns of ``rows``. Pass None for ``hot_keys`` if ``rows`` is pre-aggregated.
        """
        lookup_df = self.table
        if (
            hot_keys
            and not rows.isStreaming
            and not fits_broadcast(lookup_df.sparkSession, self.size)
        ):
            rows, lookup_df, keys = (
                hot_keys.salt(rows),
                hot_keys.repeat(lookup_df),
                [*keys, "_salt"],
            )
        aliases = {key: f"_key_{key}" for key in keys}
        keys_match = F.expr(
            " AND ".join(f"`{key}` = `{alias}`" for key, alias in aliases.items())
        )
        right_df = with_join_hint(lookup_df.withColumnsRenamed(aliases), self.size)
        return rows.join(
            right_df, keys_match if condition is None else keys_match & condition, how
        ).drop("_salt", *aliases.values())


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `Lookup.join` on a single-use lookup table. If it is too large to broadcast, ``rows`` is read twice."""
    return Lookup.of(lookup_df).join(rows, keys, how, HotKeys(rows, keys))
