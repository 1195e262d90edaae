"""A Parquet table that uses a commit log to merge each delivery (input batch) exactly once."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from curbtally.sources.filesystem import StoragePath

# Idempotency key: a name, a streaming batch ID (tracked as a high-water mark), or None if the write is safe to repeat.
DeliveryId = str | int | None
Transform = Callable[[DataFrame], DataFrame]

MAX_DIRS_PER_TIER = 8


@dataclass(frozen=True)
class _Commit:
    """A table snapshot: the committed deliveries and the active data directories with their compaction tiers."""

    number: int = 0
    deliveries: list[str] = field(default_factory=list)
    last_batch: int = -1
    folders: dict[str, int] = field(default_factory=dict)

    def has(self, delivery_id: DeliveryId) -> bool:
        return (
            delivery_id <= self.last_batch
            if isinstance(delivery_id, int)
            else delivery_id in self.deliveries
        )

    def followed_by(
        self, delivery_id: DeliveryId, data_dirs: dict[str, int]
    ) -> _Commit:
        next_commit = replace(self, number=self.number + 1, folders=data_dirs)
        if isinstance(delivery_id, int):
            return replace(next_commit, last_batch=delivery_id)
        return (
            next_commit
            if delivery_id is None
            else replace(next_commit, deliveries=[*self.deliveries, delivery_id])
        )


class MergedTable:
    """A Parquet table with atomic, idempotent writes.

    Each delivery writes a new data directory, then a small commit file listing the table's directories and deliveries.
    The data and delivery ID are therefore committed together: a job that fails midway leaves the table unchanged, and
    a replayed delivery is skipped. If two writers conflict, the second to commit fails. Like Spark's streaming
    checkpoints, this requires a file system with atomic rename.

    Directories and commit files written by this instance are deleted one commit after they are superseded, which gives
    readers time to finish. Those from earlier runs are retained; `unused_folders` lists the unreferenced directories
    for external cleanup.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._root = StoragePath(spark, path)
        self._written: set[str] = set()

    def deliveries(self) -> list[str]:
        """Return the named deliveries committed so far, oldest first."""
        return self._latest_commit().deliveries

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        return self._read(self._latest_commit().folders)

    def merge(
        self, delivery_id: DeliveryId, changes_df: DataFrame, merge_fn: Transform
    ) -> bool:
        """Overwrite the table with ``merge_fn`` applied to the union of the existing rows and ``changes_df``.

        Columns missing from either side are filled with nulls. Returns False if the delivery was already committed.
        """
        return self.rewrite(
            delivery_id,
            lambda df: merge_fn(df.unionByName(changes_df, allowMissingColumns=True)),
        )

    def rewrite(self, delivery_id: DeliveryId, transform: Transform) -> bool:
        """Overwrite the table with ``transform`` applied to its rows. Returns False if already committed."""
        current = self._latest_commit()
        if current.has(delivery_id):
            return False
        tier = max(current.folders.values(), default=0)
        self._commit(
            current, delivery_id, transform(self._read(current.folders)), tier, kept={}
        )
        return True

    def append(
        self,
        delivery_id: DeliveryId,
        transform: Transform,
        compact: Transform | None = None,
    ) -> bool:
        """Append the output of ``transform``, which receives the existing rows. Returns False if already committed.

        If ``compact`` is given, it is applied to the rows of a full tier, and the result replaces that tier with one
        directory in the next. The directory count and write amplification then grow logarithmically with the number
        of deliveries.
        """
        current = self._latest_commit()
        if current.has(delivery_id):
            return False
        df, tier = transform(self._read(current.folders)), 0
        while (
            compact
            and list(current.folders.values()).count(tier) >= MAX_DIRS_PER_TIER - 1
        ):
            tier += 1
        retained_dirs = {
            data_dir: dir_tier
            for data_dir, dir_tier in current.folders.items()
            if dir_tier >= tier
        }
        if tier:
            df = compact(
                self._read(current.folders.keys() - retained_dirs).unionByName(
                    df, allowMissingColumns=True
                )
            )
        self._commit(current, delivery_id, df, tier, retained_dirs)
        return True

    def unused_folders(self) -> list[str]:
        """List the data directories that the latest commit does not reference."""
        data_dirs = {f"data/{name}" for name in (self._root / "data").names()}
        return [
            f"{self._path}/{data_dir}"
            for data_dir in sorted(data_dirs - self._latest_commit().folders.keys())
        ]

    def _commit(
        self,
        current: _Commit,
        delivery_id: DeliveryId,
        df: DataFrame,
        tier: int,
        kept: dict[str, int],
    ) -> None:
        data_dir = f"data/{current.number + 1:010d}-{uuid.uuid4().hex}"
        df.to(self._read([]).schema).write.parquet(f"{self._path}/{data_dir}")
        self._publish(current.followed_by(delivery_id, kept | {data_dir: tier}))

        stale_paths = self._written - {*current.folders, _commit_file(current.number)}
        for path in stale_paths:
            (self._root / path).remove()
        self._written = (self._written - stale_paths) | {
            data_dir,
            _commit_file(current.number + 1),
        }

    def _read(self, data_dirs: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._path}/{data_dir}" for data_dir in data_dirs)
        )

    def _publish(self, commit: _Commit) -> None:
        if self._latest_number() >= commit.number:
            raise FileExistsError(
                f"Commit {commit.number} of {self._path} already exists: another writer was faster."
            )
        self._put(
            _commit_file(commit.number), json.dumps(asdict(commit)), replace=False
        )
        self._put("commits/_latest", str(commit.number), replace=True)

    def _put(self, name: str, text: str, *, replace: bool) -> None:
        temp_file = self._root / f"commits/_{uuid.uuid4().hex}"
        temp_file.write_text(text)
        temp_file.move_to(self._root / name, replace=replace)

    def _latest_number(self) -> int:
        """Return the latest commit number. The hint file avoids a listing but may be stale or missing after a crash."""
        hint_file = self._root / "commits/_latest"
        names = (
            [hint_file.read_text()]
            if hint_file.exists()
            else (self._root / "commits").names()
        )
        version = int(names[-1].removesuffix(".json")) if names else 0
        while (self._root / _commit_file(version + 1)).exists():
            version += 1
        return version

    def _latest_commit(self) -> _Commit:
        version = self._latest_number()
        return (
            _Commit(**json.loads((self._root / _commit_file(version)).read_text()))
            if version
            else _Commit()
        )


class PartialAggregateTable:
    """A `MergedTable` of partial aggregates. ``combine`` must be safe to apply to any subset of the rows first.

    Each delivery appends its own partial aggregate without reading existing rows, so its cost does not grow with the
    table.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, combine: Transform):
        self.parts = MergedTable(spark, path, schema)
        self._combine = combine

    def add(self, delivery_id: DeliveryId, df: DataFrame) -> bool:
        """Aggregate ``df`` with ``combine`` and append the result. Returns False if already committed."""
        return self.parts.append(
            delivery_id, lambda _: self._combine(df), self._combine
        )

    def read(self) -> DataFrame:
        """Return the final aggregate as of the latest commit."""
        return self._combine(self.parts.read())


def _commit_file(version: int) -> str:
    return f"commits/{version:010d}.json"
