"""Fixity audit of web archive replicas using Merkle trees.

Each replica's tree aggregates record digests by offset range, span of ranges, file and shelf (a hash bucket of files
that bounds the fan-out), up to a single root. Matching roots mean the replicas are identical. Otherwise only subtrees
with mismatched digests are traversed, so the comparison scales with the amount of corruption, not the archive size.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbtally.llm.tasks import map_partitions
from curbtally.llm.warc_records import read_records
from curbtally.operators.materialize import (
    checkpoint,
    prepare_lookup_side,
    repartition_evenly,
    materialize_as_parquet,
)
from curbtally.sources.filesystem import StoragePath

# Key column of each tree level, from the root down to the records.
_TREE_LEVELS = ("shelf", "file", "span", "range", "offset")
_SHELVES, _RANGES_PER_SPAN = 4096, 256
_RECORDS_PER_BATCH = 5000
_RECORDS_SCHEMA = (
    "replica string, file string, offset bigint, length bigint, digest string, readable boolean, "
    "record_id string, target_uri string"
)


@dataclass(frozen=True)
class FixityTrees:
    """Materialized Merkle trees for a set of replicas, with one DataFrame per level from roots to records."""

    replicas: list[str]
    levels: list[DataFrame]

    @classmethod
    def build(
        cls, spark: SparkSession, folders: Mapping[str, str], range_bytes: int = 1 << 18
    ) -> FixityTrees:
        """Build the trees in a single pass over the ``.warc`` and ``.warc.gz`` files under each replica's folder.

        Files are matched across replicas by relative path, and each is streamed by one task. Empty files are
        treated as missing, so a replica without records has no root.
        """
        listings = (
            _list_files(spark, replica, folder) for replica, folder in folders.items()
        )
        schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))
        records = map_partitions(
            repartition_evenly(reduce(DataFrame.union, listings)),
            lambda batches: _scan(batches, schema),
            _RECORDS_SCHEMA,
        )
        level_keys = {
            "shelf": F.pmod(F.crc32("file"), F.lit(_SHELVES)),
            "span": F.expr(f"offset DIV {range_bytes * _RANGES_PER_SPAN}"),
            "range": F.expr(f"offset DIV {range_bytes}"),
        }
        levels = [materialize_as_parquet(records.withColumns(level_keys))]
        for depth in reversed(range(len(_TREE_LEVELS))):
            children = F.sort_array(
                F.collect_list(F.struct(_TREE_LEVELS[depth], "digest"))
            )
            parents = (
                levels[0]
                .groupBy("replica", *_TREE_LEVELS[:depth])
                .agg(F.sha2(F.to_json(children), 256).alias("digest"))
            )
            levels.insert(0, checkpoint(parents))
        return cls(sorted(folders), levels)

    def roots(self) -> DataFrame:
        """Return each ``replica`` with its root ``digest``, which covers all of its files."""
        return self.levels[0]

    def disputed_records(self) -> DataFrame:
        """Return every replica's records in the offset ranges where the replicas differ."""
        digests = [root.digest for root in self.roots().collect()]
        if len(digests) == len(self.replicas) and len(set(digests)) == 1:
            return self.levels[-1].limit(0)
        nodes = self.levels[1]
        has_mismatch = (F.count("*") < len(self.replicas)) | (
            F.min("digest") != F.max("digest")
        )
        for depth, children in enumerate(self.levels[2:], start=1):
            keys = list(_TREE_LEVELS[:depth])
            mismatched = (
                nodes.groupBy(keys).agg(has_mismatch.alias("differ")).where("differ")
            )
            nodes = children.join(prepare_lookup_side(mismatched), keys, "semi")
        return nodes

    def damage(self) -> DataFrame:
        """Return one row per integrity error per replica, or no rows if all replicas are identical or empty.

        A record is expected if at least half of the replicas contain it. The ``finding`` for a ``replica``, ``file``,
        ``offset`` and ``length`` is ``unreadable`` (unparseable bytes), ``altered`` (a different record replaces the
        expected one; a tie flags both sides), ``missing``, ``extra``, or ``moved`` (intact, but not at its most common
        offset). ``record_id``, ``target_uri`` and ``intact_in`` (the replicas with an intact copy) describe the
        expected record, if there is one. Duplicate records within a file are counted separately.
        """
        duplicate_window = Window.partitionBy("replica", "file", "digest").orderBy(
            "offset"
        )
        records = checkpoint(
            self.disputed_records().withColumn(
                "copy", F.row_number().over(duplicate_window)
            )
        )
        version_window = Window.partitionBy("file", "digest", "copy")
        records = records.select(
            "*",
            F.sort_array(F.collect_list("replica").over(version_window)).alias(
                "holders"
            ),
            F.mode("offset", True).over(version_window).alias("usual_offset"),
        ).withColumn(
            "votes",
            F.when(
                F.col("readable"), 2 * F.size("holders") - len(self.replicas)
            ).otherwise(-1),
        )

        details = F.struct(
            "length", "record_id", "target_uri", "holders", "readable", "votes"
        )
        missing_records = (
            records.where("votes >= 0 AND replica = holders[0]")
            .select(
                "file", F.col("usual_offset").alias("offset"), details.alias("expected")
            )
            .withColumn(
                "replica",
                F.explode(F.array_except(F.lit(self.replicas), "expected.holders")),
            )
        )
        suspect_records = records.where("votes <= 0 OR offset != usual_offset")
        join_keys = ["replica", "file", "offset"]
        findings = suspect_records.select(*join_keys, details.alias("found")).join(
            missing_records, join_keys, "full"
        )
        finding = F.expr("""CASE
            WHEN NOT found.readable THEN 'unreadable'
            WHEN expected IS NOT NULL THEN if(found.votes <= 0, 'altered', 'missing')
            WHEN found.votes != 0 THEN if(found.votes < 0, 'extra', 'moved')
        END""")
        return findings.select(
            *join_keys,
            F.expr(
                "if(found.votes <= 0, found.length, coalesce(expected, found).length) AS length"
            ),
            finding.alias("finding"),
            *(
                F.coalesce("expected", "found")[name].alias(name)
                for name in ("record_id", "target_uri")
            ),
            F.expr(
                "coalesce(expected.holders, if(found.votes > 0, found.holders, array())) AS intact_in"
            ),
        ).where("finding IS NOT NULL")


def _list_files(spark: SparkSession, replica: str, folder: str) -> DataFrame:
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    relative_path = F.substr(
        "path", F.lit(len(StoragePath(spark, folder).uri.rstrip("/")) + 2)
    )
    return reader.load(folder).select(
        F.lit(replica).alias("replica"), relative_path.alias("file"), "path"
    )


def _scan(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    files = (file for batch in batches for file in batch.to_pylist())
    rows = (
        (file["replica"], file["file"], *record)
        for file in files
        for record in read_records(file["path"])
    )
    while batch_rows := list(islice(rows, _RECORDS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, pa.struct(schema)))
