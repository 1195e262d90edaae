"""Read and write tokenized documents as ORC.

Each row is one document: ``doc_id``, ``n_tokens`` and ``ids``, all stored as run-length encoded integer streams.
Rows are sorted by ``doc_id`` within and across files, so stripe and row-group min/max statistics prune nearly all
data in a lookup, and a Bloom filter per row group prunes most of the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Collection
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.llm.arrays import from_lists, to_lists
from curbtally.llm.tables import readable
from curbtally.llm.tasks import vectorised
from curbtally.llm.tokenizing import ID_TYPE, broadcast_document_encoder
from curbtally.operators.groups import sum_aggregate, with_running_aggregates
from curbtally.operators.materialize import checkpoint

SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>"


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    *,
    end_id: int = 1,
    stripe_bytes: int = 32 << 20,
    rows_per_index_entry: int = 1000,
    bloom_error_rate: float = 0.01,
) -> None:
    """Tokenize each ``text`` without truncation, append ``end_id`` and write ORC files. Fails if ``path`` exists.

    A null or empty text encodes to just ``end_id``. Null ids sort first, and rows with duplicate ids are all written,
    in a deterministic order. Other columns are ignored. Empty input produces a readable, empty dataset.
    """
    encoder = broadcast_document_encoder(tokenizer_path, end_id)

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = encoder()(texts)
        return to_lists(ids.view(np.int32), offsets)

    # Sort before tokenizing to shuffle less data: texts are smaller than their token ids.
    sort_keys = ("doc_id", F.xxhash64("text"))
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    ordered = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    tokenized = ordered.select(
        "doc_id", vectorised(encode, "array<int>", readable()).alias("ids")
    )
    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": rows_per_index_entry,
        "orc.create.index": True,
        "orc.row.index.stride": rows_per_index_entry,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": bloom_error_rate,
    }
    tokenized.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids"
    ).write.options(**options).orc(path)


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read tokenized documents, optionally filtered to ``doc_ids``.

    Spark splits large files across tasks by stripe. ``doc_ids``, like any later filter on ``doc_id``, is pushed down
    to the ORC reader, which skips stripes and row groups based on their metadata.
    """
    tokenized = spark.read.schema(SCHEMA).orc(path)
    return (
        tokenized
        if doc_ids is None
        else tokenized.filter(F.col("doc_id").isin(list(doc_ids)))
    )


def build_token_manifest(tokenized: DataFrame) -> DataFrame:
    """Build a manifest of `read_tokens` output: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` is the document's offset in the global token stream. Rows that share a ``doc_id`` get adjacent ranges,
    ordered by checksum.
    """
    token_count = F.size("ids").cast("bigint").alias("n_tokens")
    entries = checkpoint(
        tokenized.select("doc_id", token_count, _checksum("ids").alias("ids_crc32"))
    )
    manifest = with_running_aggregates(
        entries,
        [],
        ["doc_id", "ids_crc32"],
        before={"start": sum_aggregate("n_tokens")},
    )
    return manifest.select("doc_id", "start", "n_tokens", "ids_crc32")


def _checksum(ids_column: str) -> Column:
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values, offsets = from_lists(id_lists)
        values = values.astype(ID_TYPE)
        return pa.array(
            [
                zlib.crc32(values[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            pa.int64(),
        )

    return vectorised(compute_checksums, "bigint", ids_column)
