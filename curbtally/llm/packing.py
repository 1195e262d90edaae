"""Pack documents into training windows that each match a target mixture of sources.

Each source has a token queue, and the queues are scheduled by deficit round-robin. In each round a queue is
credited its quantum, emits as many whole tokens as its credit covers, and carries the remainder over as its
deficit. The resulting token stream is split into windows, so only the last window needs padding.

After ``k`` rounds a queue has emitted ``floor(k * quantum)`` tokens, capped at its total. A task can therefore
compute the deficits of all queues at any round without waiting for earlier tasks, and the result matches that of a
single sequential scheduler regardless of input partitioning.

Only the largest sources get dedicated queues that every task tracks. The rest share one pooled queue, ordered by a
second deficit round-robin. That step is a distributed sort, so it scales to any number of sources.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbtally.llm.arrays import (
    expand_counts,
    from_bytes,
    hash_integers,
    counts_to_offsets,
    run_starts,
    to_bytes,
)
from curbtally.llm.tables import readable
from curbtally.llm.tasks import map_partitions
from curbtally.llm.tokenizing import (
    ID_TYPE,
    DocumentEncoder,
    broadcast_document_encoder,
)
from curbtally.operators.materialize import materialize_as_parquet

# Up to this limit, floating-point precision is enough to distinguish consecutive rounds.
_MAX_ROUNDS = 1 << 50

_QUEUED_SCHEMA = "doc_id bigint, source string, part int, place_in_part bigint, doc_tokens bigint, ids binary"
_TURNS_SCHEMA = (
    "doc_id bigint, source string, doc_tokens bigint, start bigint, ids binary"
)
_PIECES_SCHEMA = (
    "doc_id bigint, source string, doc_tokens bigint, start bigint, length bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


def pack_by_mixture(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    mixture: Mapping[str | None, float] | None = None,
    window: int = 2048,
    round_tokens: int | None = None,
    end_id: int = 1,
    most_queues: int = 128,
) -> DataFrame:
    """Split documents into pieces and assign each piece a position in a window of at most ``window`` tokens.

    Reads ``doc_id``, ``source`` and ``text``; other columns are ignored. Returns one row per piece: ``doc_id``,
    ``source``, ``doc_tokens``, the piece's ``start`` in its document, its ``length``, its ``sequence_id``, its
    ``offset`` in that sequence, and its ``ids`` as little-endian 32-bit integers. Every token is in exactly one piece.

    ``mixture`` maps sources to their target share of each window. Unlisted sources share a pooled queue, which gets
    the remainder up to 1. By default every source gets its share of the corpus, so the mixture is constant across
    windows; the ``most_queues`` largest sources are scheduled without a second sort. Fractional credits accumulate
    over rounds, and when a queue is exhausted the others continue in their relative proportions. A round is one
    window unless ``round_tokens`` is given; longer rounds give longer pieces, and the mixture then holds per round.

    Each queue is served in ``doc_id`` order, with nulls first and ties broken by text hash. A null or empty text
    encodes to just ``end_id``, long texts span windows, null is treated as a regular source, and duplicate rows are
    all packed. Empty input returns no rows.
    """
    if window < 1 or not all(
        0 < share < math.inf for share in (mixture or {}).values()
    ):
        raise ValueError("The window and all shares of the mixture must be positive.")
    tokenized = materialize_as_parquet(
        _sort_and_tokenize(
            documents, broadcast_document_encoder(tokenizer_path, end_id)
        ),
        compression="zstd",
    )
    schedule = _build_schedule(tokenized, mixture, round_tokens or window, most_queues)
    if mixture is not None or not schedule.totals[-1]:
        return _split_into_pieces(
            tokenized.withColumn("start", F.lit(0)), schedule.locate, schedule, window
        )

    is_dedicated = _is_source_in(schedule.sources)
    interleaved = materialize_as_parquet(
        _interleave(tokenized.filter(~is_dedicated), schedule), compression="zstd"
    )
    partition_offsets = _compute_partition_offsets(
        interleaved, F.octet_length("ids") / ID_TYPE.itemsize
    )

    def locate_in_pooled_queue(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return np.full(len(batch), len(schedule.sources)), _places(
            batch, partition_offsets
        )

    dedicated_pieces = _split_into_pieces(
        tokenized.filter(is_dedicated).withColumn("start", F.lit(0)),
        schedule.locate,
        schedule,
        window,
    )
    return dedicated_pieces.union(
        _split_into_pieces(interleaved, locate_in_pooled_queue, schedule, window)
    )


def assemble_windows(pieces: DataFrame) -> DataFrame:
    """Return one row per window: ``sequence_id``, ``n_tokens``, ``ids``, and its pieces' ``doc_ids`` and ``lengths``.

    Each aggregation group is a single window, so its size is bounded by the window length.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    windows = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    return windows.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


@dataclass(frozen=True)
class _Queues:
    """Each queue's token count, quantum (credit per round) and initial deficit (less than one token)."""

    totals: np.ndarray
    quanta: np.ndarray
    deficits: np.ndarray

    def served(self, queues: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens each queue has emitted before the given round."""
        return np.minimum(
            self.totals[queues], rounds * self.quanta[queues] + self.deficits[queues]
        ).astype(np.int64)

    def round_of(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the round in which each token position is `served`, correcting off-by-one rounding errors."""
        rounds = ((positions + 1 - self.deficits[queues]) / self.quanta[queues]).astype(
            np.int64
        )
        return (
            rounds
            - (self.served(queues, rounds) > positions)
            + (self.served(queues, rounds + 1) <= positions)
        )

    def turns(
        self, queues: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split each row's token range by round, returning the ``row, round, begin, end`` of each segment."""
        first_rounds = self.round_of(queues, starts)
        row, step = expand_counts(
            np.minimum(
                sizes, self.round_of(queues, starts + sizes - 1) - first_rounds + 1
            )
        )
        begin = np.maximum(
            starts[row] + step, self.served(queues[row], first_rounds[row] + step)
        )
        rounds = self.round_of(queues[row], begin)
        return (
            row,
            rounds,
            begin,
            np.minimum((starts + sizes)[row], self.served(queues[row], rounds + 1)),
        )


@dataclass(frozen=True)
class _Schedule(_Queues):
    """Maps each token of the source-sorted corpus to its queue position and the round in which it is served.

    Dedicated queues come first, in corpus order; the last queue pools all other sources.
    """

    part_starts: np.ndarray
    sources: list[str | None]
    source_starts: np.ndarray

    def locate(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's queue index and its token offset within that queue."""
        positions = _places(batch, self.part_starts)
        num_preceding = np.searchsorted(
            self.source_starts + self.totals[:-1], positions, side="right"
        )
        next_start = np.append(self.source_starts, self.part_starts[-1])[num_preceding]
        is_dedicated = positions >= next_start
        queues = np.where(is_dedicated, num_preceding, len(self.source_starts))
        return queues, positions - np.where(
            is_dedicated, next_start, counts_to_offsets(self.totals)[num_preceding]
        )

    def served_by_others(self, queues: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens emitted by all other queues before each queue's turn in the given round."""
        total_served = sum(
            self.served(other, rounds + (other < queues))
            for other in range(len(self.totals))
        )
        return total_served - self.served(queues, rounds)


def _sort_and_tokenize(
    documents: DataFrame, encoder: Callable[[], DocumentEncoder]
) -> DataFrame:
    """Sort and tokenize documents. Range partitioning splits large sources across tasks to avoid skew."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_offset = 0
        for batch in batches:
            ids, offsets = encoder()(batch["text"])
            new_columns = {
                "place_in_part": batch_offset + offsets[:-1],
                "doc_tokens": np.diff(offsets),
                "ids": from_bytes(ids.view(np.uint8), offsets * ID_TYPE.itemsize),
            }
            yield pa.record_batch(
                {name: batch[name] for name in ("doc_id", "source", "part")}
                | new_columns
            )
            batch_offset += len(ids)

    sort_keys = ("source", "doc_id", F.xxhash64("text"))
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        F.col("source").cast("string"),
        readable().alias("text"),
    )
    ordered = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return map_partitions(
        ordered.withColumn("part", F.spark_partition_id()), tokenize, _QUEUED_SCHEMA
    )


def _build_schedule(
    tokenized: DataFrame,
    mixture: Mapping[str | None, float] | None,
    round_tokens: int,
    most_queues: int,
) -> _Schedule:
    """Build the schedule, collecting only one count per partition and one row per queue to the driver."""
    partition_offsets = _compute_partition_offsets(tokenized, F.col("doc_tokens"))
    sources = _aggregate_by_source(tokenized)
    if mixture is None:
        sources = sources.orderBy(F.desc("tokens"), "source").limit(most_queues)
    else:
        sources = sources.filter(_is_source_in(mixture))
    dedicated = sorted(sources.collect(), key=lambda row: row.head)

    totals = np.array(
        [
            *(row.tokens for row in dedicated),
            partition_offsets[-1] - sum(row.tokens for row in dedicated),
        ]
    )
    if mixture is None:
        shares = totals / max(1, totals.sum())
    else:
        shares = np.array(
            [
                *(mixture[row.source] for row in dedicated),
                max(0, 1 - sum(mixture.values())),
            ]
        ) * (totals > 0)
    quanta = round_tokens * shares / (shares.sum() or 1)
    # Unlisted sources must still be packed even if the mixture leaves them no share.
    quanta[-1] = quanta[-1] or 1
    if np.any(totals > quanta * _MAX_ROUNDS):
        raise ValueError(
            "A share of the mixture is too small for its source ever to be packed."
        )
    source_offsets = np.array(
        [
            partition_offsets[row.head.part] + row.head.place_in_part
            for row in dedicated
        ],
        np.int64,
    )
    return _Schedule(
        totals,
        quanta,
        np.zeros(len(totals)),
        partition_offsets,
        [row.source for row in dedicated],
        source_offsets,
    )


def _aggregate_by_source(tokenized: DataFrame) -> DataFrame:
    return tokenized.groupBy("source").agg(
        F.sum("doc_tokens").alias("tokens"),
        F.min(F.struct("part", "place_in_part")).alias("head"),
    )


def _is_source_in(sources: Collection[str | None]) -> Column:
    is_listed = F.col("source").isin(
        [source for source in sources if source is not None]
    )
    return F.when(F.isnull("source"), None in sources).otherwise(is_listed)


def _compute_partition_offsets(df: DataFrame, token_count: Column) -> np.ndarray:
    totals = dict(df.groupBy("part").agg(F.sum(token_count.cast("bigint"))).collect())
    return counts_to_offsets(
        np.array(
            [
                totals.get(partition, 0)
                for partition in range(max(totals, default=0) + 1)
            ]
        )
    )


def _places(batch: pa.RecordBatch, partition_offsets: np.ndarray) -> np.ndarray:
    return (
        partition_offsets[batch["part"].to_numpy()] + batch["place_in_part"].to_numpy()
    )


def _interleave(pooled: DataFrame, schedule: _Schedule) -> DataFrame:
    """Interleave the pooled sources by splitting their documents into per-round segments and sorting by round."""

    def split_by_round(batch: pa.RecordBatch) -> pa.RecordBatch:
        source_offsets = _places(
            pa.RecordBatch.from_struct_array(batch["head"]), schedule.part_starts
        )
        starts = _places(batch, schedule.part_starts) - source_offsets
        totals = batch["tokens"].to_numpy()
        # Jitter the initial deficits, or small sources of equal size would all emit in the same round and overfill it.
        deficits = (hash_integers(source_offsets) >> 32) / (1 << 32)
        queues = _Queues(
            totals, schedule.quanta[-1] * totals / schedule.totals[-1], deficits
        )
        doc_idx, rounds, begin, end = queues.turns(
            np.arange(len(batch)), starts, batch["doc_tokens"].to_numpy()
        )
        new_columns = {
            "start": begin - starts[doc_idx],
            "ids": from_bytes(
                to_bytes(batch["ids"])[0],
                counts_to_offsets(end - begin) * ID_TYPE.itemsize,
            ),
            "round": rounds,
            "place": source_offsets[doc_idx] + begin,
        }
        return _build_document_batch(batch, doc_idx, new_columns)

    def add_token_offsets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_offset = 0
        for batch in batches:
            offsets = batch_offset + to_bytes(batch["ids"])[1] // ID_TYPE.itemsize
            yield batch.append_column("place_in_part", pa.array(offsets[:-1]))
            batch_offset = offsets[-1]

    sources = _aggregate_by_source(pooled).withColumnRenamed("source", "name")
    with_totals = pooled.join(sources, F.col("source").eqNullSafe(F.col("name")))
    segments = map_partitions(
        with_totals,
        lambda batches: map(split_by_round, batches),
        f"{_TURNS_SCHEMA}, round bigint, place bigint",
    )
    ordered = (
        segments.repartitionByRange("round", "place")
        .sortWithinPartitions("round", "place")
        .drop("round", "place")
    )
    with_partition_id = ordered.withColumn("part", F.spark_partition_id())
    return map_partitions(
        with_partition_id,
        add_token_offsets,
        f"{_TURNS_SCHEMA}, part int, place_in_part bigint",
    )


def _split_into_pieces(
    df: DataFrame,
    locate: Callable[[pa.RecordBatch], tuple],
    schedule: _Schedule,
    window: int,
) -> DataFrame:
    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_cut(batch, *locate(batch), schedule, window) for batch in batches)

    return map_partitions(df, split_batches, _PIECES_SCHEMA)


def _cut(
    batch: pa.RecordBatch,
    queues: np.ndarray,
    starts: np.ndarray,
    schedule: _Schedule,
    window: int,
) -> pa.RecordBatch:
    """Split documents, or segments of them beginning at ``start``, at queue switches and window boundaries."""
    ids, offsets = to_bytes(batch["ids"])
    doc_idx, rounds, begin, end = schedule.turns(
        queues, starts, np.diff(offsets) // ID_TYPE.itemsize
    )
    shift = schedule.served_by_others(queues[doc_idx], rounds)

    # Merge consecutive segments into one contiguous span when no other queue emits tokens between them.
    first = run_starts(doc_idx, shift)
    doc_idx, shift = doc_idx[first], shift[first]
    begin = begin[first] + shift
    end = np.maximum.reduceat(end, first) + shift

    span, step = expand_counts((end - 1) // window - begin // window + 1)
    doc_idx = doc_idx[span]
    sequence_id = begin[span] // window + step
    begin = np.maximum(begin[span], sequence_id * window)
    end = np.minimum(end[span], (sequence_id + 1) * window)
    new_columns = {
        "start": begin - shift[span] - (starts - batch["start"].to_numpy())[doc_idx],
        "length": end - begin,
        "sequence_id": sequence_id,
        "offset": begin % window,
        "ids": from_bytes(ids, counts_to_offsets(end - begin) * ID_TYPE.itemsize),
    }
    return _build_document_batch(batch, doc_idx, new_columns)


def _build_document_batch(
    batch: pa.RecordBatch, doc_idx: np.ndarray, new_columns: dict
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(doc_idx) for name in ("doc_id", "source", "doc_tokens")}
        | new_columns
    )
