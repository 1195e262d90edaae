"""Byte-level BPE as a tree reduction.

Encodings form a monoid: the empty encoding is the identity, and `EncodingMonoid.join` combines the encodings of two
byte strings into the encoding of their concatenation. A string is encoded by recursively encoding and joining its
halves. Halves repeat far more often than whole words, so caching makes rare words cheap, and the merge loop only
processes a long string in full if its tokens depend on all of it.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column

from curbtally.llm.arrays import (
    expand_counts,
    from_bytes,
    from_lists,
    counts_to_offsets,
    to_bytes,
    to_lists,
)
from curbtally.llm.tables import readable
from curbtally.llm.tasks import cache_per_worker, vectorised
from curbtally.llm.tokenizing import WordwiseEncoder

# Pre-tokenization pattern for the 50k rank files. Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CACHE_SIZE = 1 << 17
_MAX_CACHED_LENGTH = 24
_DECODING_FAN_IN = 16

Encoding = tuple[int, ...]


class BytePairCodec:
    """Column functions for BPE encoding and decoding, using a rank file with one base64 token and rank per line."""

    def __init__(self, ranks_path: str, pattern: str = SPLIT_PATTERN):
        ranks = read_ranks(ranks_path)
        self._encoder = cache_per_worker(_build_text_encoder, ranks, pattern)
        self._tokens = cache_per_worker(_build_token_table, ranks)

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length to token ids, without special tokens. Null or empty text gives an empty array."""
        get_encoder = self._encoder
        return vectorised(
            lambda texts: _encode(get_encoder(), texts), "array<int>", readable(text)
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null array gives empty bytes; a null or unknown id gives U+FFFD."""
        get_token_table = self._tokens
        return vectorised(
            lambda id_lists: _decode(get_token_table(), id_lists), "binary", ids
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of token ``ids`` and their ``decoded`` bytes, using one Python worker instead of two."""
        get_encoder = self._encoder
        get_token_table = self._tokens

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = _encode(get_encoder(), texts)
            return pa.StructArray.from_arrays(
                [ids, _decode(get_token_table(), ids)], ["ids", "decoded"]
            )

        return vectorised(
            encode_and_decode,
            "struct<ids: array<int>, decoded: binary>",
            readable(text),
        )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file into a token-to-rank mapping. A token's rank is also its id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: some single bytes have no rank."
        )
    return ranks


class EncodingMonoid:
    """Encodes byte strings by recursively splitting them in half and joining the results."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._reduce_short = lru_cache(_CACHE_SIZE)(self.reduce)
        self._merge_short = lru_cache(_CACHE_SIZE)(self._merge)

    def reduce(self, data: bytes) -> Encoding:
        """Encode ``data``. The result is equivalent to repeatedly merging the lowest-ranked adjacent pair."""
        if len(data) < 2:
            return (self._ranks[data],) if data else ()
        middle = len(data) // 2
        encode_half = self._reduce_short if middle < _MAX_CACHED_LENGTH else self.reduce
        return self.join(encode_half(data[:middle]), encode_half(data[middle:]))

    def join(self, left: Encoding, right: Encoding) -> Encoding:
        """Join two encodings by re-encoding a window around their boundary, doubling each side until it is stable.

        A token sequence is the BPE encoding of its bytes if every adjacent pair is stable (unchanged when re-encoded
        alone), because the first merge across a token boundary would also occur in that pair alone. This already holds
        within ``left``, ``right`` and the window, so only the two pairs at the window's edges need checking.
        """
        if not left or not right or self._stay(left[-1], right[0]):
            return left + right
        left_size = right_size = 1
        while True:
            merge = (
                self._merge_short
                if left_size + right_size <= _MAX_CACHED_LENGTH
                else self._merge
            )
            window = merge(*left[-left_size:], *right[:right_size])
            left_stable = left_size >= len(left) or self._stay(
                left[-left_size - 1], window[0]
            )
            right_stable = right_size >= len(right) or self._stay(
                window[-1], right[right_size]
            )
            if left_stable and right_stable:
                return left[:-left_size] + window + right[right_size:]
            left_size *= 1 if left_stable else 2
            right_size *= 1 if right_stable else 2

    def _stay(self, left_id: int, right_id: int) -> bool:
        return self._merge_short(left_id, right_id) == (left_id, right_id)

    def _merge(self, *ids: int) -> Encoding:
        """Re-encode a window's bytes from scratch, merging the lowest-ranked pair first and the leftmost on ties."""
        ranks = self._ranks
        data = b"".join([self._tokens[rank] for rank in ids])
        size = len(data)
        end_by_start = {start: start + 1 for start in range(size)}
        start_by_end = list(range(-1, size))
        heap = [
            (ranks[pair], i, i + 1, i + 2)
            for i in range(size - 1)
            if (pair := data[i : i + 2]) in ranks
        ]
        heapq.heapify(heap)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if end_by_start.get(start) != boundary or end_by_start.get(boundary) != end:
                continue
            del end_by_start[boundary]
            end_by_start[start], start_by_end[end] = end, start
            if start and (pair := data[start_by_end[start] : end]) in ranks:
                heapq.heappush(heap, (ranks[pair], start_by_end[start], start, end))
            if end < size and (pair := data[start : end_by_start[end]]) in ranks:
                heapq.heappush(heap, (ranks[pair], start, end, end_by_start[end]))
        return tuple([ranks[data[start:end]] for start, end in end_by_start.items()])


def _build_text_encoder(ranks: Mapping[bytes, int], pattern: str) -> WordwiseEncoder:
    encode_bytes = EncodingMonoid(ranks).reduce
    find_matches = regex.compile(pattern).finditer

    def encode(text: str) -> list[int]:
        ids = []
        for match in find_matches(text):
            data = match[0].encode()
            ids += (ranks[data],) if data in ranks else encode_bytes(data)
        return ids

    return WordwiseEncoder(lambda texts: list(map(encode, texts)))


def _encode(encoder: WordwiseEncoder, texts: pa.Array) -> pa.Array:
    ids, offsets = encoder(texts)
    return to_lists(ids.view(np.int32), offsets)


def _build_token_table(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build an id-to-bytes lookup table whose last entry is the replacement for unknown ids."""
    tokens = ["�".encode()] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def _decode(tokens: pa.Array, id_lists: pa.Array) -> pa.Array:
    """Concatenate each list's token bytes by tree reduction, processing one level at a time across all lists.

    The leaves are contiguous in one buffer, so a parent is formed by dropping the offsets between its children.
    """
    ids, node_offsets = from_lists(id_lists)
    data, byte_offsets = to_bytes(
        tokens.take(np.where((ids < 0) | (ids >= len(tokens)), len(tokens) - 1, ids))
    )
    while (node_counts := np.diff(node_offsets)).max() > 1:
        parent_counts = -(-node_counts // _DECODING_FAN_IN)
        rows, parent_indices = expand_counts(parent_counts)
        byte_offsets = np.append(
            byte_offsets[node_offsets[rows] + parent_indices * _DECODING_FAN_IN],
            byte_offsets[-1],
        )
        node_offsets = counts_to_offsets(parent_counts)
    return from_bytes(data, byte_offsets[node_offsets])
