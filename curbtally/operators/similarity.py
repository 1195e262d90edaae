"""An exact edit distance join that avoids comparing all pairs.

Both sides are expanded into *signatures* (blocking keys) such that any two strings within the maximum distance share
at least one. Joining on signatures yields a few candidates per string, and only those are compared.

Each left string is split into ``max_distance + 3`` chunks. At least three remain unedited and near their original
offsets, so it gets a signature for every combination of three. Right strings also cover every possible shift.

Some signatures are not selective, such as the common suffix ``wick rd``. When many right strings share a signature,
both sides extend it with the *deletion neighborhood* of the remaining text: all variants with up to ``max_distance``
characters deleted. This limits candidates to similar strings but adds many rows, so only hot signatures are extended.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtally.operators.materialize import prepare_lookup_side, repartition_evenly

_NUM_UNEDITED_CHUNKS = 3
_MIN_HOT_SIGNATURE_COUNT = 16


def edit_distance_join(
    left_df: DataFrame,
    left_col: str,
    right_df: DataFrame,
    right_col: str,
    keys: Sequence[str],
    max_distance: int,
) -> DataFrame:
    """Return all distinct string pairs with matching ``keys`` and an edit distance of at most ``max_distance``.

    An edit inserts, deletes or replaces one code point. The output has the keys, both strings and ``distance``.
    Strings should be unique per key in each input. ``right_df`` is read twice and generates more signatures, so it
    should be the smaller input.
    """
    left_signatures_df = _signed(
        left_df,
        left_col,
        keys,
        _enumerate_chunk_alignments(max_distance, length_changes=[0]),
    )
    right_signatures_df = _signed(
        right_df,
        right_col,
        keys,
        _enumerate_chunk_alignments(max_distance, length_changes=[-1, 0, 1]),
    )
    hot_signatures_df = prepare_lookup_side(
        _find_hot_signatures(right_signatures_df, max_distance)
    )
    # Force a sort-merge join: Spark's size estimates ignore the signature fan-out, so broadcasting is unsafe.
    return (
        _extend_hot_signatures(left_signatures_df, hot_signatures_df, max_distance)
        .join(
            _extend_hot_signatures(
                right_signatures_df, hot_signatures_df, max_distance
            ).hint("merge"),
            ["_signature", *keys],
        )
        .select(
            *keys,
            left_col,
            right_col,
            F.levenshtein(left_col, right_col, max_distance).alias("distance"),
        )
        .filter("distance >= 0")
        .distinct()
    )


def _enumerate_chunk_alignments(
    max_distance: int, length_changes: Sequence[int]
) -> list[tuple[int, ...]]:
    """Return all alignments that leave three chunks of a string unedited.

    Each tuple holds the chunk count, the net length change, the three chunk indices and their shifts. Multiple edits
    in one chunk need no separate alignment: they are equivalent to one edit in each of that many adjacent chunks.
    """
    chunks = range(max_distance + _NUM_UNEDITED_CHUNKS)
    alignments = set()
    for edited, deltas in product(
        combinations(chunks, max_distance), product(length_changes, repeat=max_distance)
    ):
        unedited = [chunk for chunk in chunks if chunk not in edited]
        shifts = [
            sum(delta for index, delta in zip(edited, deltas) if index < chunk)
            for chunk in unedited
        ]
        alignments.add((len(chunks), sum(deltas), *unedited, *shifts))
    return sorted(alignments)


def _signed(
    df: DataFrame,
    text_col: str,
    keys: Sequence[str],
    alignments: Sequence[tuple[int, ...]],
) -> DataFrame:
    """Return a row per string and alignment, with the unedited chunks' ``_signature`` and the remainder ``_rest``."""
    chunk_cols, shift_cols = (
        [f"_{prefix}{i}" for i in range(_NUM_UNEDITED_CHUNKS)]
        for prefix in ("piece", "move")
    )
    chunk_exprs, remainder_sql = [], f"`{text_col}`"
    for chunk_col, shift_col in zip(reversed(chunk_cols), reversed(shift_cols)):
        start = f"{chunk_col} * _length div _pieces"
        end = f"({chunk_col} + 1) * _length div _pieces"
        span = f"FROM int({start} + {shift_col} + 1) FOR int({end} - {start})"
        chunk_exprs.append(f"substring(`{text_col}` {span})")
        remainder_sql = f"overlay({remainder_sql} PLACING '' {span})"

    passthrough_cols = [f"`{name}`" for name in (*keys, text_col)]
    alignments_sql = ", ".join(f"struct{alignment}" for alignment in alignments)
    return (
        repartition_evenly(df.select(*keys, text_col))
        .selectExpr(
            "*",
            f"inline(array({alignments_sql})) AS (_pieces, _growth, {', '.join([*chunk_cols, *shift_cols])})",
        )
        .withColumn("_length", F.length(text_col) - F.col("_growth"))
        .selectExpr(
            *passthrough_cols,
            "_length",
            f"xxhash64({', '.join([*passthrough_cols[:-1], '_length', *chunk_cols, *chunk_exprs])}) AS _signature",
            f"{remainder_sql} AS _rest",
        )
    )


def _find_hot_signatures(signatures_df: DataFrame, max_distance: int) -> DataFrame:
    """Return signatures so frequent that direct comparison would produce more rows than deletion variants would."""
    num_deletions = F.pow(
        F.max("_length") * max_distance / (max_distance + _NUM_UNEDITED_CHUNKS),
        max_distance,
    )
    threshold = F.greatest(
        num_deletions / math.factorial(max_distance), F.lit(_MIN_HOT_SIGNATURE_COUNT)
    )
    return (
        signatures_df.groupBy("_signature")
        .agg((F.count("*") >= threshold).alias("_crowd"))
        .filter("_crowd")
    )


def _extend_hot_signatures(
    signatures_df: DataFrame, hot_signatures_df: DataFrame, max_distance: int
) -> DataFrame:
    """Extend hot signatures with deletion variants. Characters are deleted right to left; position 0 is a no-op."""
    df = signatures_df.join(hot_signatures_df, "_signature", "left").withColumn(
        "_rest", F.expr("if(_crowd, _rest, '')")
    )
    df = df.withColumn("_place", F.length("_rest") + 1)
    for _ in range(max_distance):
        df = df.withColumn(
            "_place", F.expr("explode(sequence(0, greatest(_place - 1, 0)))")
        )
        df = df.withColumn(
            "_rest",
            F.expr("concat(left(_rest, _place - 1), substring(_rest, _place + 1))"),
        )
    return df.withColumn("_signature", F.xxhash64("_signature", "_rest")).drop(
        "_length", "_rest", "_place", "_crowd"
    )
