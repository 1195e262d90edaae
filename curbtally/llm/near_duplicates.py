"""Near-duplicate detection using the weighted Jaccard similarity of word shingles.

Shingles are weighted by occurrence count. DartMinHash signatures are split into LSH bands, and texts that share a
band hash are candidates. Each candidate is verified exactly against its bucket's pivot. If a bucket still contains
several classes, all its members go through an exact similarity search, so bucket sizes are never capped and no match
within a bucket is missed.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtally.llm.arrays import (
    expand_counts,
    hash_strings,
    hash_integers,
    counts_to_offsets,
    offsets_to_row_indices,
    run_starts,
    to_lists,
)
from curbtally.llm.copies import DistinctTexts, keep_representatives, text_digest
from curbtally.llm.dart_minhash import dart_minhash
from curbtally.llm.linking import EquivalenceClasses, link_similar, similar_pairs
from curbtally.llm.tables import readable
from curbtally.llm.tasks import vectorised
from curbtally.llm.words import hash_shingles, split_words
from curbtally.operators.lookups import lookup_join
from curbtally.operators.materialize import checkpoint


class NearDuplicates:
    """Groups documents into equivalence classes by transitively linking similar pairs.

    Text is lowercased and split on whitespace. A text with fewer than ``shingle_words`` words is a single shingle, so
    null, empty and blank texts form one class. Pairs below ``threshold`` are never linked directly. With 32 bands of
    6 hashes, the false negative rate at similarity 0.8 is 1 in 17,000. Only ``doc_id`` and ``text`` are read.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        bands: int = 32,
        band_size: int = 6,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self._threshold = threshold
        self._bands = partial(
            _band_hashes, width=shingle_words, bands=bands, band_size=band_size
        )
        self._elements = partial(_numbered_shingles, width=shingle_words)

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id`` and ``class_size`` for every input row, including duplicates.

        ``class_id`` is the minimum ``doc_id`` in the class, or null if all its ids are null. Empty input returns
        no rows.
        """
        return self._members(documents).select("doc_id", "class_id", "class_size")

    def keep_one(self, documents: DataFrame) -> DataFrame:
        """Deduplicate to exactly one row per class, keeping one with the minimum ``doc_id`` and all its columns."""
        return keep_representatives(documents, self._members(documents))

    def _members(self, documents: DataFrame) -> DataFrame:
        texts = DistinctTexts.of(
            documents, vectorised(self._bands, "array<bigint>", readable())
        )
        banded = texts.items.select("item", F.explode("sketch").alias("band"))
        pivots = banded.groupBy("band").agg(
            F.min("item").alias("pivot"), F.count("*").alias("members")
        )
        candidates = checkpoint(
            lookup_join(banded, pivots.filter("members > 1").drop("members"), ["band"])
        )
        sets = checkpoint(
            self._shingle_sets(
                documents, _semi_join_on_item(texts.items.drop("sketch"), candidates)
            )
        )

        candidate_pairs = (
            candidates.filter("item != pivot").select("item", "pivot").distinct()
        )
        classes = EquivalenceClasses().joined(
            similar_pairs(candidate_pairs, sets, self._threshold)
        )
        labelled = classes.label(candidates)
        mixed_bands = (
            labelled.groupBy("band")
            .agg((F.min("label") != F.max("label")).alias("mixed"))
            .filter("mixed")
        )
        unresolved = lookup_join(labelled, mixed_bands, ["band"], "semi")
        return texts.members(
            link_similar(_semi_join_on_item(sets, unresolved), self._threshold, classes)
        )

    def _shingle_sets(self, documents: DataFrame, items: DataFrame) -> DataFrame:
        """Recompute shingle sets for ``items`` only, since shingles take more space to store than their text."""
        matched = lookup_join(
            documents.select("text", text_digest()), items, ["digest"]
        )
        matched = matched.select("item", "text").dropDuplicates(["item"])
        return matched.select(
            "item",
            vectorised(self._elements, "array<bigint>", readable()).alias("elements"),
        )


def _semi_join_on_item(left: DataFrame, right: DataFrame) -> DataFrame:
    return lookup_join(left, right.select("item").distinct(), ["item"], "semi")


def _weighted_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes and their counts, as ragged arrays with shared offsets."""
    words, word_offsets = split_words(pc.utf8_lower(texts))
    hashes, offsets = hash_shingles(hash_strings(words), word_offsets, width)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    unique_idx = run_starts(offsets_to_row_indices(offsets), hashes)
    return (
        hashes[unique_idx],
        np.diff(unique_idx, append=len(hashes)),
        np.searchsorted(unique_idx, offsets),
    )


def _band_hashes(texts: pa.Array, width: int, bands: int, band_size: int) -> pa.Array:
    signatures = dart_minhash(*_weighted_shingles(texts, width), bands * band_size)
    band_sums = signatures.reshape(-1, band_size).sum(axis=1)
    return to_lists(band_sums.view(np.int64), np.arange(len(texts) + 1) * bands)


def _numbered_shingles(texts: pa.Array, width: int) -> pa.Array:
    """Hash each shingle occurrence as a distinct element, so that unweighted Jaccard equals weighted Jaccard."""
    hashes, weights, offsets = _weighted_shingles(texts, width)
    shingle_idx, occurrence = expand_counts(weights)
    return to_lists(
        hash_integers(hashes[shingle_idx], occurrence).view(np.int64),
        counts_to_offsets(weights)[offsets],
    )
