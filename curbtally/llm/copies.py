"""Exact deduplication ahead of near-duplicate detection, and assignment of equivalence classes to all documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbtally.llm.linking import EquivalenceClasses
from curbtally.llm.tables import readable
from curbtally.operators.lookups import lookup_join
from curbtally.operators.materialize import checkpoint


def text_digest() -> Column:
    """Return a 128-bit hash of the document text (truncated SHA-256)."""
    return F.unhex(F.substring(F.sha2(readable(), 256), 1, 32)).alias("digest")


@dataclass(frozen=True)
class DistinctTexts:
    """One row per document, with its text ``digest``, ``sketch`` and an ``item`` id shared by exact duplicates."""

    rows: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, sketch: Column) -> DistinctTexts:
        sketched = documents.select("doc_id", text_digest(), sketch.alias("sketch"))
        rows = checkpoint(sketched.withColumn("row", F.monotonically_increasing_id()))
        digest_counts = rows.groupBy("digest").agg(
            F.min("row").alias("item"), F.count("*").alias("copies")
        )
        rows = lookup_join(
            rows, digest_counts.filter("copies > 1").drop("copies"), ["digest"], "left"
        )
        return cls(rows.withColumn("item", F.coalesce("item", "row")))

    @property
    def items(self) -> DataFrame:
        """The ``item``, ``digest`` and ``sketch`` of each distinct text."""
        return self.rows.filter("item = row").select("item", "digest", "sketch")

    def members(self, classes: EquivalenceClasses) -> DataFrame:
        """Return each document's ``doc_id``, ``digest``, ``class_id``, ``class_size`` and ``leads`` flag.

        ``class_id`` is the minimum ``doc_id`` in the class. ``leads`` marks the class representative: the text with
        that id, with ties broken by the smallest digest.
        """
        labelled = classes.label(self.rows.select("doc_id", "digest", "item"))
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")
        leaders = labelled.groupBy("label").agg(
            F.min(sort_key).alias("leader"), F.count("*").alias("class_size")
        )
        return lookup_join(
            labelled, leaders.filter("class_size > 1"), ["label"], "left"
        ).select(
            "doc_id",
            "digest",
            F.coalesce("leader.doc_id", "doc_id").alias("class_id"),
            F.coalesce("class_size", F.lit(1)).alias("class_size"),
            (F.coalesce("leader", sort_key) == sort_key).alias("leads"),
        )


def keep_representatives(documents: DataFrame, members: DataFrame) -> DataFrame:
    """Deduplicate to one row per class in `DistinctTexts.members`, preserving all columns."""
    join_key = F.struct("doc_id", "digest").alias("key")
    leader_flags = members.filter("class_size > 1").select(join_key, "leads").distinct()
    keyed = documents.select(
        F.struct("*").alias("row"), "doc_id", text_digest()
    ).select("row", join_key)
    flagged = lookup_join(keyed, leader_flags, ["key"], "left")
    return (
        flagged.filter("leads IS NULL")
        .union(flagged.filter("leads").dropDuplicates(["key"]))
        .select("row.*")
    )
