"""Corpus pipeline: filter by quality and toxicity, deduplicate, redact secrets and pack into training windows.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All
but the last return documents. The classifiers are trained on the input documents that have a row in ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.llm.near_duplicates import NearDuplicates
from curbtally.llm.packing import assemble_windows, pack_by_mixture
from curbtally.llm.quality import QualityClassifier
from curbtally.llm.queries import (
    PACKING_VOCABULARY,
    QUALITY_THRESHOLD,
    TOXICITY_THRESHOLD,
)
from curbtally.llm.secret_examples import bootstrap_findings
from curbtally.llm.secret_scan import SecretScanner
from curbtally.llm.tables import read_table
from curbtally.llm.tokenizing import resolve_vocabulary_path
from curbtally.llm.toxicity import ToxicityClassifier
from curbtally.operators.materialize import materialize_as_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows below the quality threshold. Null text is scored as empty; without labels, all rows are kept."""
    classifier = QualityClassifier.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(classifier.score() >= QUALITY_THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic. Null and empty texts are kept; without labels, all rows are kept."""
    classifier = ToxicityClassifier.fit(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(classifier.score() < TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one unmodified row per near-duplicate group. Identical rows are duplicates, as are all blank texts."""
    return NearDuplicates().keep_one(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. Rows with null text are unchanged."""
    scanner = SecretScanner.fit(bootstrap_findings(docs))
    return docs.withColumn("text", scanner.redact()).withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars")
    )


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2048-token windows that each match the source mix. Null text yields only the end token."""
    return assemble_windows(
        pack_by_mixture(docs, resolve_vocabulary_path(PACKING_VOCABULARY))
    )


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet to avoid recomputation after executor loss."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs
