"""Queries that apply each operator to a full corpus table. Each is a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.llm.block_search import quantise_vector, top_k
from curbtally.llm.bpe import BytePairCodec
from curbtally.llm.near_duplicates import NearDuplicates
from curbtally.llm.orc_tokens import read_tokens, build_token_manifest, write_tokens
from curbtally.llm.packing import pack_by_mixture
from curbtally.llm.quality import QualityClassifier
from curbtally.llm.secret_examples import bootstrap_findings
from curbtally.llm.secret_scan import SecretScanner
from curbtally.llm.tables import read_table
from curbtally.llm.tokenizing import resolve_vocabulary_path
from curbtally.llm.toxicity import ToxicityClassifier
from curbtally.llm.training import in_fold
from curbtally.sources.filesystem import create_scratch_dir

PACKING_VOCABULARY = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
STORAGE_VOCABULARY = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.5
TOXICITY_THRESHOLD = 0.3

# Reference implementation of `nearest_embeddings` in DuckDB SQL, written for clarity rather than scale.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def mixture_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences that each match the corpus's source mix, and return chunk positions."""
    documents = read_table(spark, data_dir, "documents")
    chunks = pack_by_mixture(
        documents, resolve_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    codec = BytePairCodec(resolve_vocabulary_path(RANK_FILE, tokenizer_dir))
    encoded = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.round_trip("text").alias("trip")
    )
    return encoded.select("doc_id", "trip.*").select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def orc_token_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the tokenized corpus as ORC, read it back and return its manifest."""
    output = output or f"{create_scratch_dir(spark, 'tokens')}/orc"
    write_tokens(
        read_table(spark, data_dir, "documents"),
        output,
        resolve_vocabulary_path(STORAGE_VOCABULARY, tokenizer_dir),
    )
    return build_token_manifest(read_tokens(spark, output))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good. A third of the labels are held out for evaluation."""
    return _score_documents(
        spark, data_dir, QualityClassifier, in_fold(1, 3), QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic. A quarter of the labels are held out for evaluation."""
    return _score_documents(
        spark, data_dir, ToxicityClassifier, in_fold(2, 4), TOXICITY_THRESHOLD
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a weighted similarity of at least 0.8."""
    return NearDuplicates().classes(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every 50th embedding, by inner product of vectors quantised to 1/256."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise_vector("embedding", 256).alias("vector")
    )
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, 5)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts per rule, a digest of the rule spans, and all spans including learned ones.

    Rule spans cover the full match, so an assignment span also includes the name the secret was assigned to.
    """
    documents = read_table(spark, data_dir, "documents")
    scanner = SecretScanner.fit(bootstrap_findings(documents))
    scanned = documents.select(
        "doc_id", scanner.spans(whole_matches=True).alias("spans")
    )

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return scanned.select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span.kind != "learned")), 256
        ).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def _score_documents(
    spark: SparkSession,
    data_dir: str,
    classifier: type[QualityClassifier | ToxicityClassifier],
    held_out: Column,
    threshold: float,
) -> DataFrame:
    documents = read_table(spark, data_dir, "documents")
    model = classifier.fit(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
