"""End-to-end pipeline tests on the sample corpus with edge-case rows added."""

import re

import pytest

import corpus_pipeline
from curbtally.llm import queries
from curbtally.llm.tables import SCHEMAS, read_table
from curbtally.operators.materialize import materialize_as_parquet
from tests.llm.support import EDGE_CASE_TEXTS, documents, reference_token_ids
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    """Return the pipeline input and each stage's output, keyed by stage name."""
    sample_df = read_table(spark, sample_dir, "documents")
    edge_case_df = documents(
        spark,
        EDGE_CASE_TEXTS,
        [None, *range(-1, -len(EDGE_CASE_TEXTS), -1)],
        [None] * len(EDGE_CASE_TEXTS),
    )
    docs = sample_df.union(sample_df.filter("doc_id < 20")).unionByName(
        edge_case_df, allowMissingColumns=True
    )
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize_as_parquet(stage(spark, docs, sample_dir))
    return results


def test_all_stages_except_last_preserve_input_schema(results):
    assert {tuple(docs.dtypes) for docs in list(results.values())[:-1]} == {
        tuple(results["input"].dtypes)
    }


def test_filters_drop_only_low_quality_and_toxic_documents(spark, sample_dir, results):
    labels = collect_sorted_rows(read_table(spark, sample_dir, "labels"))
    high_quality_ids, non_toxic_ids = (
        {doc_id for (doc_id,) in collect_sorted_rows(results[name], "doc_id")}
        for name in ("quality", "toxicity")
    )
    assert sum(
        (doc_id in high_quality_ids) != quality for doc_id, quality, _ in labels
    ) <= 0.01 * len(labels)
    assert sum(
        (doc_id in non_toxic_ids) == toxic
        for doc_id, _, toxic in labels
        if doc_id in high_quality_ids
    ) <= 0.02 * len(labels)


def test_removes_duplicates_and_redacts_secrets(results):
    before, after = (
        dict(collect_sorted_rows(results[name], "doc_id", "text"))
        for name in ("near_duplicates", "secrets")
    )
    assert (
        results["toxicity"].count()
        > results["secrets"].count()
        == len(set(before.values()))
        == len(after)
    )
    secret_pattern = re.compile("AKIA[A-Z0-9]{16}|[0-9a-f]{18}")
    ids_with_secrets = {
        doc_id for doc_id, text in before.items() if secret_pattern.search(text or "")
    }
    assert (
        ids_with_secrets
        == {doc_id for doc_id in before if before[doc_id] != after[doc_id]}
        != set()
    )
    assert not any(secret_pattern.search(text or "") for text in after.values())
    assert results["secrets"].filter("n_chars != length(text)").isEmpty()


def test_packed_sequences_contain_all_remaining_tokens(results):
    texts = [text for (text,) in collect_sorted_rows(results["secrets"], "text")]
    num_full_sequences, remainder = divmod(
        sum(map(len, reference_token_ids(queries.PACKING_VOCABULARY, texts))), 2048
    )
    expected_lengths = [2048] * num_full_sequences + [remainder] * (remainder > 0)
    assert collect_sorted_rows(results["packing"], "sequence_id", "n_tokens") == list(
        enumerate(expected_lengths)
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    for name in ("documents", "labels"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
