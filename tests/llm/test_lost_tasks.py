"""Tests that results are unchanged when tasks fail after processing and are retried, as on executor loss."""

from curbtally.llm import queries
from curbtally.llm.near_duplicates import NearDuplicates
from curbtally.llm.packing import pack_by_mixture
from curbtally.llm.tokenizing import resolve_vocabulary_path
from tests.llm.support import documents, edited, prose
from tests.support import collect_sorted_rows
from tests.test_lost_tasks import inject_task_failure

TEXTS = [edited(prose(n % 5, 200), n % 2, n) for n in range(30)]


def test_packing_is_deterministic_under_task_retries(spark):
    df = documents(spark, TEXTS, sources=list("abc") * 10)
    vocabulary_path = resolve_vocabulary_path(queries.PACKING_VOCABULARY)
    assert collect_sorted_rows(
        pack_by_mixture(inject_task_failure(df), vocabulary_path)
    ) == collect_sorted_rows(pack_by_mixture(df, vocabulary_path))


def test_deduplication_is_deterministic_under_task_retries(spark, as_if_large):
    deduplicated_df = NearDuplicates().keep_one(
        inject_task_failure(documents(spark, TEXTS))
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == list(
        enumerate(TEXTS[:5])
    )
