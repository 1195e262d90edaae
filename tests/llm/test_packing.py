"""Packing matches a sequential deficit round-robin scheduler and preserves all tokens and the source mixture."""

import zlib
from collections import Counter, defaultdict, deque

import numpy as np
import pytest

from curbtally.llm import queries
from curbtally.llm.packing import assemble_windows, pack_by_mixture
from curbtally.llm.tables import read_table
from curbtally.llm.tokenizing import resolve_vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, reference_token_ids, prose
from tests.support import collect_sorted_rows

VOCABULARY = queries.PACKING_VOCABULARY
TEXTS = [prose(n, 5 + 7 * (n % 9)) for n in range(90)]
SOURCES = [["books", "code", "misc", "news", "web", "web"][n % 6] for n in range(90)]


def pack(df, **options):
    return pack_by_mixture(df, resolve_vocabulary_path(VOCABULARY), **options)


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


def sequential_round_robin(queues, quanta):
    stream, deficits = [], [0.0] * len(queues)
    while any(queues):
        for n, queue in enumerate(queues):
            deficits[n] += quanta[n]
            while queue and deficits[n] >= 1:
                stream.append(queue.popleft())
                deficits[n] -= 1
    return stream


def test_distributed_packing_matches_sequential_scheduler(spark, at_either_size):
    token_ids = reference_token_ids(VOCABULARY, TEXTS)
    queues = [
        deque(
            token
            for name in names
            for n, source in enumerate(SOURCES)
            if source == name
            for token in token_ids[n]
        )
        for names in (["code"], ["news"], ["books", "misc", "web"])
    ]
    stream = sequential_round_robin(queues, [50 * 9 / 16, 50 / 8, 50 * 5 / 16])
    chunks_df = pack(
        documents(spark, TEXTS, sources=SOURCES),
        mixture={"code": 9 / 16, "news": 1 / 8},
        window=50,
    )
    windows = assemble_windows(chunks_df).orderBy("sequence_id").collect()
    assert [unpack_token_ids(row.ids) for row in windows] == [
        stream[i : i + 50] for i in range(0, len(stream), 50)
    ]
    assert all(
        sum(row.lengths) == row.n_tokens and len(row.lengths) == len(row.doc_ids)
        for row in windows
    )


def test_windows_match_corpus_proportions_by_default(spark, as_if_large):
    window_counts = defaultdict(Counter)
    corpus_counts = Counter()
    for chunk in pack(documents(spark, TEXTS, sources=SOURCES), window=128).collect():
        window_counts[chunk.sequence_id][chunk.source] += chunk.length
        corpus_counts[chunk.source] += chunk.length
    for sequence_id in range(len(window_counts) - 1):
        for source, num_tokens in corpus_counts.items():
            assert window_counts[sequence_id][source] == pytest.approx(
                128 * num_tokens / corpus_counts.total(), abs=4
            )


@pytest.mark.parametrize(("sources", "window"), [(300, 600), (40, 8)])
def test_proportions_hold_with_many_sources_and_fractional_quotas(
    spark, as_if_large, sources, window
):
    texts = [prose(0, 400), *(prose(n, 6 + n % 9) for n in range(1, sources))]
    token_ids = reference_token_ids(VOCABULARY, texts)
    df = documents(
        spark, texts, sources=[None if n == 9 else f"site{n}" for n in range(sources)]
    )
    actual = [[] for _ in texts]
    position = 0
    total_tokens = sum(map(len, token_ids))
    for chunk in sorted(
        pack(df, window=window).collect(), key=lambda row: (row.sequence_id, row.offset)
    ):
        assert (chunk.sequence_id, chunk.offset, chunk.start) == (
            *divmod(position, window),
            len(actual[chunk.doc_id]),
        )
        share = chunk.doc_tokens / total_tokens
        actual[chunk.doc_id] += unpack_token_ids(chunk.ids)
        position += chunk.length
        assert len(actual[chunk.doc_id]) == pytest.approx(
            share * position, abs=1 + share * (window + sources)
        )
    assert actual == token_ids


@pytest.mark.parametrize(
    "options",
    [{}, {"most_queues": 1}, {"mixture": {None: 3, "absent": 1}, "round_tokens": 999}],
)
def test_edge_case_rows_preserve_all_tokens(spark, options):
    texts = [*EDGE_CASE_TEXTS, prose(0, 9_000)]
    doc_ids = [None, 1, 1, *range(3, 9), 9, 9, 11, 12, 13]
    sources = [[None, "", "web"][n % 3] for n in range(len(texts))]
    docs_by_key = defaultdict(list)
    for chunk in (
        pack(documents(spark, texts, doc_ids, sources), **options)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        if chunk.start == 0:
            docs_by_key[chunk.doc_id, chunk.source].append([])
        docs_by_key[chunk.doc_id, chunk.source][-1] += unpack_token_ids(chunk.ids)
    actual = Counter(
        (*key, tuple(tokens)) for key, docs in docs_by_key.items() for tokens in docs
    )
    assert actual == Counter(
        zip(doc_ids, sources, map(tuple, reference_token_ids(VOCABULARY, texts)))
    )


def test_empty_input_returns_no_windows(spark):
    assert assemble_windows(pack(documents(spark, []))).collect() == []


def test_mixture_weights_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        pack(documents(spark, []), mixture={"web": 0})


def test_sample_corpus_chunks_cover_documents_and_windows_contiguously(
    spark, sample_dir
):
    texts = dict(
        collect_sorted_rows(
            read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    token_ids = dict(zip(texts, reference_token_ids(VOCABULARY, texts.values())))
    packed_counts, position = Counter(), 0
    for chunk in (
        queries.mixture_packing(spark, sample_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        tokens = np.array(
            token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(token_ids[chunk.doc_id]),
        )
        assert (chunk.sequence_id, chunk.offset, chunk.ids_crc32) == (
            *divmod(position, 2048),
            zlib.crc32(tokens),
        )
        packed_counts[chunk.doc_id] += chunk.length
        position += chunk.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
