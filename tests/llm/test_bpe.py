"""Tests that tree-reduction BPE matches tiktoken and that decoding restores the original bytes."""

import hashlib
from functools import cache

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from curbtally.llm import queries
from curbtally.llm.bpe import SPLIT_PATTERN, BytePairCodec, EncodingMonoid, read_ranks
from curbtally.llm.tables import read_table
from curbtally.llm.tokenizing import WordwiseEncoder, resolve_vocabulary_path
from curbtally.llm.words import WordCache
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import collect_sorted_rows

FRAGMENTS = st.text("aaeeth ing=-.0é", max_size=40)


@cache
def ranks():
    return read_ranks(resolve_vocabulary_path(queries.RANK_FILE))


@cache
def library(pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks(), special_tokens={}
    )


@cache
def monoid():
    return EncodingMonoid(ranks())


@cache
def wordwise():
    return WordwiseEncoder(
        lambda texts: [library().encode_ordinary(text) for text in texts]
    )


@settings(deadline=None, max_examples=400, database=None)
@given(FRAGMENTS, FRAGMENTS, FRAGMENTS)
def test_join_is_associative_and_matches_full_text_encoding(first, second, third):
    join = monoid().join
    a, b, c = (monoid().reduce(text.encode()) for text in (first, second, third))
    expected = tuple(library("(?s).+").encode_ordinary(first + second + third))
    assert join(join(a, b), c) == join(a, join(b, c)) == expected


@settings(deadline=None, max_examples=400, database=None)
@given(st.text("as't,.1 \n\t \u0085  　à…", max_size=20))
def test_word_splitting_preserves_token_ids(text):
    assert wordwise().suits()
    assert wordwise()(pa.array([text]))[0].tolist() == library().encode_ordinary(text)


def test_context_dependent_tokenizer_falls_back_to_full_texts():
    encoder = WordwiseEncoder(lambda texts: [[len(text)] for text in texts])
    assert encoder(pa.array(["two words", ""]))[0].tolist() == [9, 0]


def test_word_cache_stays_correct_after_eviction():
    word_cache = WordCache(
        lambda words: pa.array([word[::-1] for word in words.to_pylist()], pa.string()),
        limit=900,
    )
    for words in [[], *(prose(seed % 3, 30).split() for seed in range(9)), []]:
        assert word_cache(pa.array(words, pa.string())).to_pylist() == [
            word[::-1].encode() for word in words
        ]


def test_edge_case_and_long_texts_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 30_000),
        "=" * 40_001,
        "ab" * 9_000,
        " " * 3_000 + "x",
    ]
    codec = BytePairCodec(resolve_vocabulary_path(queries.RANK_FILE))
    encoded_df = documents(spark, texts).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    actual = collect_sorted_rows(encoded_df, "doc_id", "ids", codec.decode("ids"))
    assert actual == [
        (doc_id, library().encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert documents(spark, []).select(codec.encode("text")).collect() == []


def test_unknown_ids_decode_to_replacement_character(spark):
    ids_df = spark.createDataFrame(
        [(0, None), (1, [64, None, -5, 10**6])], "n int, ids array<int>"
    )
    decoded = BytePairCodec(resolve_vocabulary_path(queries.RANK_FILE)).decode("ids")
    assert collect_sorted_rows(ids_df, "n", decoded) == [(0, b""), (1, "a���".encode())]


def test_rejects_vocabulary_with_missing_byte_tokens(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single bytes"):
        read_ranks(str(tmp_path / "ranks"))


def test_sample_corpus_digests_match_reference(spark, sample_dir):
    def build_expected_row(doc_id, text):
        ids = library().encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(x.encode()).hexdigest()
                for x in (" ".join(map(str, ids)), text)
            ),
        )

    rows = collect_sorted_rows(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, sample_dir)) == [
        build_expected_row(*row) for row in rows
    ]
