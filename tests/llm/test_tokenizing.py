"""The fast path for plain words either returns the same token IDs as the tokenizers library or is skipped."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from curbtally.llm.queries import PACKING_VOCABULARY, STORAGE_VOCABULARY
from curbtally.llm.tokenizing import (
    ID_TYPE,
    DocumentEncoder,
    PlainWordEncoder,
    resolve_vocabulary_path,
)

parametrize_vocabulary = pytest.mark.parametrize(
    "vocabulary", [PACKING_VOCABULARY, STORAGE_VOCABULARY]
)


@cache
def library_and_encoder(vocabulary):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
    return tokenizer, DocumentEncoder(tokenizer.to_str(), end_id=1)


def assert_same_ids(tokenizer, encoder, text):
    assert encoder(pa.array([text]))[0].tolist() == [
        *tokenizer.encode(text, add_special_tokens=False).ids,
        1,
    ]


@parametrize_vocabulary
def test_plain_word_ids_match_reference_tokenizer(vocabulary):
    tokenizer, _ = library_and_encoder(vocabulary)
    words = ["a", " The", " Éléphant", "größer", " ÑANDÚ", "z" * 3000]
    actual = [
        np.frombuffer(ids, ID_TYPE).tolist()
        for ids in PlainWordEncoder.of(tokenizer)(pa.array(words)).to_pylist()
    ]
    assert actual == [
        tokenizer.encode(word, add_special_tokens=False).ids for word in words
    ]


@parametrize_vocabulary
@settings(deadline=None, max_examples=200, database=None)
@given(text=st.text("aehtTÉéßÿ×İ\u0301  \n's,.1", max_size=30))
def test_preserves_word_order_across_fast_path_and_fallback(vocabulary, text):
    assert_same_ids(*library_and_encoder(vocabulary), text)


def test_skips_fast_path_for_unsupported_tokenizers():
    lowercasing, extended = (
        Tokenizer.from_file(resolve_vocabulary_path(PACKING_VOCABULARY))
        for _ in range(2)
    )
    lowercasing.normalizer = normalizers.Lowercase()
    extended.add_tokens(["kasho"])
    for tokenizer in (lowercasing, extended):
        assert_same_ids(
            tokenizer,
            DocumentEncoder(tokenizer.to_str(), end_id=1),
            "The Milkashove of Bären",
        )
