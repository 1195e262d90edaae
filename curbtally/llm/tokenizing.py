"""Tokenization using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import WhitespaceSplit

from curbtally.llm.arrays import from_bytes, counts_to_offsets, to_bytes
from curbtally.llm.tasks import cache_per_worker, slice_batches
from curbtally.llm.words import WordCache

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
# Binary layout of serialized token ids.
ID_TYPE = np.dtype("<u4")

# The library allocates several objects per token, so small batches keep memory usage low.
_LIBRARY_BATCH_BYTES = 1 << 16
_PROBE_TEXT = (
    "It's 12.5, isn't it?\nYes.\n\n  Two  gaps,\tA TAB; e.g. café (x), [y].\r\nEnd. "
)

_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_PLAIN_PROBES = [
    f"{prefix}{chr(code)}{suffix}"
    for code in range(256)
    for prefix in ("", " ")
    for suffix in ("", "ingÉtheß")
]
# Byte-level vocabularies map visible bytes to themselves and all other bytes to code points starting at 256.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
_BYTE_SYMBOLS = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not folder:
        raise ValueError(
            f"Pass the folder that holds {name}, or set {TOKENIZER_FOLDER_VARIABLE}."
        )
    return os.path.join(folder, name)


class PlainWordEncoder:
    """Fast path that batches Latin-letter words into one string and passes it directly to a byte-level BPE model.

    Normalization and pre-tokenization cost more than the BPE merges. A plain word is a single pre-token: it is used
    as is, or lowercased and stripped of its leading space if the model has an end-of-word suffix.
    """

    def __init__(self, model: BPE):
        self._bare = Tokenizer(model)
        self._bare.pre_tokenizer = WhitespaceSplit()
        self._word_end = model.end_of_word_suffix or ""
        vocabulary = self._bare.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token.removesuffix(self._word_end)) for token in vocabulary
        ]

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> PlainWordEncoder | None:
        """Return an encoder, or None if the model is not BPE or a word could contain a non-special added token."""
        only_special = all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        return (
            cls(tokenizer.model)
            if isinstance(tokenizer.model, BPE) and only_special
            else None
        )

    def __call__(self, words: pa.Array) -> pa.Array:
        data, offsets = to_bytes(
            pc.utf8_lower(pc.utf8_ltrim_whitespace(words)) if self._word_end else words
        )
        byte_level_text = (
            np.insert(_BYTE_SYMBOLS[data], offsets[1:], ord(" "))
            .tobytes()
            .decode("utf-16-le")
        )
        ids = np.array(
            self._bare.encode_batch_fast([byte_level_text], add_special_tokens=False)[
                0
            ].ids,
            ID_TYPE,
        )
        id_offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids])[:-1], offsets
        )
        return from_bytes(ids.view(np.uint8), id_offsets * ID_TYPE.itemsize)


class WordwiseEncoder:
    """Speeds up a tokenizer by caching the token ids of each distinct word.

    Texts are split where whitespace begins and between a letter and a comma or period. Tokenization must be
    independent across those boundaries, which holds for the usual split patterns and is checked by `suits`. The
    optional ``fast_encoder`` for plain words is tested on every letter and used only if it produces the same ids.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Sequence[Sequence[int]]],
        fast_encoder: PlainWordEncoder | None = None,
    ):
        self._encode = encode
        self._shortcut = fast_encoder
        probes = pa.array(_PLAIN_PROBES)
        use_fast_path = fast_encoder and self._encode_with_shortcut(probes).equals(
            self._encode_each(probes)
        )
        self._memo = WordCache(
            self._encode_with_shortcut if use_fast_path else self._encode_each
        )
        self._cut = self.suits()

    def suits(self) -> bool:
        """Return whether splitting preserves the token ids of an edge-case text. If not, texts are encoded whole."""
        words, _ = _pretokenize(pa.array([_PROBE_TEXT]))
        return list(chain.from_iterable(self._encode(words.to_pylist()))) == list(
            self._encode([_PROBE_TEXT])[0]
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids as a ragged array. ``texts`` must not contain nulls."""
        words, text_offsets = (
            _pretokenize(texts) if self._cut else (texts, np.arange(len(texts) + 1))
        )
        data, offsets = to_bytes(self._memo(words))
        return data.view(ID_TYPE), offsets[text_offsets] // ID_TYPE.itemsize

    def _encode_with_shortcut(self, words: pa.Array) -> pa.Array:
        is_plain = np.asarray(pc.match_substring_regex(words, _PLAIN_WORD))
        plain_batches = map(
            self._shortcut,
            slice_batches([words.filter(is_plain)], _LIBRARY_BATCH_BYTES),
        )
        encoded = pa.concat_arrays(
            [self._encode_each(words.filter(~is_plain)), *plain_batches]
        )
        return encoded.take(np.argsort(np.argsort(is_plain, kind="stable")))

    def _encode_each(self, words: pa.Array) -> pa.Array:
        rows = [
            ids
            for batch in slice_batches([words], _LIBRARY_BATCH_BYTES)
            for ids in self._encode(batch.to_pylist())
        ]
        ids = np.fromiter(chain.from_iterable(rows), ID_TYPE)
        return from_bytes(
            ids.view(np.uint8),
            counts_to_offsets(np.fromiter(map(len, rows), np.int64)) * ID_TYPE.itemsize,
        )


class DocumentEncoder:
    """Encodes documents and appends ``end_id`` to each. Special tokens in the input are treated as plain text."""

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._encoder = WordwiseEncoder(
            self._encode, PlainWordEncoder.of(self._tokenizer)
        )
        self._end_id = end_id

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = self._encoder(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


def broadcast_document_encoder(path: str, end_id: int) -> Callable[[], DocumentEncoder]:
    """Return a getter for a per-worker `DocumentEncoder`. The vocabulary file only needs to exist on the driver."""
    return cache_per_worker(
        DocumentEncoder, Path(path).read_text(encoding="utf-8"), end_id
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pre-tokens, returned as a ragged array with one row per text."""
    data, offsets = to_bytes(texts)
    padded = np.pad(data, (3, 0))
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # Non-ASCII whitespace starts with one of the UTF-8 lead bytes C2, E1, E2 or E3.
    after_non_space = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    after_letter = (prev1 >= ord("a")) & (prev1 <= ord("z"))
    is_boundary = after_non_space & ((data == ord(" ")) | (data == ord("\n")))
    is_boundary = np.append(
        is_boundary | after_letter & ((data == ord(",")) | (data == ord("."))), True
    )
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return from_bytes(data, starts).view(pa.string()), np.searchsorted(starts, offsets)
