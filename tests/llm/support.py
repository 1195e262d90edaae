"""Small test corpora and reference implementations. All texts are synthetic."""

from __future__ import annotations

import random
from itertools import combinations

from tokenizers import Tokenizer

from curbtally.llm.tokenizing import resolve_vocabulary_path

_SYLLABLES = [
    "ba",
    "ren",
    "to",
    "mil",
    "ka",
    "sho",
    "ve",
    "dun",
    "li",
    "por",
    "gra",
    "ne",
    "wu",
    "zé",
    "fi",
    "hal",
]
_COMMON_WORDS = ["the", "of", "and", "a", "is", "to", "in", "was"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t ",
    "x",
    "It's  twice  spaced ,\n\n and 'll end in spaces  ",
    "no  break  wide　 \u0085 next\x1c \x00 end",
    "Café ́accent ΟΔΟΣ. İstanbul ǅ 漢字 かな 🙂🙂 ١٢٣",
    "<|endoftext|> is plain text, <|startoftext|> too",
    "same",
    "same",
    "z" * 5000,
    "!?" * 700,
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "score",
    "ids",
    "start",
    "part",
    "label",
    "bucket",
    "class_id",
    "spans",
    "size",
    "item",
    "_salt",
]


def prose(seed, words=120):
    """Generate sentences that mix synthetic words with English stop words."""
    rng = random.Random(seed)

    def random_word():
        if rng.random() < 0.3:
            return rng.choice(_COMMON_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    separators = [" "] * 20 + [", ", ". ", ". ", ".\n"]
    return (
        "".join(random_word() + rng.choice(separators) for _ in range(words - 1))
        + random_word()
        + "."
    )


def edited(text, num_edits, seed):
    """Return ``text`` with ``num_edits`` words replaced by random ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = "".join(rng.choices(_SYLLABLES, k=6))
    return " ".join(words)


def documents(spark, texts, ids=None, sources=None):
    """Build a documents DataFrame with extra, conflicting column names. IDs start at 0 unless ``ids`` is given."""
    ids, sources = ids or range(len(texts)), sources or ["web"] * len(texts)
    rows = [
        (
            doc_id,
            text,
            None,
            source,
            None if text is None else len(text),
            *["extra"] * len(CONFLICTING_COLUMNS),
        )
        for doc_id, text, source in zip(ids, texts, sources, strict=True)
    ]
    extra_fields = "".join(f", {name} string" for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(
        rows,
        f"doc_id bigint, text string, lang string, source string, n_chars bigint{extra_fields}",
    )


def reference_token_ids(vocabulary, texts):
    """Encode each full text with the tokenizers library and append the end-of-text token ID."""
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]


def brute_force_components(sets, threshold):
    """Label each set with the lowest index in its connected component of the Jaccard similarity graph."""
    sets = [set(map(hash, members)) for members in sets]
    labels = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if (
            labels[i] != labels[j]
            and threshold <= len(left) / len(right) <= 1 / threshold
        ):
            intersection_size = len(left & right)
            if (
                intersection_size / (len(left) + len(right) - intersection_size)
                >= threshold
            ):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels
