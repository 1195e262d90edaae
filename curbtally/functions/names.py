"""Street name normalization and matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbtally.functions.text import WHITE_SPACE, null_to_empty

# Canonical street suffixes and their alternative spellings.
SUFFIX_SPELLINGS = {
    "st": ("street",),
    "ave": ("avenue", "av"),
    "rd": ("road",),
    "blvd": ("boulevard", "bl"),
    "ln": ("lane", "la"),
    "pl": ("place",),
    "ct": ("court",),
    "dr": ("drive",),
}


def street_key(name: Column | str) -> Column:
    """Return the join key for a street name: lowercased, untrimmed, with null treated as empty."""
    return F.lower(null_to_empty(name))


def tidy_name(name: Column | str) -> Column:
    """Normalize a lowercase name: collapse whitespace, strip periods and ordinal endings, and standardize suffixes.

    ``e  534th street.`` becomes ``e 534 st``.
    """
    # Pad each word with its own leading and trailing space so that literal replacements match whole words only.
    padded = F.regexp_replace(
        F.concat(F.lit(" "), name, F.lit(" ")), f"[.{WHITE_SPACE}]+", "  "
    )
    padded = F.regexp_replace(padded, " ([0-9]++)(?:st|nd|rd|th) ", " $1 ")
    for suffix, spellings in SUFFIX_SPELLINGS.items():
        for spelling in spellings:
            padded = F.replace(padded, F.lit(f" {spelling} "), F.lit(f" {suffix} "))
    return F.trim(F.replace(padded, F.lit("  "), F.lit(" ")))


def strip_last_word(name: Column | str) -> Column:
    """Strip a normalized name's last word: ``old mill way`` becomes ``old mill``. One-word names are unchanged."""
    return F.regexp_replace(name, r" [^ ]++\z", "")


def extract_digits(name: Column | str) -> Column:
    """Extract the digits from a name. ``15 st`` and ``16 st`` have edit distance 1 but are different streets."""
    return F.regexp_replace(name, "[^0-9]++", "")


def is_possible_completion(prefix: Column, name: Column) -> Column:
    """Check whether ``name`` can complete ``prefix`` (both normalized), even if truncated mid-ordinal or mid-suffix."""
    suffix_map = {
        full[:end]: abbr
        for abbr, (full, *_) in SUFFIX_SPELLINGS.items()
        for end in range(2, len(full))
    }
    last_word = F.substring_index(prefix, " ", -1)
    suffix = F.create_map(
        *(F.lit(text) for pair in suffix_map.items() for text in pair)
    )[last_word]
    completed = F.concat(strip_last_word(prefix), F.lit(" "), suffix)
    return name.startswith(
        F.regexp_replace(prefix, r"(?<=[0-9])[snrt]\z", " ")
    ) | name.eqNullSafe(completed)
