"""Address parsing: borough codes, house numbers and house-number range bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbtally.functions.text import WHITE_SPACE, integer, is_digits, null_to_empty

# Borough codes and the county spellings that tickets use for them.
COUNTY_SPELLINGS = {
    1: ("NEW Y", "NEWY", "NY", "MH", "MAN"),
    2: ("BRONX", "BX"),
    3: ("KINGS", "KING", "K"),
    4: ("QUEEN", "QU", "Q"),
    5: ("R",),
}
BOROUGHS = tuple(COUNTY_SPELLINGS)

_DIGITS_AND_HYPHENS = r"\A[\d-]+\z"


def borough_code(county: Column) -> Column:
    """Map a county spelling to its borough code by exact match (case- and space-sensitive); null if unknown."""
    codes = [
        F.when(county.isin(*spellings), code)
        for code, spellings in COUNTY_SPELLINGS.items()
    ]
    return F.coalesce(*codes).cast("bigint")


def all_boroughs() -> Column:
    """Return an array literal of all borough codes."""
    return F.lit(list(BOROUGHS)).cast("array<bigint>")


def house_number(text: Column) -> Column:
    """Parse a ticket's house number: ``64-05`` as 6405, ``31 18`` as 3118, 0 if missing, null if unparseable."""
    return (
        F.when(null_to_empty(text) == "", 0)
        .when(text.rlike(_DIGITS_AND_HYPHENS), _parse_hyphenated_number(text))
        .otherwise(integer(F.regexp_replace(text, f"[-{WHITE_SPACE}]", "")))
    )


def strict_house_number(text: Column) -> Column:
    """Parse a house number containing only digits and hyphens; null for anything else, including an empty string."""
    return F.when(text.rlike(_DIGITS_AND_HYPHENS), _parse_hyphenated_number(text))


def range_bound(text: Column) -> Column:
    """Parse one bound of a segment's house-number range: 0 if missing, null if unparseable.

    Segments zero-pad the part after a hyphen to three digits while tickets use two, so each hyphen is removed along
    with one following zero: the bound ``64-005`` matches the ticket's ``64-05``. As a result, a bound written as
    ``64-05`` parses as 645.
    """
    unpadded = F.replace(F.replace(text, F.lit("-0")), F.lit("-"))
    return (
        F.when(null_to_empty(text) == "", 0)
        .when(is_digits(text), text.try_cast("bigint"))
        .otherwise(integer(unpadded))
    )


def ticket_style_range_bound(text: Column) -> Column:
    """Like `range_bound`, but parse a ticket-format bound such as ``64-05`` as 6405."""
    return F.when(
        text.rlike(r"\A[0-9]++-[0-9]{2}\z"), _parse_hyphenated_number(text)
    ).otherwise(range_bound(text))


def street_side(house_no: Column) -> Column:
    """Return ``L`` for an odd house number, ``R`` for an even one and null for null."""
    parity = house_no.bitwiseAND(1)
    return F.when(parity == 1, "L").when(parity == 0, "R")


def _parse_hyphenated_number(text: Column) -> Column:
    return F.replace(text, F.lit("-")).try_cast("bigint")
