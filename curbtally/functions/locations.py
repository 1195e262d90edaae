"""Parsing of free-text camera locations such as ``NB MAIN ST @ 5TH AVE`` or ``MAIN ST 40FT N/O 5TH AVE``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbtally.functions.text import WHITE_SPACE, null_to_empty

# Camera location text overflows into the next field after this many characters.
FIELD_WIDTH = 20

_HEADING = r"([nsew]/?b |\([nsew]\) ?)?+"
_OFFSET = r"(?: ([0-9]++) ?(?:ft|feet))? ([nsew])/o "
_LOCATION = rf"(?s)\A{_HEADING}(.*?)(?:(?:@| at | / | & |{_OFFSET})(.*))?\z"
_PARTS = ("heading", "street", "offset_ft", "offset_direction", "cross_street")


def is_camera(precinct: Column, issuer: Column) -> Column:
    """Check whether a ticket is camera-issued: precinct and issuer are ``0``, though one of them may be missing."""
    return F.concat_ws(",", null_to_empty(precinct), null_to_empty(issuer)).isin(
        "0,0", "0,", ",0"
    )


def concat_location(first_part: Column, second_part: Column) -> Column:
    """Concatenate both fields, lowercase and collapse whitespace. A space trimmed from the first field is restored."""
    separator = F.when(F.length(first_part) < FIELD_WIDTH, " ")
    return F.trim(
        F.regexp_replace(
            F.lower(F.concat_ws("", first_part, separator, second_part)),
            f"{WHITE_SPACE}+",
            " ",
        )
    )


def parse_location(location: Column) -> dict[str, Column]:
    """Parse `concat_location` output into parts. Directions are ``n``/``s``/``e``/``w``; missing parts are null."""
    # Extract all capture groups in a single regex match by joining them with newlines and splitting.
    groups = F.split(
        F.regexp_replace(
            location, _LOCATION, "\n".join(f"${n + 1}" for n in range(len(_PARTS)))
        ),
        "\n",
    )
    parts = {
        name: F.nullif(groups[index], F.lit("")) for index, name in enumerate(_PARTS)
    }
    return parts | {
        "heading": F.regexp_substr(parts["heading"], F.lit("[nsew]")),
        "offset_ft": parts["offset_ft"].try_cast("int"),
    }


def may_be_truncated(first_part: Column, second_part: Column) -> Column:
    """Check whether the text may be truncated: both fields are full, allowing for a trimmed space."""
    return (
        F.least(
            F.length(null_to_empty(first_part)), F.length(null_to_empty(second_part))
        )
        >= FIELD_WIDTH - 1
    )
