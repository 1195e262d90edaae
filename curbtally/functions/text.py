"""Basic parsing helpers for string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\p{IsWhite_Space}"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_digits(text: Column) -> Column:
    """Check whether the string consists only of ASCII digits."""
    return text.rlike(r"\A[0-9]+\z")


def integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign and surrounding spaces as a bigint; null for anything else."""
    return F.when(text.rlike(r"\A *[+-]?\d+ *\z"), text.try_cast("bigint"))
