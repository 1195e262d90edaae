"""Validation and parsing of month/day/year dates.

Dates are validated with a regex that encodes the calendar rules. Unlike Spark's date parser, this does not throw
an exception per invalid row or depend on the session's time zone or parser policy.
"""

from __future__ import annotations

import calendar
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMMON_MONTH_DAY = (
    r"(?:0?+[1-9]|1[0-2])/(?:1[0-9]|2[0-8]|0?+[1-9])"
    r"|(?:0?[13-9]|1[0-2])/(?:29|30)"
    r"|(?:0?[13578]|1[02])/31"
)
_ANY_YEAR = r"(?!0000)[0-9]{4}"
_MULTIPLE_OF_FOUR = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR = rf"[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"


def is_date(text: Column, years: range | None = None) -> Column:
    """Check whether the entire string is a valid date such as ``7/4/2016`` or ``07/04/2016``.

    If ``years`` is given, the date must also fall in one of those years.
    """
    year_regex = _ANY_YEAR
    leap_year_regex = _LEAP_YEAR
    if years is not None:
        year_regex = _build_year_pattern(years)
        leap_year_regex = _build_year_pattern(filter(calendar.isleap, years))
    return text.rlike(
        rf"\A(?:(?:{_COMMON_MONTH_DAY})/(?:{year_regex})|0?2/29/(?:{leap_year_regex}))\z"
    )


def extract_year(text: Column) -> Column:
    """Extract the year from a string that passes `is_date`."""
    return F.substring_index(text, "/", -1).try_cast("int")


def extract_month(text: Column) -> Column:
    """Extract the month (1-12) from a string that passes `is_date`."""
    return F.substring_index(text, "/", 1).try_cast("int")


def parse_date(text: Column) -> Column:
    """Parse the string as a date; null unless it passes `is_date`."""
    day = F.substring_index(F.substring_index(text, "/", 2), "/", -1).try_cast("int")
    return F.when(
        is_date(text), F.make_date(extract_year(text), extract_month(text), day)
    )


def hour_of_day(text: Column) -> Column:
    """Extract the hour (0-23) from a 12-hour time such as ``0752P``; null if invalid."""
    hour = F.substring(text, 1, 2).try_cast("int") % 12 + F.when(
        text.endswith("P"), 12
    ).otherwise(0)
    return F.when(text.rlike(r"\A(?:0[1-9]|1[0-2])[0-5][0-9][AP]\z"), hour)


def _build_year_pattern(years: Iterable[int]) -> str:
    return "|".join(f"{year:04}" for year in years) or "(?!)"
