"""Column expressions for parsing CSV lines.

A field that starts with a double quote may contain commas and doubled quotes and must end with its closing quote;
otherwise the line is *malformed*. Other quotes and backslashes are literal characters, and nothing is trimmed.

Spark's CSV reader pads short lines and repairs malformed ones, so it cannot distinguish them from valid lines. These
expressions can. They operate on a masked line (see `outline`) in which every comma is a delimiter, so a few fields
can be extracted from a wide line without splitting all of it. No pattern backtracks into a repeated group, which
keeps matching linear in the line length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'(?:[^"]+|"")*+'
_QUOTED_FIELD = rf'"(?<![^,]"){_QUOTED_TEXT}"(?![^,])'
_ANY_FIELD = rf'(?:"{_QUOTED_TEXT})?+[^,]*+'
_BALANCED_QUOTES = rf'\A(?:[^"]+|(?<=[^,])"|"{_QUOTED_TEXT}")*+\z'

# Replaces a quoted field in a masked line. A newline is safe to use because input lines never contain one.
_QUOTED_PLACEHOLDER = "\n"


def outline(line: Column) -> Column:
    """Mask each well-formed quoted field in the line with a placeholder."""
    return F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_FIELD, _QUOTED_PLACEHOLDER)
    ).otherwise(line)


def has_malformed_quotes(masked_line: Column) -> Column:
    """Check whether any field starts with a quote but does not end with its closing quote."""
    return masked_line.startswith('"') | masked_line.contains(',"')


def field_count(line: Column, masked_line: Column) -> Column:
    """Count the fields in a well-formed line. An empty line has 0 fields."""
    comma_count = F.octet_length(masked_line) - F.octet_length(
        F.replace(masked_line, F.lit(","))
    )
    return F.when(line == "", 0).otherwise(comma_count + 1)


def leading_fields(masked_line: Column, num_fields: int | Column) -> Column:
    """Return the first ``num_fields`` masked fields. If the line has fewer, the result is longer than the input."""
    return F.call_function(
        "substring_index",
        F.concat(masked_line, F.lit(",")),
        F.lit(","),
        F.lit(num_fields),
    )


def outline_field(masked_line: Column, index: int) -> Column:
    """Return the masked field at a zero-based index, which must be in range. Negative indexes count from the end."""
    if index < 0:
        return F.substring_index(F.substring_index(masked_line, ",", index), ",", 1)
    return F.substring_index(F.substring_index(masked_line, ",", index + 1), ",", -1)


def field_value(line: Column, index: int | Column, masked_field: Column) -> Column:
    """Return the unquoted value at ``index``, given its `outline_field`. Only quoted fields need the raw line."""
    pattern = F.format_string(
        rf'\A(?:{_ANY_FIELD},){{%d}}+"({_QUOTED_TEXT})', F.lit(index)
    )
    unescaped = F.replace(
        F.call_function("regexp_extract", line, pattern), F.lit('""'), F.lit('"')
    )
    return F.when(masked_field == _QUOTED_PLACEHOLDER, unescaped).otherwise(
        masked_field
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the line's last field has an unclosed quote."""
    return line.contains('"') & ~line.rlike(_BALANCED_QUOTES)


def split_leniently(line: Column) -> Column:
    """Split a line into unquoted fields, tolerating malformed quotes.

    Text after a closing quote stays in its field, and a field with an unclosed quote consumes the rest of the line.
    """
    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_ANY_FIELD})")),
        _unquote,
    )


def _unquote(field: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'
    unescaped = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.regexp_extract(field, pattern, 2))
    ).otherwise(field)
