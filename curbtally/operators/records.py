"""Parallel parsing of multiline CSV records, without scanning a whole file in a single task.

Whether a line starts inside a quoted field depends on all preceding lines. However, a line applies one of only four
transitions to the quote state: preserve, toggle, reset to inside or reset to outside. The same is true of any
sequence of lines. Each block of lines is therefore summarized for both possible start states, and the summaries
are composed per file to resolve each block's actual start state.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curbtally.functions.csv_fields import ends_inside_quotes, split_leniently
from curbtally.operators.groups import sum_aggregate, with_running_aggregates
from curbtally.operators.materialize import checkpoint

DEFAULT_BLOCK_BITS = 14


def parse_multiline_records(
    lines_df: DataFrame,
    field_positions: Mapping[str, int],
    block_bits: int = DEFAULT_BLOCK_BITS,
) -> DataFrame:
    """Return one row per multiline record in ``lines_df`` (``file_name``, ``line_no``, ``line_text``).

    Line breaks inside quotes are dropped, and an unclosed quote consumes lines up to the next unescaped quote or
    the end of the file. The output has ``file_name``, ``first_line_no``, ``last_line_no``, ``field_count`` and the
    unquoted fields named in ``field_positions``, which are null if the record is too short. Each block spans
    ``2**block_bits`` line numbers.
    """
    fragments_df = checkpoint(
        _split_field_fragments(_find_multiline_record_lines(lines_df, block_bits))
    )
    # A record can span any number of lines, so collect only the fragments of the requested fields.
    indexed_df = with_running_aggregates(
        fragments_df,
        ["file_name", "first_line_no"],
        ["line_no"],
        before={"first_field": sum_aggregate(F.size("pieces") - 1)},
    )
    records_df = indexed_df.groupBy("file_name", "first_line_no").agg(
        F.max("line_no").alias("last_line_no"),
        F.max(F.col("first_field") + F.size("pieces")).cast("int").alias("field_count"),
        *(
            _concat_field_fragments(position).alias(name)
            for name, position in field_positions.items()
        ),
    )
    return records_df.filter("last_line_no > first_line_no")


def _find_multiline_record_lines(lines_df: DataFrame, block_bits: int) -> DataFrame:
    """Return lines that start or end inside quotes, with ``continues`` and their record's ``first_line_no``."""
    text = F.col("line_text")
    transitions_df = lines_df.withColumns(
        {
            "block": F.shiftright("line_no", block_bits),
            "inside_from_outside": ends_inside_quotes(text),
            "inside_from_inside": ~text.contains('"')
            | ends_inside_quotes(_prepend_opening_quote(text)),
        }
    )
    block_window = Window.partitionBy("file_name", "block").orderBy("line_no")
    # Drop lines that are complete records under either block start state. This filters out nearly all lines.
    candidate_filter = (
        "continues_from_outside OR continues_from_inside OR inside_from_outside"
    )
    candidates_df = checkpoint(
        _with_start_states(transitions_df, block_window).filter(candidate_filter)
    )
    resolved_df = candidates_df.join(
        _compute_block_start_states(candidates_df), ["file_name", "block"]
    )
    continues = F.expr(
        "if(block_continues, continues_from_inside, continues_from_outside)"
    )
    last_start = F.max(F.when(~continues, F.col("line_no"))).over(block_window)
    return (
        resolved_df.withColumns(
            {
                "continues": continues,
                "first_line_no": F.coalesce(last_start, "start_before_block"),
            }
        )
        .filter("continues OR inside_from_outside")
        .select("file_name", "first_line_no", "line_no", "continues", "line_text")
    )


def _compute_block_start_states(lines_df: DataFrame) -> DataFrame:
    """Return each block's initial quote state and the first line of the last record that started before it."""
    summaries_df = lines_df.groupBy("file_name", "block").agg(
        *(
            F.expr(agg_sql)
            for state in ("outside", "inside")
            for agg_sql in (
                f"max_by(if(continues_from_{state}, inside_from_inside, inside_from_outside), line_no)"
                f" AS inside_from_{state}",
                f"max(line_no) FILTER (WHERE NOT continues_from_{state}) AS last_start_from_{state}",
            )
        )
    )
    file_window = Window.partitionBy("file_name").orderBy("block")
    last_start = F.expr(
        "if(continues_from_outside, last_start_from_inside, last_start_from_outside)"
    )
    return _with_start_states(summaries_df, file_window).select(
        "file_name",
        "block",
        F.col("continues_from_outside").alias("block_continues"),
        F.max(last_start)
        .over(file_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("start_before_block"),
    )


def _with_start_states(transitions_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Flag whether each row starts inside quotes, for both possible initial states of its ``window`` partition.

    The state comes from the most recent reset, or the initial state if there is none, inverted once per later toggle.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    toggle_count = F.count_if(
        F.expr("inside_from_outside AND NOT inside_from_inside")
    ).over(preceding_window)
    reset_state = F.expr(
        "CASE WHEN inside_from_outside = inside_from_inside THEN inside_from_inside != flipped END"
    )
    return (
        transitions_df.withColumn("flipped", toggle_count % 2 == 1)
        .withColumn(
            "forced", F.last(reset_state, ignorenulls=True).over(preceding_window)
        )
        .withColumn(
            "continues_from_outside", F.expr("coalesce(forced, false) != flipped")
        )
        .withColumn(
            "continues_from_inside", F.expr("coalesce(forced, true) != flipped")
        )
    )


def _split_field_fragments(lines_df: DataFrame) -> DataFrame:
    """Split each line independently. A continuation line's first fragment belongs to the preceding unclosed field."""
    text = F.col("line_text")
    fragments = split_leniently(
        F.when(F.col("continues"), _prepend_opening_quote(text)).otherwise(text)
    )
    return lines_df.select(
        "file_name", "first_line_no", "line_no", fragments.alias("pieces")
    )


def _concat_field_fragments(position: int) -> Column:
    fragment = F.expr(f"get(pieces, int(greatest({position} - first_field, -1)))")
    sorted_fragments = F.sort_array(
        F.collect_list(
            F.when(fragment != "", F.struct("line_no", fragment.alias("piece")))
        )
    )
    return F.when(F.count(fragment) > 0, F.array_join(sorted_fragments["piece"], ""))


def _prepend_opening_quote(text: Column) -> Column:
    """Prepend a quote so that a line starting inside a quoted field can be parsed independently."""
    return F.concat(F.lit('"'), text)
