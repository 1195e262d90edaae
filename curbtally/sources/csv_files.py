"""Line-based readers for raw CSV files, and layouts that parse the lines into columns."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from urllib.parse import unquote as decode_uri

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from curbtally.functions.csv_fields import (
    field_count,
    field_value,
    has_malformed_quotes,
    leading_fields,
    outline,
    outline_field,
    split_leniently,
)
from curbtally.operators.lookups import lookup_join
from curbtally.operators.materialize import (
    evaluate_once,
    prepare_lookup_side,
    materialize_as_parquet,
)


@dataclass(frozen=True)
class PositionalLayout:
    """Schema for a CSV file whose columns are identified by zero-based position."""

    positions: Mapping[str, int]
    min_fields: int
    max_fields: int | None = None

    @property
    def schema(self) -> StructType:
        return StructType([StructField(name, StringType()) for name in self.positions])

    def parse(self, lines: DataFrame, header: str | None) -> DataFrame:
        """Add the layout's columns to every line, and a rejection ``reason`` if the line is not a valid record.

        The reasons are ``header`` (any line equal to the given header), ``broken`` (malformed quotes), ``short`` and,
        if ``max_fields`` is set, ``long``.
        """
        line_text = F.col("line_text")
        outline_df = lines.withColumn("_outline", outline(line_text))
        fields_df = outline_df.withColumn(
            "_head", leading_fields(F.col("_outline"), self.min_fields)
        ).withColumns(self._cuts)
        reason = F.when(line_text == F.lit(header), "header").otherwise(self._fault)
        return evaluate_once(fields_df, _record=self._record, reason=reason).select(
            *lines.columns, "_record.*", "reason"
        )

    @cached_property
    def _cuts(self) -> dict[str, Column]:
        """Expressions that extract each field from the nearer end of ``_head``, the outline of the required fields."""
        return {
            f"_{name}": outline_field(
                F.col("_head"), min(index, index - self.min_fields, key=abs)
            )
            for name, index in self.positions.items()
        }

    @cached_property
    def _record(self) -> Column:
        values = (
            field_value(F.col("line_text"), index, F.col(f"_{name}"))
            for name, index in self.positions.items()
        )
        return F.struct(*values).cast(self.schema)

    @cached_property
    def _fault(self) -> Column:
        line_text = F.col("line_text")
        line_outline = F.col("_outline")
        return (
            F.when(has_malformed_quotes(line_outline), "broken")
            .when(
                (line_text == "")
                | (F.octet_length("_head") > F.octet_length(line_outline)),
                "short",
            )
            .when(field_count(line_text, line_outline) > F.lit(self.max_fields), "long")
        )


@dataclass(frozen=True)
class NamedLayout:
    """Schema for CSV files whose columns are identified by name in each file's header."""

    header_names: Mapping[str, str]

    def parse(
        self, lines: DataFrame, first_lines: DataFrame | None = None
    ) -> DataFrame:
        """Replace ``line_text`` with the layout's columns, dropping empty, malformed and header lines.

        If ``lines`` has no line numbers, pass the result of `read_first_lines` as ``first_lines``.

        Header names must match exactly; for duplicate names, the last occurrence is used. A value is null if the
        header is malformed or lacks the name, or if the line has too few fields.
        """
        line_text = F.col("line_text")
        line_outline = F.col("_outline")
        names = list(self.header_names)
        positions_df = self._places(
            get_first_lines(lines) if first_lines is None else first_lines
        )
        records_df = lookup_join(lines, positions_df, ["file_name"]).filter(
            "line_text NOT IN ('', _header)"
        )
        outline_df = evaluate_once(records_df, _outline=outline(line_text)).filter(
            ~has_malformed_quotes(line_outline)
        )
        prefixes_df = outline_df.withColumns(
            {
                f"_to_{name}": leading_fields(line_outline, F.col(name) + 1)
                for name in names
            }
        )
        fields_df = prefixes_df.withColumns(
            {f"_{name}": outline_field(F.col(f"_to_{name}"), -1) for name in names}
        )

        def parse_field(name: str) -> Column:
            is_present = F.octet_length(f"_to_{name}") <= F.octet_length(line_outline)
            return F.when(
                is_present, field_value(line_text, F.col(name), F.col(f"_{name}"))
            ).alias(name)

        parsed_df = evaluate_once(fields_df, _record=F.struct(*map(parse_field, names)))
        return parsed_df.select(*lines.columns, "_record.*").drop("line_text")

    def _places(self, first_lines: DataFrame) -> DataFrame:
        """Return each file's ``_header`` and the position of each layout column in it."""
        header = F.col("line_text")
        return evaluate_once(
            first_lines,
            names=F.when(
                ~has_malformed_quotes(outline(header)), split_leniently(header)
            ),
        ).select(
            "file_name",
            header.alias("_header"),
            *(
                _last_position(F.col("names"), name).alias(column)
                for column, name in self.header_names.items()
            ),
        )


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read the ``file_name`` and ``line_text`` of every line in the given files, directories or glob patterns.

    A path that is listed twice is read twice.
    """
    path_counts = Counter([paths] if isinstance(paths, str) else paths)
    if not path_counts:
        raise ValueError("No input files were given.")
    path_groups = (
        [path for path, count in path_counts.items() if count > i]
        for i in range(max(path_counts.values()))
    )
    return reduce(
        DataFrame.unionByName,
        (as_lines(spark.read.text(group)) for group in path_groups),
    )


def as_lines(text_df: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``line_text`` from a batch or streaming text source."""
    return text_df.selectExpr("_metadata.file_path AS file_name", "value AS line_text")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like `read_lines`, adding a 1-based ``line_no`` per file. Large files are still read in parallel."""
    lines = materialize_as_parquet(
        spark.read.text(path).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS place",
            "value AS line_text",
        )
    )
    splits = lines.groupBy("file_name", "split").agg(
        F.count("*").alias("lines"), F.max("place").alias("last_place")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("split"))
    offsets = splits.select(
        "file_name", "split", (last_line_no - F.col("last_place")).alias("shift")
    )
    lines_with_offsets = lines.join(
        prepare_lookup_side(offsets), ["file_name", "split"]
    )
    return lines_with_offsets.selectExpr(
        "file_name", "place + shift AS line_no", "line_text"
    )


def read_first_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``file_name`` and first ``line_text`` of each non-empty file."""
    first_split_lines = as_lines(
        spark.read.text(path).filter("_metadata.file_block_start = 0")
    )
    indexed_lines = first_split_lines.withColumn(
        "place", F.monotonically_increasing_id()
    )
    return indexed_lines.groupBy("file_name").agg(
        F.min_by("line_text", "place").alias("line_text")
    )


def get_first_lines(lines: DataFrame) -> DataFrame:
    """Return the line with the lowest ``line_no`` in each file."""
    # Joining on the line number avoids sorting the text of every line.
    min_line_numbers = lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    return lines.join(
        prepare_lookup_side(min_line_numbers), ["file_name", "line_no"], "semi"
    ).distinct()


def get_header_from_files(lines: DataFrame) -> str | None:
    """Return the first line of the first non-empty input file, in path order, of a `read_lines` DataFrame."""
    for path in sorted(map(decode_uri, lines.inputFiles())):
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
        first_row = (
            lines.sparkSession.read.text(escaped_path)
            .filter("_metadata.file_block_start = 0")
            .first()
        )
        if first_row:
            return first_row.value
    return None


def get_header_from_table(lines: DataFrame) -> str | None:
    """Return the text of the first line, ordered by ``file_name`` and ``line_no``."""
    first_row = (
        lines.select("file_name", "line_no").orderBy("file_name", "line_no").first()
    )
    if first_row is None:
        return None
    is_first_line = (F.col("file_name") == first_row.file_name) & (
        F.col("line_no") == first_row.line_no
    )
    return lines.filter(is_first_line).first().line_text


def _last_position(names: Column, name: str) -> Column:
    position_from_end = F.array_position(F.reverse(names), name)
    return F.when(position_from_end > 0, F.size(names) - position_from_end).cast("int")
