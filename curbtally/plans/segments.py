"""Street segment cleaning and the derived views used for address matching."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.functions.addresses import range_bound
from curbtally.functions.names import street_key
from curbtally.functions.text import integer
from curbtally.operators.materialize import checkpoint, evaluate_once
from curbtally.sources.tables import read_table

BOUND_COLUMNS = ["l_low", "l_high", "r_low", "r_high"]
SEGMENT_VALUE_COLUMNS = [*BOUND_COLUMNS, "st_label", "borocode", "full_stree"]
SEGMENT_SCHEMA = (
    "physicalid bigint, l_low bigint, l_high bigint, r_low bigint, r_high bigint, "
    "st_label string, borocode bigint, full_stree string"
)

BoundParser = Callable[[Column], Column]


def parse_segments(
    raw_segments: DataFrame, read_bound: BoundParser = range_bound
) -> DataFrame:
    """Add a ``segment`` struct of parsed values and ``bad_field``, the first field that fails to parse, if any."""
    required_fields = {
        "physicalid": "physicalid",
        **{f"{bound}_hn": f"segment.{bound}" for bound in BOUND_COLUMNS},
        "borocode": "segment.borocode",
    }
    cases = " ".join(
        f"WHEN {parsed_col} IS NULL THEN '{name}'"
        for name, parsed_col in required_fields.items()
    )
    return evaluate_once(
        raw_segments, segment=_build_segment_struct(read_bound)
    ).withColumn("bad_field", F.expr(f"CASE {cases} END"))


@cache
def _build_segment_struct(read_bound: BoundParser) -> Column:
    """Build the ``segment`` struct. Cached, as this takes hundreds of JVM calls and some jobs parse every delivery."""
    return F.struct(
        *(read_bound(F.col(f"{bound}_hn")).alias(bound) for bound in BOUND_COLUMNS),
        street_key("st_label").alias("st_label"),
        integer(F.col("borocode")).alias("borocode"),
        street_key("full_stree").alias("full_stree"),
    )


def deduplicate_segments(parsed: DataFrame) -> DataFrame:
    """Keep the smallest valid row per id, regardless of input order, and count the valid rows in ``copies``."""
    return (
        parsed.filter("bad_field IS NULL")
        .groupBy("physicalid")
        .agg(F.min("segment").alias("segment"), F.count("*").alias("copies"))
        .select("physicalid", "segment.*", "copies")
    )


def get_valid_versions(parsed: DataFrame) -> DataFrame:
    """Return all distinct valid rows. A segment with conflicting duplicates appears more than once."""
    return (
        parsed.filter("bad_field IS NULL").select("physicalid", "segment.*").distinct()
    )


def clean_segments(
    raw_segments: DataFrame, read_bound: BoundParser = range_bound
) -> DataFrame:
    """Return one row per segment id, with numeric ranges and lowercase names."""
    return deduplicate_segments(parse_segments(raw_segments, read_bound)).drop("copies")


def filter_matchable_segments(segments: DataFrame) -> DataFrame:
    """Keep the segments that tickets can be matched to. Ids of 0 and below are placeholders."""
    return segments.filter("physicalid > 0")


def explode_street_names(segments: DataFrame) -> DataFrame:
    """Explode each segment into one row per distinct name, in the new column ``street``."""
    return segments.withColumn(
        "street", F.expr("explode(array_distinct(array(st_label, full_stree)))")
    )


def explode_sides(segments: DataFrame) -> DataFrame:
    """Explode each segment into one row per ``side`` (``L`` or ``R``), with its ``range_low`` and ``range_high``."""
    sides = "inline(array(struct('L', l_low, l_high), struct('R', r_low AS l_low, r_high AS l_high)))"
    return segments.selectExpr("*", f"{sides} AS (side, range_low, range_high)")


def build_address_ranges(segments: DataFrame) -> DataFrame:
    """Return each matchable segment's address range per name and side, as positions from ``low`` to ``high``.

    A side has only odd or only even numbers, so a number's position is ``number // 2``: 10 and 11 both have position 5.
    """
    return explode_sides(
        explode_street_names(filter_matchable_segments(segments))
    ).selectExpr(
        "*",
        "shiftright(range_low, 1) + if(side = 'R', range_low & 1, 0) AS low",
        "shiftright(range_high - if(side = 'L', 1, 0), 1) AS high",
    )


def house_number_to_position(house_no: str) -> Column:
    """Convert a house number to its position on its side of the street; see `build_address_ranges`."""
    return F.shiftright(house_no, 1)


def position_to_house_number(position: Column) -> Column:
    """Convert a position back to a house number, using the row's ``side``."""
    return position * 2 + F.expr("if(side = 'L', 1, 0)")


def read_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and checkpoint `segment_dimension` for jobs that use it more than once."""
    return checkpoint(segment_dimension(spark, data_dir))


def segment_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the street map used for matching: one row per segment, with numeric range bounds.

    Rows with an unparseable id, bound or borough are dropped. Deduplication keeps the smallest row per id, so the
    result does not depend on input order.
    """
    return clean_segments(read_table(spark, data_dir, "street_segments"))
