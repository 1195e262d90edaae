"""Street map data quality checks: unparseable rows, conflicting duplicates, invalid ranges, overlaps and gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.functions.addresses import house_number, range_bound
from curbtally.functions.text import null_to_empty
from curbtally.operators.groups import max_aggregate, with_running_aggregates
from curbtally.operators.lookups import lookup_join
from curbtally.operators.materialize import checkpoint
from curbtally.operators.ranges import AllRangesIndex
from curbtally.plans.matching import STREET_SIDE_KEY
from curbtally.plans.segments import (
    BOUND_COLUMNS,
    build_address_ranges,
    explode_sides,
    parse_segments,
    position_to_house_number,
    segment_dimension,
)
from curbtally.plans.tickets import STREET_COLUMNS, read_clean_tagged_tickets
from curbtally.sources.filesystem import create_scratch_dir
from curbtally.sources.sinks import overwrite_table
from curbtally.sources.tables import read_table


def find_rejected_rows(raw_segments: DataFrame) -> DataFrame:
    """Return the full rejected rows with ``bad_field``, ``bad_value`` and a flag for segments with no valid row."""
    parsed = parse_segments(raw_segments)
    recoverable_ids = (
        parsed.groupBy("physicalid")
        .agg(
            F.expr(
                "bool_or(bad_field IS NULL) AND bool_or(bad_field IS NOT NULL)"
            ).alias("rescued")
        )
        .filter("rescued")
    )
    text_fields = [*(f"{bound}_hn" for bound in BOUND_COLUMNS), "borocode"]
    bad_value = F.coalesce(
        *(F.when(F.col("bad_field") == name, F.col(name)) for name in text_fields)
    )
    rejects = lookup_join(
        parsed.filter("bad_field IS NOT NULL"), recoverable_ids, ["physicalid"], "left"
    )
    is_lost = F.isnull("rescued")
    return rejects.select(
        *raw_segments.columns,
        "bad_field",
        bad_value.alias("bad_value"),
        is_lost.alias("segment_lost"),
    )


def profile_range_bounds(raw_segments: DataFrame) -> DataFrame:
    """Count each distinct raw bound and parse it as a range bound (``bound_no``) and a house number (``house_no``)."""
    raw_bounds = raw_segments.select(
        F.explode(
            F.array([null_to_empty(f"{bound}_hn") for bound in BOUND_COLUMNS])
        ).alias("bound")
    )
    text = F.col("bound")
    return (
        raw_bounds.groupBy(text)
        .agg(F.count("*").alias("uses"))
        .select(
            text,
            range_bound(text).alias("bound_no"),
            house_number(text).alias("house_no"),
            "uses",
        )
    )


def find_conflicting_duplicates(raw_segments: DataFrame) -> DataFrame:
    """Return the segment ids with more than one distinct valid row, flagging which fields differ."""
    columns_by_flag = {
        "ranges_differ": BOUND_COLUMNS,
        "names_differ": ["st_label", "full_stree"],
        "borough_differs": ["borocode"],
    }
    flags = (
        F.expr(" OR ".join(f"min({name}) != max({name})" for name in columns)).alias(
            flag
        )
        for flag, columns in columns_by_flag.items()
    )
    valid_rows = (
        parse_segments(raw_segments)
        .filter("bad_field IS NULL")
        .select("physicalid", "segment.*")
    )
    return (
        valid_rows.groupBy(valid_rows.columns)
        .count()
        .groupBy("physicalid")
        .agg(F.sum("count").alias("copies"), F.count("*").alias("versions"), *flags)
        .filter("versions > 1")
    )


def find_invalid_ranges(segments: DataFrame) -> DataFrame:
    """Return the segment sides whose range is flagged as ``inverted``, ``wrong_parity`` or ``half_blank``."""

    def has_wrong_parity(bound: str) -> Column:
        return F.expr(f"{bound} != 0 AND ({bound} % 2 = 1) != (side = 'L')")

    return (
        explode_sides(segments)
        .select(
            "physicalid",
            "side",
            "range_low",
            "range_high",
            F.expr("range_low > range_high AS inverted"),
            (has_wrong_parity("range_low") | has_wrong_parity("range_high")).alias(
                "wrong_parity"
            ),
            F.expr("(range_low = 0) != (range_high = 0) AS half_blank"),
        )
        .filter("inverted OR wrong_parity OR half_blank")
    )


def find_overlapping_ranges(segments: DataFrame) -> DataFrame:
    """Return pairs of segments that overlap on one side of a street, with the first and last shared house number.

    Two ranges overlap if and only if one contains the start of the other. Looking up range starts scales with the
    number of overlaps rather than the number of segment pairs on a street. Pairs are deduplicated by keeping the
    smallest shared street name and breaking ties between equal starts by id.
    """
    ranges = checkpoint(_get_nonzero_ranges(segments))
    other_cols = (
        "physicalid AS other_id",
        *(f"{name} AS other_{name}" for name in ("low", "high", "names")),
    )
    other_ranges = ranges.selectExpr(*STREET_SIDE_KEY, "low", "high", *other_cols)
    return (
        AllRangesIndex(other_ranges, STREET_SIDE_KEY)
        .join(ranges, F.col("low"))
        .filter(
            "(low > other_low OR physicalid > other_id) AND street = array_min(array_intersect(names, other_names))"
        )
        .select(
            F.least("physicalid", "other_id").alias("physicalid_a"),
            F.greatest("physicalid", "other_id").alias("physicalid_b"),
            "side",
            position_to_house_number(F.col("low")).alias("first_no"),
            position_to_house_number(F.least("high", "other_high")).alias("last_no"),
        )
    )


def find_range_gaps(segments: DataFrame) -> DataFrame:
    """Return the house number gaps between the ranges on each side of a street."""
    starts = (
        _get_nonzero_ranges(segments)
        .groupBy(*STREET_SIDE_KEY, "low")
        .agg(F.max("high").alias("high"))
    )
    return (
        with_running_aggregates(
            starts,
            STREET_SIDE_KEY,
            ["low"],
            before={"covered_to": max_aggregate("high")},
        )
        .filter("low > covered_to + 1")
        .select(
            *STREET_COLUMNS,
            "side",
            position_to_house_number(F.col("covered_to") + 1).alias("first_no"),
            position_to_house_number(F.col("low") - 1).alias("last_no"),
        )
    )


def compute_tag_coverage(tagged_tickets: DataFrame, segments: DataFrame) -> DataFrame:
    """Return ``tickets`` and ``status`` for every segment id in the street map or the tagged tickets."""
    status = "CASE WHEN listed IS NULL THEN 'unlisted' WHEN count IS NULL THEN 'no_tickets' ELSE 'ticketed' END"
    return (
        segments.selectExpr("physicalid", "true AS listed")
        .join(tagged_tickets.groupBy("physicalid").count(), "physicalid", "full")
        .selectExpr(
            "physicalid", f"{status} AS status", "coalesce(count, 0) AS tickets"
        )
    )


def _get_nonzero_ranges(segments: DataFrame) -> DataFrame:
    """Return the non-empty ranges from `build_address_ranges`, excluding 0, the sentinel for a missing house number."""
    low = F.expr("greatest(low, if(side = 'R', 1, 0)) AS low")
    names = F.array("st_label", "full_stree").alias("names")
    return (
        build_address_ranges(segments)
        .select(*STREET_SIDE_KEY, low, "high", "physicalid", names)
        .filter("low <= high")
    )


def segment_row_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the segment rows that fail to parse, with the first invalid field.

    The full rows are written to ``output``. ``segment_lost`` is true when the id has no valid row.
    """
    rejects = find_rejected_rows(read_table(spark, data_dir, "street_segments"))
    stored = overwrite_table(
        rejects, output or create_scratch_dir(spark, "segment-rejects")
    )
    return stored.select("physicalid", "bad_field", "bad_value", "segment_lost")


def range_bound_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how each raw range bound is parsed with how the same text would be parsed on a ticket."""
    return profile_range_bounds(read_table(spark, data_dir, "street_segments"))


def segment_duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report segments with conflicting duplicates, where it matters which row deduplication keeps.

    Flags indicate whether the ranges, names or borough differ.
    """
    return find_conflicting_duplicates(read_table(spark, data_dir, "street_segments"))


def segment_range_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report segment sides with an invalid address range.

    Flags indicate whether the range is inverted, has the wrong parity for its side, or has only one bound.
    """
    return find_invalid_ranges(segment_dimension(spark, data_dir))


def segment_range_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of segments on the same street whose address ranges overlap.

    Returns one row per pair and side, with the first and last shared house number.
    """
    return find_overlapping_ranges(segment_dimension(spark, data_dir))


def street_range_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the gaps in each street's address ranges, where tickets go unmatched.

    Returns one row per street name, side and maximal run of uncovered house numbers between two ranges.
    """
    return find_range_gaps(segment_dimension(spark, data_dir))


def tagged_segment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the segment ids in the tagged feed with those in the street map.

    Returns one row per id in either source, with status ``ticketed``, ``no_tickets`` or ``unlisted``.
    """
    return compute_tag_coverage(
        read_clean_tagged_tickets(spark, data_dir), segment_dimension(spark, data_dir)
    )
