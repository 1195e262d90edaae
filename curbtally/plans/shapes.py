"""Segment geometry: linestrings, lengths and address geocoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.functions import geometry
from curbtally.operators.materialize import (
    checkpoint,
    evaluate_once,
    prepare_lookup_side,
)
from curbtally.operators.yearly import join_counts_to_spine
from curbtally.plans.matching import SegmentMatcher
from curbtally.plans.segments import BOUND_COLUMNS, parse_segments
from curbtally.plans.tickets import (
    ADDRESS_COLUMNS,
    count_by_address,
    read_clean_tickets,
)
from curbtally.sources.tables import read_table


def clean_segments_with_geometry(raw_segments: DataFrame) -> DataFrame:
    """Return the clean segments with ``the_geom``: the smallest valid WKT string across all rows of the id, or null."""
    wkt = F.col("the_geom")
    return (
        parse_segments(raw_segments.filter("physicalid IS NOT NULL"))
        .groupBy("physicalid")
        .agg(
            F.min(F.when(F.isnull("bad_field"), F.col("segment"))).alias("segment"),
            F.min(F.when(geometry.is_linestring(wkt), wkt)).alias("the_geom"),
        )
        .filter("segment IS NOT NULL")
        .select("physicalid", "segment.*", "the_geom")
    )


def with_legs(segments: DataFrame) -> DataFrame:
    """Add each geometry's straight ``legs`` and ``length_ft``, dropping segments without a geometry."""
    points_df = evaluate_once(
        segments.filter("the_geom IS NOT NULL"),
        points=geometry.points(F.col("the_geom")),
    )
    legs_df = evaluate_once(points_df, legs=geometry.legs(F.col("points")))
    return legs_df.withColumn("length_ft", geometry.length(F.col("legs"))).drop(
        "points"
    )


def with_endpoints(segments: DataFrame) -> DataFrame:
    """Replace each geometry with its ``first`` and ``last`` point, dropping segments without a geometry."""
    first, last = geometry.end_points(F.col("the_geom"))
    return evaluate_once(
        segments.filter("the_geom IS NOT NULL"), first=first, last=last
    ).drop("the_geom")


def explode_junctions(segments: DataFrame) -> DataFrame:
    """Return one row per segment endpoint (``junction``) with its ``far_end``. Adjacent segments share a junction."""
    stack_expr = "stack(2, first, last, last, first) AS (junction, far_end)"
    return with_endpoints(segments).selectExpr("*", stack_expr).drop("first", "last")


def with_ticket_totals(tickets: DataFrame, segments: DataFrame) -> DataFrame:
    """Add each segment's total matched ``tickets`` across all years."""
    return join_counts_to_spine(
        segments, SegmentMatcher(segments).count(tickets), ["physicalid"]
    )


def compute_ticket_density(tickets: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute tickets per 100 feet for each segment of positive length, and the ratio to its borough's rate."""
    segment_totals = with_legs(with_ticket_totals(tickets, segments)).filter(
        "length_ft > 0"
    )
    segment_stats = checkpoint(
        segment_totals.select("physicalid", "borocode", "tickets", "length_ft")
    )
    borough_rates = segment_stats.groupBy("borocode").agg(
        F.expr("100 * sum(tickets) / sum(length_ft) AS borough_rate")
    )
    return (
        segment_stats.join(prepare_lookup_side(borough_rates), "borocode")
        .withColumn("per_100_ft", F.expr("100 * tickets / length_ft"))
        .selectExpr(
            "physicalid",
            "borocode",
            "tickets",
            "per_100_ft",
            "try_divide(per_100_ft, borough_rate) AS borough_ratio",
        )
    )


def geocode(tickets: DataFrame, segments: DataFrame) -> DataFrame:
    """Geocode each matched address with a house number by linear interpolation over its segment's address range."""
    addresses = SegmentMatcher(segments).matched(
        count_by_address(tickets.filter("house_no > 0")), added_up=True
    )
    geometries = with_legs(segments).select(
        "physicalid", *BOUND_COLUMNS, "legs", "length_ft"
    )
    low, high = (
        F.expr(f"if(house_no % 2 = 1, l_{bound}, r_{bound})")
        for bound in ("low", "high")
    )
    fraction = F.coalesce(F.try_divide(F.col("house_no") - low, high - low), F.lit(0.5))
    joined = addresses.join(prepare_lookup_side(geometries), "physicalid")
    positions = evaluate_once(
        joined,
        position=geometry.interpolate_point(
            F.col("legs"), fraction * F.col("length_ft")
        ),
    )
    return positions.select(
        *ADDRESS_COLUMNS, "physicalid", "tickets", "position.x", "position.y"
    )


def read_segments_with_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `clean_segments_with_geometry` to the staged table and checkpoint the result for reuse within a job."""
    return checkpoint(
        clean_segments_with_geometry(read_table(spark, data_dir, "street_segments"))
    )


def segment_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's start point, end point and length in feet.

    There is one row per segment with a valid linestring. If a segment has several, the smallest WKT string is used.
    """
    return with_legs(
        clean_segments_with_geometry(read_table(spark, data_dir, "street_segments"))
    ).selectExpr(
        "physicalid",
        "legs[0].start.x AS start_x",
        "legs[0].start.y AS start_y",
        "element_at(legs, -1).end.x AS end_x",
        "element_at(legs, -1).end.y AS end_y",
        "size(legs) + 1 AS point_count",
        "length_ft",
    )


def segment_ticket_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tickets per 100 feet for each segment, so that blocks of different lengths are comparable.

    ``borough_ratio`` is the segment's rate divided by the borough-wide rate.
    """
    return compute_ticket_density(
        read_clean_tickets(spark, data_dir),
        read_segments_with_geometry(spark, data_dir),
    )


def address_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coordinates for every matched address with a house number, ready for plotting.

    Each point is interpolated along the segment's linestring from the house number's relative position in its range.
    """
    return geocode(
        read_clean_tickets(spark, data_dir),
        read_segments_with_geometry(spark, data_dir),
    )
