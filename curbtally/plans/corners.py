"""Match tickets that specify a corner instead of a house number to segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.functions.names import street_key
from curbtally.functions.text import null_to_empty
from curbtally.operators.concurrency import run_concurrently
from curbtally.operators.materialize import checkpoint
from curbtally.plans.segments import explode_street_names, filter_matchable_segments
from curbtally.plans.shapes import explode_junctions, read_segments_with_geometry
from curbtally.plans.tickets import STREET_COLUMNS, STREET_KEY, read_clean_tickets

CORNER_COLUMNS = [*STREET_COLUMNS, "cross_street"]
CORNER_KEY = [*STREET_KEY, "cross_street"]
CROSS_STREET_KEY = ["cross_street", "borocode"]


def match_corners(tickets: DataFrame, segments: DataFrame) -> DataFrame:
    """Match each corner from tickets without a house number to the street's segments that end there.

    ``candidates`` counts the street's segments that share an endpoint with a different segment of the cross street,
    and ``physicalid`` is the smallest of their ids.
    """
    corner_tickets = tickets.filter(
        (null_to_empty("house_number") == "") & (F.col("intersecting_street") != "")
    )
    with_cross_street = corner_tickets.withColumn(
        "cross_street", street_key("intersecting_street")
    )
    # Segments with identical names and geometry always match together, so group them under the smallest id.
    segment_groups = filter_matchable_segments(segments).groupBy(
        "st_label", "full_stree", "borocode", "the_geom"
    )
    segment_groups = segment_groups.agg(
        F.min("physicalid").alias("bundle"), F.count("*").alias("segments")
    )
    endpoints = explode_street_names(explode_junctions(segment_groups)).selectExpr(
        *STREET_KEY, "junction AS spot", "bundle", "segments"
    )
    single_segment_id = F.expr(
        "if(min(bundle) = max(bundle) AND max(segments) = 1, min(bundle), NULL) AS lone_segment"
    )
    corners, street_locations = run_concurrently(
        tickets.sparkSession,
        lambda: checkpoint(
            with_cross_street.groupBy(CORNER_KEY).agg(F.count("*").alias("tickets"))
        ),
        lambda: checkpoint(
            endpoints.groupBy(*STREET_KEY, "spot").agg(single_segment_id)
        ),
    )
    matches = (
        get_candidate_locations(corners, street_locations)
        .join(
            rename_to_cross_street(street_locations).hint("merge"),
            [*CROSS_STREET_KEY, "spot"],
        )
        .join(endpoints.hint("merge"), [*STREET_KEY, "spot"])
        .filter("bundle IS DISTINCT FROM lone_segment")
        .select(*CORNER_KEY, "bundle", "segments")
        .distinct()
        .groupBy(CORNER_KEY)
        .agg(F.sum("segments").alias("candidates"), F.min("bundle").alias("physicalid"))
    )
    result = corners.join(matches, CORNER_KEY, "left").fillna({"candidates": 0})
    return result.select(*CORNER_COLUMNS, "tickets", "candidates", "physicalid")


def get_candidate_locations(
    corners: DataFrame, street_locations: DataFrame
) -> DataFrame:
    """Join each corner to every ``spot`` of whichever of its two streets has fewer ``street_locations``.

    This limits join fan-out: a long avenue's locations are not repeated for each of its many side streets.
    """
    location_counts = street_locations.groupBy(STREET_KEY).agg(
        F.count("*").alias("size")
    )
    with_shorter_street = (
        corners.join(location_counts, STREET_KEY)
        .join(
            rename_to_cross_street(location_counts).withColumnRenamed(
                "size", "cross_size"
            ),
            CROSS_STREET_KEY,
        )
        .selectExpr(
            *CORNER_KEY, "if(size <= cross_size, street, cross_street) AS shorter"
        )
    )
    locations = street_locations.selectExpr("street AS shorter", "borocode", "spot")
    return with_shorter_street.join(
        locations.hint("merge"), ["shorter", "borocode"]
    ).drop("shorter")


def rename_to_cross_street(df: DataFrame) -> DataFrame:
    """Rename the ``street`` column to ``cross_street``."""
    return df.withColumnRenamed("street", "cross_street")


def corner_ticket_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each corner from tickets without a house number to a segment that ends there.

    Returns one row per borough, street and cross street. The segment is null if the two streets share no junction.
    """
    return match_corners(
        read_clean_tickets(spark, data_dir),
        read_segments_with_geometry(spark, data_dir),
    )
