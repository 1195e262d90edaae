"""Graph analyses of segments connected by shared street names or endpoints.

Segments are linked to their names or junctions rather than joined pairwise, so a junction of n segments needs n rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.functions.trend import slope, total
from curbtally.operators.graph import connected_components, nearest_source
from curbtally.operators.groups import (
    MergeableAggregate,
    least,
    sum_aggregate,
    with_group_totals,
)
from curbtally.operators.materialize import (
    checkpoint,
    prepare_lookup_side,
    checkpoint_with_metrics,
)
from curbtally.operators.yearly import with_trend, year_columns
from curbtally.plans.matching import SegmentMatcher
from curbtally.plans.segments import explode_street_names, segment_dimension
from curbtally.plans.shapes import (
    explode_junctions,
    read_segments_with_geometry,
    with_endpoints,
    with_ticket_totals,
)
from curbtally.plans.tickets import STREET_COLUMNS, read_clean_tickets


def find_alias_groups(segments: DataFrame) -> DataFrame:
    """Return each street name with its alias group's alphabetically first name, name count and segment count."""
    # Segments with the same pair of names collapse into one edge, identified by their minimum id.
    edges = segments.groupBy("borocode", "st_label", "full_stree").agg(
        F.min("physicalid").alias("link"), F.count("*").alias("segments")
    )
    edge_names = explode_street_names(checkpoint(edges)).filter("street != ''")
    distinct_segment_count = F.expr(
        "sum(if(street = greatest(st_label, full_stree), segments, 0)) AS segments"
    )
    grouped_names = edge_names.join(
        connected_components(edge_names, "link", STREET_COLUMNS), "link"
    ).groupBy(*STREET_COLUMNS, "component")
    return with_group_totals(
        grouped_names.agg(distinct_segment_count),
        ["component"],
        "street",
        group_name=least("street"),
        group_size=sum_aggregate(F.lit(1)),
        segment_count=sum_aggregate("segments"),
    ).drop("component", "segments")


def with_component_totals(
    segments: DataFrame, **aggregates: MergeableAggregate
) -> DataFrame:
    """Add ``aggregates`` computed over each segment's connected component, where segments connect at endpoints."""
    components = connected_components(
        explode_junctions(segments).select("physicalid", "junction.*"),
        "physicalid",
        ["x", "y"],
    )
    joined = segments.drop("the_geom").join(components, "physicalid", "left")
    labelled = joined.withColumn("component", F.coalesce("component", "physicalid"))
    return with_group_totals(labelled, ["component"], "physicalid", **aggregates).drop(
        "component"
    )


def find_rising_corridors(tickets: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each upward-trending segment with its corridor's id, size, ticket total and slope."""
    rising_segments = with_trend(
        SegmentMatcher(segments).yearly_counts(tickets)
    ).filter("ols_coef > 0")
    yearly_sums = {f"corridor_{name}": sum_aggregate(name) for name in year_columns()}
    return with_component_totals(
        checkpoint(
            rising_segments.join(
                segments.select("physicalid", "the_geom"), "physicalid"
            )
        ),
        corridor_id=least("physicalid"),
        corridor_size=sum_aggregate(F.lit(1)),
        **yearly_sums,
    ).select(
        "physicalid",
        "corridor_id",
        "corridor_size",
        total(list(yearly_sums)).alias("corridor_tickets"),
        slope(list(yearly_sums)).alias("corridor_slope"),
    )


def find_nearest_hotspots(
    tickets: DataFrame, segments: DataFrame, factor: int = 4, max_hops: int = 10
) -> DataFrame:
    """Return each segment's ``hops`` to the nearest hotspot, a segment with over ``factor`` times the mean tickets."""
    segment_totals, metrics = checkpoint_with_metrics(
        with_ticket_totals(tickets, segments).select(
            "physicalid", "tickets", "the_geom"
        ),
        tickets=F.sum("tickets"),
        segments=F.count("*"),
    )
    is_hotspot = F.col("tickets") > (
        factor * metrics["tickets"] // metrics["segments"] if metrics["segments"] else 0
    )
    # The search uses junctions as nodes and segments as edges. A segment is one hop beyond its nearest endpoint.
    junctions = nearest_source(
        with_endpoints(segment_totals).selectExpr("first AS a", "last AS b"),
        explode_junctions(segment_totals.filter(is_hotspot)).selectExpr(
            "junction AS node", "physicalid AS source"
        ),
        max_hops - 1,
    ).selectExpr(
        "node AS junction", "struct(hops + 1 AS hops, source AS hotspot_id) AS route"
    )
    reachable = explode_junctions(segment_totals).join(
        prepare_lookup_side(junctions), "junction"
    )
    shortest_routes = reachable.groupBy("physicalid").agg(F.min("route").alias("route"))
    route = F.when(
        is_hotspot, F.expr("struct(0 AS hops, physicalid AS hotspot_id)")
    ).otherwise(F.col("route"))
    with_routes = segment_totals.join(shortest_routes, "physicalid", "left").withColumn(
        "route", route
    )
    return with_routes.select("physicalid", "tickets", "route.*")


def street_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group street names as aliases when they are linked by shared segments, directly or transitively.

    Returns one row per borough and name, with its group's alphabetically first name, name count and segment count.
    """
    return find_alias_groups(segment_dimension(spark, data_dir))


def street_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the street network. A small component may indicate missing map data.

    Returns one row per segment, with the minimum segment id and the size of its component.
    """
    components = with_component_totals(
        read_segments_with_geometry(spark, data_dir),
        component_id=least("physicalid"),
        component_size=sum_aggregate(F.lit(1)),
    )
    return components.select("physicalid", "component_id", "component_size")


def rising_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corridors of connected segments with rising ticket counts, and compute each corridor's overall trend.

    Returns one row per upward-trending segment.
    """
    return find_rising_corridors(
        read_clean_tickets(spark, data_dir),
        read_segments_with_geometry(spark, data_dir),
    )


def hops_from_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop distance from each segment to the nearest one with over four times the mean ticket count.

    ``hops`` and ``hotspot_id`` are null beyond ten hops. Ties are broken by the smallest id.
    """
    return find_nearest_hotspots(
        read_clean_tickets(spark, data_dir),
        read_segments_with_geometry(spark, data_dir),
    )
