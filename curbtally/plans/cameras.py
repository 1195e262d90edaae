"""Match camera tickets to segments using free-text locations such as ``NB MAIN ST 40FT N/O 5TH AVE``.

The text identifies a corner, which has a segment on either side. Two sources disambiguate them: the street geometry,
which shows where the streets intersect, and officer-issued tickets with the same two streets and a house number.
The latter also covers corners missing from the geometry. Each distinct location is resolved only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbtally.functions.addresses import borough_code
from curbtally.functions.geometry import distance
from curbtally.functions.locations import (
    is_camera,
    parse_location,
    may_be_truncated,
    concat_location,
)
from curbtally.functions.names import (
    is_possible_completion,
    extract_digits,
    street_key,
    tidy_name,
    strip_last_word,
)
from curbtally.operators.concurrency import run_concurrently
from curbtally.operators.lookups import lookup_join
from curbtally.operators.materialize import (
    checkpoint,
    evaluate_once,
    prepare_lookup_side,
    materialize_as_parquet,
)
from curbtally.operators.similarity import edit_distance_join
from curbtally.plans.corners import (
    CORNER_COLUMNS,
    CORNER_KEY,
    CROSS_STREET_KEY,
    rename_to_cross_street,
    get_candidate_locations,
)
from curbtally.plans.matching import SegmentMatcher
from curbtally.plans.recovery import MAX_EDIT_DISTANCE, normalize_segment_names
from curbtally.plans.segments import explode_street_names, filter_matchable_segments
from curbtally.plans.shapes import explode_junctions, read_segments_with_geometry
from curbtally.plans.tickets import STREET_KEY, clean_tickets, filter_by_issue_year
from curbtally.sources.tables import read_table

# Streets with endpoints within this distance (about one block) count as intersecting even if they do not touch.
SEARCH_RADIUS_FT = 500.0

# A geometry match outweighs one officer-issued ticket, which may be a data entry error, but not two.
_MAP_EVIDENCE_WEIGHT = 1.5
# A segment is aligned with a direction if it deviates by less than 45 degrees.
_MIN_DIRECTION_ALIGNMENT = 0.707
_UNKNOWN_BOROUGH = 0
_SITE_KEY = ["location", "stated_borough", "cut_off"]


def match_camera_locations(
    tickets: DataFrame, segments: DataFrame, radius_ft: float = SEARCH_RADIUS_FT
) -> DataFrame:
    """Return every camera ticket in the report years with its parsed location and matched segment, if any.

    Both street names are looked up among the normalized names, allowing for a missing suffix or a typo. The segment
    in the direction of a stated offset is preferred, then the one best supported by officer-issued tickets for that
    corner, then the one that the vehicle came from. Many cameras use unrecognized county spellings; the corner must
    then exist in exactly one borough. If the text fills both fields, the cross street may be truncated, so it is also
    prefix-matched against the streets near the first one, provided that the match is unique.

    ``placed_by`` is ``corner`` if the segment shares an endpoint with the cross street, ``near_corner`` if it is
    within ``radius_ft``, ``officer_tickets`` if those are the only evidence, and null if the ticket is unmatched.
    """
    is_camera_ticket = is_camera(F.col("violation_precinct"), F.col("issuer_code"))
    (camera_tickets, sites), (exits, known_streets), officer_evidence = (
        run_concurrently(
            tickets.sparkSession,
            lambda: _parse_camera_locations(tickets.filter(is_camera_ticket)),
            lambda: _get_junction_exits_and_names(segments),
            lambda: _count_corner_segment_evidence(
                clean_tickets(tickets.filter(~is_camera_ticket)),
                SegmentMatcher(segments),
            ),
        )
    )
    endpoint_index = _index_endpoints_by_grid_cell(exits, radius_ft)
    street_cells = checkpoint(endpoint_index.select(*STREET_KEY, "spot").distinct())
    corner_candidates = checkpoint(
        _get_corner_candidates(sites, known_streets, street_cells, officer_evidence)
    )
    spatial_matches = _find_segments_near_corners(
        corner_candidates.select(CORNER_KEY).distinct(),
        endpoint_index,
        street_cells,
        radius_ft,
    )
    candidates = corner_candidates.join(
        spatial_matches.join(officer_evidence, [*CORNER_KEY, "physicalid"], "full"),
        CORNER_KEY,
    )
    site_matches = sites.join(
        candidates.groupBy(_SITE_KEY).agg(_best_candidate_agg().alias("best")),
        _SITE_KEY,
        "left",
    ).selectExpr(
        *_SITE_KEY,
        "heading",
        "coalesce(best.street, street) AS street",
        "coalesce(best.cross_street, cross_street) AS cross_street",
        "offset_ft",
        "offset_direction",
        f"coalesce(best.borocode, nullif(stated_borough, {_UNKNOWN_BOROUGH})) AS borocode",
        "best.physicalid",
        "best.placed_by",
    )
    enriched = lookup_join(camera_tickets, site_matches, _SITE_KEY)
    return enriched.select(
        "summons_number",
        "issue_year",
        *site_matches.drop("stated_borough", "cut_off").columns,
    )


def _parse_camera_locations(
    raw_camera_tickets: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the tickets with their concatenated ``location``, and the distinct locations parsed into columns."""
    camera_tickets = materialize_as_parquet(
        filter_by_issue_year(raw_camera_tickets).select(
            "summons_number",
            "issue_year",
            concat_location(F.col("street_name"), F.col("intersecting_street")).alias(
                "location"
            ),
            F.coalesce(
                borough_code(F.col("violation_county")), F.lit(_UNKNOWN_BOROUGH)
            ).alias("stated_borough"),
            may_be_truncated(F.col("street_name"), F.col("intersecting_street")).alias(
                "cut_off"
            ),
        )
    )
    sites = (
        camera_tickets.select(_SITE_KEY)
        .distinct()
        .withColumns(parse_location(F.col("location")))
    )
    return camera_tickets, checkpoint(_normalize_corner_names(sites))


def _get_junction_exits_and_names(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the outgoing segment per normalized street, junction and bearing, and the street names per borough.

    Bearings are bucketed into 45-degree sectors. As in address matching, ties are broken by the smallest id.
    """
    named_segments = explode_street_names(
        normalize_segment_names(filter_matchable_segments(segments))
    ).filter("street != ''")
    bearing = F.expr(
        "floor(degrees(atan2(far_end.y - junction.y, far_end.x - junction.x)) / 45)"
    )
    exits = checkpoint(
        evaluate_once(explode_junctions(named_segments), bearing=bearing)
        .groupBy(*STREET_KEY, "junction", "bearing")
        .agg(
            F.min("physicalid").alias("physicalid"),
            F.min_by("far_end", "physicalid").alias("far_end"),
        )
    )
    return exits, checkpoint(named_segments.select(STREET_KEY).distinct())


def _count_corner_segment_evidence(
    tickets: DataFrame, matcher: SegmentMatcher
) -> DataFrame:
    """Count ``witnesses`` per corner and segment: tickets with that corner and a house number on that segment."""
    with_address = tickets.filter("intersecting_street != '' AND house_no > 0")
    counts = matcher.count(
        with_address.withColumn("cross_street", street_key("intersecting_street")),
        *CORNER_KEY,
    )
    matched = counts.filter("physicalid IS NOT NULL")
    group_keys = [*CORNER_KEY, "physicalid"]
    return checkpoint(
        _normalize_corner_names(matched)
        .groupBy(group_keys)
        .agg(F.sum("tickets").alias("witnesses"))
    )


def _normalize_corner_names(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: tidy_name(name) for name in ("street", "cross_street")}
    )


def _get_corner_candidates(
    sites: DataFrame,
    known_streets: DataFrame,
    street_cells: DataFrame,
    officer_evidence: DataFrame,
) -> DataFrame:
    """Expand each site into candidate pairs of known streets in the same borough, with their total ``edits``."""
    input_names = (
        sites.selectExpr("explode(array(street, cross_street)) AS written")
        .filter("written != ''")
        .distinct()
    )
    street_lookup = prepare_lookup_side(
        _resolve_street_names(input_names, known_streets)
    )
    cross_lookup = street_lookup.selectExpr(
        "written AS written_cross",
        "borocode",
        "street AS cross_street",
        "edits AS more",
    )
    with_street = sites.withColumnsRenamed(
        {"street": "written", "cross_street": "written_cross"}
    ).join(street_lookup, "written")
    prefix_matches = _complete_truncated_cross_streets(
        with_street.filter("cut_off AND written_cross != ''"),
        street_cells,
        officer_evidence,
    )
    candidates = with_street.join(
        cross_lookup, ["written_cross", "borocode"]
    ).unionByName(prefix_matches.withColumn("more", F.lit(1)))
    return candidates.withColumn("edits", F.col("edits") + F.col("more"))


def _complete_truncated_cross_streets(
    truncated_sites: DataFrame, street_cells: DataFrame, officer_evidence: DataFrame
) -> DataFrame:
    """Return the sites whose ``written_cross`` is a prefix of exactly one ``cross_street`` that meets their street."""
    prefixes = checkpoint(
        truncated_sites.select(*STREET_KEY, "written_cross").distinct()
    )
    nearby = street_cells.join(prefixes, STREET_KEY, "semi").join(
        rename_to_cross_street(street_cells).hint("merge"), ["spot", "borocode"]
    )
    corners = (
        nearby.select(CORNER_KEY)
        .union(officer_evidence.select(CORNER_KEY))
        .filter("street != cross_street")
        .distinct()
    )
    by_initial = corners.selectExpr("*", "left(cross_street, 1) AS initial")
    completions = (
        prefixes.selectExpr("*", "left(written_cross, 1) AS initial")
        .join(by_initial.hint("merge"), [*STREET_KEY, "initial"])
        .filter(is_possible_completion(F.col("written_cross"), F.col("cross_street")))
        .groupBy(prefixes.columns)
        .agg(F.expr("if(count(*) = 1, min(cross_street), NULL) AS cross_street"))
    )
    return truncated_sites.join(
        prepare_lookup_side(completions.dropna()), prefixes.columns
    )


def _resolve_street_names(
    input_names: DataFrame, known_streets: DataFrame
) -> DataFrame:
    """Map each input name to known streets by exact match, falling back to the closest fuzzy matches."""
    known_names = (
        known_streets.select("street")
        .distinct()
        .withColumn("digits", extract_digits("street"))
    )
    unmatched = input_names.join(
        known_names.selectExpr("street AS written"), "written", "anti"
    )
    unknown_names = checkpoint(
        unmatched.withColumn("digits", extract_digits("written"))
    )
    fuzzy_matches = edit_distance_join(
        unknown_names, "written", known_names, "street", ["digits"], MAX_EDIT_DISTANCE
    )
    suffixless_matches = unknown_names.join(
        evaluate_once(known_names, written=strip_last_word("street")),
        ["written", "digits"],
    )
    closest = (
        fuzzy_matches.unionByName(suffixless_matches.withColumn("distance", F.lit(1)))
        .withColumn(
            "rank", F.rank().over(Window.partitionBy("written").orderBy("distance"))
        )
        .filter("rank = 1")
        .selectExpr("written", "street", "distance AS edits")
    )
    return (
        known_names.selectExpr("street AS written", "street", "0 AS edits")
        .unionByName(closest)
        .join(known_streets, "street")
    )


def _index_endpoints_by_grid_cell(exits: DataFrame, radius_ft: float) -> DataFrame:
    """Index each endpoint under four adjacent grid cells (``spot``), so nearby endpoints always share a cell."""
    cell_x, cell_y = (f"floor(junction.{axis} / {radius_ft}D) + 0D" for axis in "xy")
    cells = ", ".join(
        f"struct({cell_x} + {dx} AS x, {cell_y} + {dy} AS y)"
        for dx in (0, 1)
        for dy in (0, 1)
    )
    return exits.withColumn("spot", F.expr(f"explode(array({cells}))"))


def _find_segments_near_corners(
    corners: DataFrame,
    endpoint_index: DataFrame,
    street_cells: DataFrame,
    radius_ft: float,
) -> DataFrame:
    """Find each corner's street endpoints within ``radius_ft`` of a cross street endpoint, with their ``gap_ft``."""
    cross_endpoints = rename_to_cross_street(
        endpoint_index.selectExpr(
            *STREET_KEY, "spot", "junction AS cross_junction"
        ).distinct()
    )
    return (
        get_candidate_locations(corners, street_cells)
        .join(cross_endpoints.hint("merge"), [*CROSS_STREET_KEY, "spot"])
        .join(endpoint_index.hint("merge"), [*STREET_KEY, "spot"])
        .withColumn("gap_ft", distance(F.col("junction"), F.col("cross_junction")))
        .filter(F.col("gap_ft") <= radius_ft)
    )


def _best_candidate_agg() -> Column:
    """Aggregate to the best candidate in the stated borough, else the best overall if all share one borough."""
    gap = F.col("gap_ft")
    reverse_heading = F.translate("heading", "nsew", "snwe")
    follows_offset = (gap == 0) & (
        _direction_alignment(F.col("offset_direction")) > _MIN_DIRECTION_ALIGNMENT
    )
    evidence_score = F.zeroifnull("witnesses") + F.when(F.isnull(gap), 0).otherwise(
        _MAP_EVIDENCE_WEIGHT
    )
    # Structs are compared field by field, so field order sets the priority and the minimum is the best candidate.
    candidate = F.struct(
        "edits",
        (~follows_offset).alias("ignores_offset"),
        (-evidence_score).alias("lack_of_support"),
        "gap_ft",
        (-_direction_alignment(F.coalesce("offset_direction", reverse_heading))).alias(
            "misalignment"
        ),
        "physicalid",
        *CORNER_COLUMNS,
        F.when(gap == 0, "corner")
        .when(gap > 0, "near_corner")
        .otherwise("officer_tickets")
        .alias("placed_by"),
    )
    in_stated_borough = F.col("borocode") == F.col("stated_borough")
    return F.coalesce(
        F.min(F.when(in_stated_borough, candidate)),
        F.when(F.min("borocode") == F.max("borocode"), F.min(candidate)),
    )


def _direction_alignment(direction: Column) -> Column:
    """Return the cosine similarity of a segment's outgoing vector and a compass direction; 0 if either is unknown."""
    dx, dy = (F.col(f"far_end.{axis}") - F.col(f"junction.{axis}") for axis in "xy")
    projection = F.coalesce(
        *(
            F.when(direction == name, component)
            for name, component in {"n": dy, "s": -dy, "e": dx, "w": -dx}.items()
        )
    )
    return F.zeroifnull(F.try_divide(projection, F.hypot(dx, dy)))


def free_text_location_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every camera ticket with its parsed location and matched segment, if any.

    See `match_camera_locations` for how the segment is chosen.
    """
    return match_camera_locations(
        read_table(spark, data_dir, "parking_tickets"),
        read_segments_with_geometry(spark, data_dir),
    )
