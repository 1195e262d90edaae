"""Fallback matching strategies for tickets that have no exact match."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbtally.functions.addresses import all_boroughs, borough_code
from curbtally.functions.names import tidy_name
from curbtally.operators.concurrency import run_concurrently
from curbtally.operators.groups import max_aggregate, least, with_running_aggregates
from curbtally.operators.lookups import HotKeys, Lookup, lookup_join
from curbtally.operators.materialize import (
    checkpoint,
    evaluate_once,
    prepare_lookup_side,
)
from curbtally.operators.similarity import edit_distance_join
from curbtally.operators.yearly import count_by_year, join_counts_to_spine, with_trend
from curbtally.plans.matching import (
    STREET_SIDE_KEY,
    SegmentMatcher,
    get_known_streets,
    build_matchers,
    with_side,
)
from curbtally.plans.report import SEGMENT_YEAR_KEY
from curbtally.plans.segments import (
    explode_street_names,
    explode_sides,
    filter_matchable_segments,
    read_segments,
    segment_dimension,
)
from curbtally.plans.tickets import (
    ADDRESS_COLUMNS,
    CLEAN_TICKET_COLUMNS,
    STREET_COLUMNS,
    STREET_KEY,
    count_by_address,
    filter_by_issue_year,
    read_clean_tickets,
    with_address,
)
from curbtally.sources.tables import read_table

MAX_EDIT_DISTANCE = 2


def normalize_segment_names(segments: DataFrame) -> DataFrame:
    """Normalize both street name columns of each segment."""
    normalized = evaluate_once(
        segments, _label=tidy_name("st_label"), _full=tidy_name("full_stree")
    )
    return normalized.drop("st_label", "full_stree").withColumnsRenamed(
        {"_label": "st_label", "_full": "full_stree"}
    )


def suggest_streets(
    tickets: DataFrame, segments: DataFrame, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Count ``tickets`` per unknown street and suggest the borough's closest name within ``max_distance`` edits."""
    known_streets, ticket_streets = run_concurrently(
        tickets.sparkSession,
        lambda: checkpoint(get_known_streets(segments).filter("street != ''")),
        lambda: checkpoint(
            tickets.filter("street != ''")
            .groupBy(STREET_KEY)
            .agg(F.count("*").alias("tickets"))
        ),
    )
    unknown_streets = ticket_streets.join(known_streets, STREET_KEY, "anti")
    candidates = known_streets.withColumnRenamed("street", "suggestion")
    best_matches = (
        edit_distance_join(
            unknown_streets,
            "street",
            candidates,
            "suggestion",
            ["borocode"],
            max_distance,
        )
        .groupBy(STREET_KEY)
        .agg(F.min(F.struct("distance", "suggestion")).alias("best"))
    )
    return unknown_streets.join(best_matches, STREET_KEY, "left").select(
        *STREET_COLUMNS, "tickets", "best.suggestion", "best.distance"
    )


def match_normalized_names(tickets: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the tickets that match only after name normalization, with ``tidy_street`` and ``physicalid``.

    Streets that gain no segments from normalization cannot produce new matches, so they are filtered out first.
    """
    covered_streets = Lookup.of(_find_fully_covered_streets(segments))

    def exclude_covered_streets(df: DataFrame) -> DataFrame:
        return covered_streets.join(df, STREET_KEY, "anti", HotKeys(df, STREET_KEY))

    single_name_segments = explode_street_names(segments).withColumns(
        {"st_label": F.col("street"), "full_stree": F.col("street")}
    )
    exact_matcher, normalized_matcher = build_matchers(
        exclude_covered_streets(single_name_segments), normalize_segment_names(segments)
    )
    # Checkpoint because a lookup in a large index reads its input several times, repeating the scan and upstream joins.
    candidate_tickets = checkpoint(
        exclude_covered_streets(tickets.filter("house_no IS NOT NULL"))
    )
    unmatched = exact_matcher.unmatched(candidate_tickets).withColumnRenamed(
        "street", "written_street"
    )
    normalized = checkpoint(
        evaluate_once(unmatched, street=tidy_name("written_street")).filter(
            "street != ''"
        )
    )
    recovered = normalized_matcher.matched(normalized)
    return recovered.withColumnRenamed("street", "tidy_street").withColumnRenamed(
        "written_street", "street"
    )


def _find_fully_covered_streets(segments: DataFrame) -> DataFrame:
    """Return the known streets whose original name already matches every segment that its normalized form does."""
    name_variants = explode_street_names(
        filter_matchable_segments(segments)
        .groupBy("st_label", "full_stree", "borocode")
        .count()
    )
    normalized = evaluate_once(
        name_variants, tidy=tidy_name("street"), tidy_label=tidy_name("st_label")
    )
    # If both names of a segment normalize to the same value, count only the label to avoid double counting.
    deduplicated_count = F.expr(
        "if(street != st_label AND tidy = tidy_label, 0, count)"
    )
    return (
        normalized.groupBy(*STREET_KEY, "tidy")
        .agg(
            F.sum("count").alias("as_written"),
            F.sum(deduplicated_count).alias("brought"),
        )
        .withColumn(
            "as_tidied", F.sum("brought").over(Window.partitionBy("tidy", "borocode"))
        )
        # Normalization never removes a segment from a name, so equal counts imply the same set of segments.
        .filter("as_written = as_tidied")
        .select(STREET_KEY)
    )


def match_nearest(tickets: DataFrame, segments: DataFrame) -> DataFrame:
    """Match each numbered address outside its street's ranges to the nearest segment on the same side.

    Addresses and range bounds are sorted together, so each address is compared only with the previous and next bound.
    """
    addresses = SegmentMatcher(segments).unmatched(
        count_by_address(tickets.filter("house_no > 0")), added_up=True
    )
    on_known_streets = with_side(
        addresses.join(
            prepare_lookup_side(get_known_streets(segments)), STREET_KEY, "semi"
        )
    )
    bounds = (
        explode_sides(explode_street_names(filter_matchable_segments(segments)))
        .filter("range_low <= range_high AND range_high > 0")
        .selectExpr(
            *STREET_SIDE_KEY,
            "physicalid",
            "explode(array(range_low, range_high)) AS house_no",
        )
        .groupBy(*STREET_SIDE_KEY, "house_no")
        .agg(
            F.struct("house_no", F.min("physicalid").alias("physicalid")).alias("bound")
        )
    )
    neighbours = with_running_aggregates(
        checkpoint(on_known_streets.unionByName(bounds, allowMissingColumns=True)),
        STREET_SIDE_KEY,
        ["house_no"],
        before={"below": max_aggregate("bound")},
        after={"above": least("bound")},
    )
    candidates = (
        F.expr(
            f"if({bound} IS NULL, NULL, struct(abs({bound}.house_no - house_no) AS distance, {bound}.physicalid))"
        )
        for bound in ("below", "above")
    )
    nearest = neighbours.filter("tickets IS NOT NULL").withColumn(
        "nearest", F.least(*candidates)
    )
    return nearest.select(
        *ADDRESS_COLUMNS, "tickets", "nearest.physicalid", "nearest.distance"
    )


def infer_borough(tickets: DataFrame, segments: DataFrame) -> DataFrame:
    """Return raw tickets with an unknown county, with the number of ``boroughs`` in which their address matches.

    ``borocode`` and ``physicalid`` are populated only when exactly one borough matches.
    """
    join_keys = ["street", "house_no"]
    without_county = with_address(
        filter_by_issue_year(
            tickets.filter(F.isnull(borough_code(F.col("violation_county"))))
        )
    )
    matcher, unresolved_tickets = run_concurrently(
        tickets.sparkSession,
        lambda: SegmentMatcher(segments),
        lambda: checkpoint(
            without_county.select("summons_number", "issue_year", *join_keys)
        ),
    )
    borough_matches = (
        matcher.matched(
            unresolved_tickets.select(join_keys)
            .distinct()
            .withColumn("borocode", F.explode(all_boroughs()))
        )
        .groupBy(join_keys)
        .agg(
            F.count("*").cast("int").alias("boroughs"),
            *(
                F.expr(f"if(count(*) = 1, min({name}), NULL) AS {name}")
                for name in ("borocode", "physicalid")
            ),
        )
    )
    return (
        lookup_join(unresolved_tickets, borough_matches, join_keys, "left")
        .fillna({"boroughs": 0})
        .select(*unresolved_tickets.columns, "boroughs", "borocode", "physicalid")
    )


def build_recovered_report(tickets: DataFrame, segments: DataFrame) -> DataFrame:
    """Build the report from raw tickets with fallback matching, including a ``recovered`` count per segment.

    An unmatched ticket is retried, in every borough if its county is unknown, first with its original street name and
    then, if nothing matches, with normalized names. It is counted only if it matches in exactly one borough.
    """
    exact_matcher, normalized_matcher = build_matchers(
        segments, normalize_segment_names(segments)
    )
    match_results = exact_matcher.locate(
        count_by_address(with_address(filter_by_issue_year(tickets)), "issue_year"),
        added_up=True,
    )
    # Scan the tickets once: matched rows aggregate to counts, and only unmatched rows retain their address.
    unmatched_address_cols = [
        F.when(F.isnull("physicalid"), F.col(name)).alias(f"written_{name}")
        for name in ADDRESS_COLUMNS
    ]
    counts = checkpoint(
        match_results.groupBy(*SEGMENT_YEAR_KEY, *unmatched_address_cols).agg(
            F.sum("tickets").alias("tickets")
        )
    )

    unmatched = counts.filter("physicalid IS NULL").drop("physicalid")
    boroughs = F.when(F.isnull("written_borocode"), all_boroughs()).otherwise(
        F.array("written_borocode")
    )
    candidate_addresses = (
        evaluate_once(unmatched, tidy=tidy_name("written_street"))
        .selectExpr("*", "written_street AS street", "written_house_no AS house_no")
        .withColumn("borocode", F.explode(boroughs))
    )
    exact_results = exact_matcher.locate(
        candidate_addresses, "exact", added_up=True
    ).withColumn("street", F.expr("nullif(tidy, '')"))
    unique_match_sql = "CASE count(exact) WHEN 1 THEN min(exact) WHEN 0 THEN if(count(tidied) = 1, min(tidied), NULL) END"
    recovered = (
        normalized_matcher.locate(exact_results, "tidied", added_up=True)
        .groupBy(unmatched.columns)
        .agg(F.expr(unique_match_sql).alias("physicalid"))
        .filter("physicalid IS NOT NULL")
        .selectExpr(*SEGMENT_YEAR_KEY, "tickets", "tickets AS recovered")
    )
    combined_counts = counts.filter("physicalid IS NOT NULL").unionByName(
        recovered, allowMissingColumns=True
    )
    yearly_counts = count_by_year(
        combined_counts, ["physicalid"], recovered=F.sum("recovered")
    ).drop("tickets")
    return with_trend(
        join_counts_to_spine(
            segments.select("physicalid"), yearly_counts, ["physicalid"]
        )
    )


def street_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a spelling correction for each ticket street name that is missing from the segment data.

    ``suggestion`` is the closest name in the borough by edit distance, or null if none is within two edits.
    """
    return suggest_streets(
        read_clean_tickets(spark, data_dir), segment_dimension(spark, data_dir)
    )


def match_with_tidied_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover unmatched tickets by normalizing street names, so that ``5th  Street.`` matches ``5 st``.

    Returns one row per recovered ticket, with its ``tidy_street`` and segment id.
    """
    recovered = match_normalized_names(
        read_clean_tickets(spark, data_dir).select(CLEAN_TICKET_COLUMNS),
        read_segments(spark, data_dir),
    )
    return recovered.select(*CLEAN_TICKET_COLUMNS, "tidy_street", "physicalid")


def nearest_range_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest segment for each address on a known street whose house number is outside every range.

    ``distance`` is measured in house numbers. It and the segment id are null if that side of the street has no range.
    """
    return match_nearest(
        read_clean_tickets(spark, data_dir), read_segments(spark, data_dir)
    )


def borough_from_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the borough of tickets with an unknown county by matching their address in all five boroughs.

    ``boroughs`` is the number of matching boroughs. A borough and segment are assigned only if exactly one matches.
    """
    return infer_borough(
        read_table(spark, data_dir, "parking_tickets"),
        segment_dimension(spark, data_dir),
    )


def recovered_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trend report, including tickets recovered by name normalization and borough inference.

    Returns one row per segment. ``recovered`` counts its tickets that are missing from the exact-match report.
    """
    return build_recovered_report(
        read_table(spark, data_dir, "parking_tickets"), read_segments(spark, data_dir)
    )
