"""Report breakdowns: top-N rankings, geographic rollups and finer-grained aggregations."""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbtally.functions.dates import hour_of_day, parse_date
from curbtally.operators.groups import top_per_group
from curbtally.operators.materialize import checkpoint
from curbtally.operators.yearly import (
    REPORT_YEARS,
    count_by_year,
    join_counts_to_spine,
    with_trend,
    year_columns,
    year_sums,
)
from curbtally.plans.matching import SegmentMatcher, read_matcher, with_side
from curbtally.plans.report import join_segment_counts
from curbtally.plans.segments import explode_sides, read_segments
from curbtally.plans.tickets import read_clean_tickets


def get_top_segments(
    tickets: DataFrame, segments: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top segments per borough and year, with their ``share`` of that group's matched tickets."""
    group_keys = ["borocode", "issue_year"]
    counts = checkpoint(SegmentMatcher(segments).tally(tickets, "borocode"))
    totals = counts.groupBy(group_keys).agg(F.sum("tickets").alias("total"))
    # Boroughs and years are fixed sets, so the totals and top segments are small enough to broadcast.
    top_segments = top_per_group(
        counts, group_keys, [F.desc("tickets"), "physicalid"], limit
    ).join(F.broadcast(totals), group_keys)
    return (
        segments.select("physicalid", "full_stree")
        .join(F.broadcast(top_segments), "physicalid")
        .selectExpr(
            *group_keys,
            "place",
            "physicalid",
            "full_stree",
            "tickets",
            "tickets / total AS share",
        )
    )


def get_steepest_trends(segment_counts: DataFrame, limit: int = 20) -> DataFrame:
    """Return the segments with the steepest rising and falling trends in each borough."""
    nonzero_trends = with_trend(segment_counts).filter("ols_coef != 0")
    with_direction = nonzero_trends.withColumn(
        "direction", F.expr("if(ols_coef > 0, 'rising', 'falling')")
    )
    ranked = top_per_group(
        with_direction,
        ["borocode", "direction"],
        [F.abs("ols_coef").desc(), "physicalid"],
        limit,
    )
    return ranked.select(
        "borocode",
        "direction",
        "place",
        "physicalid",
        "full_stree",
        "tickets",
        "ols_coef",
    )


def roll_up_counts(segment_counts: DataFrame) -> DataFrame:
    """Sum the counts and fit a trend at each ``grain``: street, borough and city."""
    grain = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'street' WHEN 1 THEN 'borough' ELSE 'city' END AS grain"
    )
    # A rollup of empty input has no grand total. Add an all-null row so that the city row is always present.
    placeholder_row = segment_counts.sparkSession.range(1, numPartitions=1)
    rolled_up = (
        segment_counts.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("borocode", "full_stree")
        .agg(grain, F.count("physicalid").alias("segment_count"), *year_sums())
    )
    area_counts = (
        rolled_up.filter("segment_count > 0 OR grain = 'city'")
        .fillna(0)
        .fillna({"full_stree": ""})
    )
    return with_trend(
        area_counts.select(
            "grain", "borocode", "full_stree", "segment_count", *year_columns()
        )
    )


def compute_trends_by_side(tickets: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute yearly counts and trends for each side of each segment."""
    side_key = ["physicalid", "side"]
    long_counts = SegmentMatcher(segments).tally(
        with_side(tickets).withColumnRenamed("side", "its_side"), "its_side"
    )
    yearly_counts = count_by_year(
        long_counts.withColumnRenamed("its_side", "side"), side_key
    )
    return with_trend(
        join_counts_to_spine(
            explode_sides(segments).select(side_key),
            yearly_counts.drop("tickets"),
            side_key,
        )
    )


def compute_trends_by_violation(
    tickets: DataFrame, matcher: SegmentMatcher
) -> DataFrame:
    """Compute yearly counts and trends per segment and violation code, with each code's ``share`` of the segment."""
    counts = matcher.tally(tickets.fillna({"violation_code": ""}), "violation_code")
    # Each window partition has one row per code, regardless of the segment's ticket count.
    share = F.col("tickets") / F.sum("tickets").over(Window.partitionBy("physicalid"))
    return (
        with_trend(count_by_year(counts, ["physicalid", "violation_code"]))
        .withColumn("share", share)
        .drop("tickets")
    )


def read_segments_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all staged segments and join their yearly counts of staged tickets."""
    return join_segment_counts(
        read_clean_tickets(spark, data_dir), read_segments(spark, data_dir)
    )


def compute_enforcement_hours(
    tickets: DataFrame, matcher: SegmentMatcher, years: range = REPORT_YEARS
) -> DataFrame:
    """Count ``tickets`` and ``ticket_days`` per segment, weekday and hour.

    ``day_share`` is ``ticket_days`` divided by the number of times that the weekday occurs in ``years``.
    """
    time_columns = {
        "day": parse_date(F.col("issue_date")),
        "hour_of_day": hour_of_day(F.col("violation_time")),
    }
    hourly_counts = matcher.count(
        tickets.withColumns(time_columns).fillna({"hour_of_day": -1}), *time_columns
    ).dropna()
    days = range(
        date(years[0], 1, 1).toordinal(), date(years[-1], 12, 31).toordinal() + 1
    )
    weekday_counts = Counter(date.fromordinal(day).isoweekday() for day in days)
    return (
        hourly_counts.groupBy(
            "physicalid", (F.weekday("day") + 1).alias("weekday"), "hour_of_day"
        )
        .agg(F.sum("tickets").alias("tickets"), F.count("*").alias("ticket_days"))
        .withColumn(
            "day_share",
            F.col("ticket_days")
            / F.lit([weekday_counts[n] for n in range(8)])[F.col("weekday")],
        )
    )


def top_segments_by_borough_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten segments with the most tickets per borough and year.

    Ties are broken by the smaller id. ``share`` is relative to all matched tickets of that borough and year.
    """
    return get_top_segments(
        read_clean_tickets(spark, data_dir), read_segments(spark, data_dir)
    )


def steepest_segment_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty fastest-rising and twenty fastest-falling segments per borough.

    Ties are broken by the smaller id. Segments with a zero slope are excluded.
    """
    return get_steepest_trends(read_segments_with_counts(spark, data_dir))


def street_borough_trend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the report to street, borough and city level.

    Each slope is fitted to the area's summed counts. The city row has ``borocode`` 0.
    """
    return roll_up_counts(read_segments_with_counts(spark, data_dir))


def segment_side_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with two rows per segment: ``L`` for odd house numbers and ``R`` for even ones."""
    return compute_trends_by_side(
        read_clean_tickets(spark, data_dir), read_segments(spark, data_dir)
    )


def segment_violation_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the report by violation code to show which violations drive a segment's trend.

    Returns one row per observed segment and code pair, with the code's ``share`` of the segment's tickets.
    """
    return compute_trends_by_violation(
        read_clean_tickets(spark, data_dir), read_matcher(spark, data_dir)
    )


def segment_enforcement_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how likely each segment is to be ticketed in each hour of each weekday.

    ``weekday`` is 1 for Monday, and ``hour_of_day`` is -1 for tickets whose time cannot be parsed.
    """
    return compute_enforcement_hours(
        read_clean_tickets(spark, data_dir), read_matcher(spark, data_dir)
    )
