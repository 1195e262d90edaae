"""Approximate aggregations based on sketches and sampling, each with a known error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.functions.addresses import all_boroughs
from curbtally.operators.yearly import REPORT_YEARS, join_counts_to_spine
from curbtally.plans.matching import SegmentMatcher, read_matcher
from curbtally.plans.report import to_long_counts
from curbtally.plans.tickets import (
    clean_tickets,
    read_clean_tickets,
    read_clean_tagged_tickets,
)
from curbtally.sources.tables import read_table

# HyperLogLog with 2**13 registers has a standard error of 1.2% and is nearly exact at low cardinalities.
_PLATE_SKETCH_BITS = 13

# A frequent-items sketch of this size overestimates by at most 0.043% of all rows. With a threshold of 0.15%,
# every street with at least 0.2% is reported and none with less than 0.1%.
_MAX_TRACKED_STREETS = 4096
_HEAVY_HITTER_MIN_SHARE = 0.0015
_MAX_HEAVY_HITTERS = 1000
_SKETCH_GROUPS = 256


def estimate_distinct_plates(tickets: DataFrame, matcher: SegmentMatcher) -> DataFrame:
    """Return each segment's exact count of ``tickets`` and approximate count of distinct ``plates``."""
    sketch = F.hll_sketch_agg(
        F.nullif(F.col("plate_id"), F.lit("")), _PLATE_SKETCH_BITS
    )
    return (
        matcher.matched(tickets)
        .groupBy("physicalid")
        .agg(
            F.count("*").alias("tickets"), F.hll_sketch_estimate(sketch).alias("plates")
        )
    )


def estimate_count_quantiles(
    tagged_tickets: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate yearly percentiles of ticket counts over segments with tickets, with a rank error of at most 0.01%."""
    estimates = F.percentile_approx(
        "tickets", [percentile / 100 for percentile in percentiles], accuracy=10_000
    )
    return (
        to_long_counts(tagged_tickets)
        .groupBy("issue_year")
        .agg(F.count("*").alias("segment_count"), estimates.alias("tickets"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select("issue_year", "segment_count", F.inline(F.arrays_zip("pct", "tickets")))
        .select("issue_year", "pct", "segment_count", "tickets")
    )


def estimate_busiest_streets(tickets: DataFrame) -> DataFrame:
    """Find streets with a large share of the ``total``. The two-stage aggregation shuffles only fixed-size sketches."""
    street_key_expr = "concat(borocode, ':', street)"
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {_MAX_TRACKED_STREETS}), {_MAX_HEAVY_HITTERS})"
    return (
        tickets.groupBy(F.spark_partition_id() % _SKETCH_GROUPS)
        .agg(
            F.expr(
                f"approx_top_k_accumulate({street_key_expr}, {_MAX_TRACKED_STREETS}) AS sketch"
            ),
            F.count("*").alias("rows"),
        )
        # Group by a constant so that empty tasks emit no partial aggregate; Spark fails when combining zero sketches.
        .groupBy(F.lit("city"))
        .agg(F.expr(f"{top_k_expr} AS leaders"), F.sum("rows").alias("total"))
        .selectExpr("inline(leaders) AS (name, tickets)", "total")
        .filter(F.col("tickets") >= _HEAVY_HITTER_MIN_SHARE * F.col("total"))
        .withColumn("name", F.split("name", ":", 2))
        .selectExpr(
            "bigint(name[0]) AS borocode", "name[1] AS street", "tickets", "total"
        )
    )


def estimate_totals_from_sample(
    tickets: DataFrame,
    matcher: SegmentMatcher,
    downsample_factor: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Count matches per borough and year in a random sample of the raw tickets and scale up to an ``estimate``."""
    group_keys = ["borocode", "issue_year"]
    counts = matcher.tally(
        clean_tickets(tickets.sample(1 / downsample_factor, seed)), "borocode"
    )
    spine = (
        tickets.sparkSession.range(1, numPartitions=1)
        .select(F.explode(all_boroughs()).alias("borocode"))
        .withColumn("issue_year", F.explode(F.lit(list(REPORT_YEARS))))
    )
    sample_counts = join_counts_to_spine(
        spine,
        counts.groupBy(group_keys).agg(F.sum("tickets").alias("sampled")),
        group_keys,
    )
    return sample_counts.withColumn("estimate", F.col("sampled") * downsample_factor)


def approx_segment_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct plates per segment with HyperLogLog, showing whether tickets go to many vehicles or a few."""
    return estimate_distinct_plates(
        read_clean_tickets(spark, data_dir), read_matcher(spark, data_dir)
    )


def approx_segment_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of the tagged segments' ticket counts per year with a quantile sketch."""
    return estimate_count_quantiles(read_clean_tagged_tickets(spark, data_dir))


def approx_busiest_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter streets in the clean tickets with a frequent-items sketch.

    The result includes every street with at least 0.2% of the ``total`` and none with less than 0.1%.
    """
    return estimate_busiest_streets(read_clean_tickets(spark, data_dir))


def sampled_borough_preview(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Preview a full run by estimating matched tickets per borough and year from a 10% sample.

    The sample is deterministic for the same ``seed`` and input files.
    """
    return estimate_totals_from_sample(
        read_table(spark, data_dir, "parking_tickets"),
        read_matcher(spark, data_dir),
        seed=seed,
    )
