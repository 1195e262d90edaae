"""Incremental updates to persisted results, handling late-arriving and duplicate tickets."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import MAXYEAR, date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbtally.operators.materialize import prepare_lookup_side, observe
from curbtally.operators.yearly import (
    pivot_ticket_columns,
    with_trend,
    year_columns,
    year_sums,
)
from curbtally.plans.matching import MATCHED_TICKET_SCHEMA, SegmentMatcher, read_matcher
from curbtally.plans.report import report_schema
from curbtally.plans.segments import read_segments
from curbtally.plans.tickets import CLEAN_TICKET_COLUMNS, RAW_FIELDS, clean_tickets
from curbtally.sources.filesystem import StoragePath, create_scratch_dir
from curbtally.sources.merged_table import MergedTable
from curbtally.sources.sinks import overwrite_table
from curbtally.sources.tables import read_table


class IncrementalReport:
    """A persisted report that starts with zero counts for all segments and reads and merges each delivery once."""

    def __init__(self, path: str, segments: DataFrame):
        self._matcher = SegmentMatcher(segments)
        self._table = MergedTable(
            segments.sparkSession, path, f"{report_schema()}, last_delivery int"
        )
        zero_counts = segments.select(
            "physicalid", *(F.lit(0).alias(name) for name in year_columns())
        )
        self._table.merge("segments", zero_counts, self._add_up)

    def merge(self, delivery_id: int, tickets: DataFrame) -> bool:
        """Add raw tickets to their issue years' counts and recompute the slopes. Return False if already merged."""
        return self._add(delivery_id, self._matcher.tally(clean_tickets(tickets)))

    def catch_up(self, tickets: DataFrame) -> None:
        """Merge raw tickets one load year at a time, in ascending order, skipping deliveries already merged.

        All pending deliveries are aggregated in a single pass over the input.
        """
        pending = filter_pending_deliveries(tickets, self._table.deliveries())
        for delivery_id, counts in split_deliveries(
            self._matcher.tally(clean_tickets(pending), "delivery")
        ):
            self._add(delivery_id, counts)

    def read(self) -> DataFrame:
        """Read the report, including the ``last_delivery`` that added tickets to each segment."""
        return self._table.read()

    def _add(self, delivery_id: int, counts: DataFrame) -> bool:
        deltas = counts.select(
            "physicalid",
            *pivot_ticket_columns(),
            F.lit(delivery_id).alias("last_delivery"),
        )
        return self._table.merge(str(delivery_id), deltas, self._add_up)

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return with_trend(
            df.groupBy("physicalid").agg(
                *year_sums(), F.max("last_delivery").alias("last_delivery")
            )
        )


class CurrentTickets:
    """A table of the most recently loaded record per summons, with ties broken by the smallest field values.

    The table holds all tickets and late corrections are scattered throughout it, so it uses merge-on-read. A delivery
    appends its own deduplicated rows (see `winners`) without reading or rewriting the table. Duplicates across
    deliveries are resolved during compaction or on read.
    """

    def __init__(self, spark: SparkSession, path: str):
        fields = ", ".join(f"{name} string" for name in RAW_FIELDS)
        schema = (
            f"summons_number bigint, {fields}, loaded_at timestamp_ntz, copies bigint"
        )
        self._table = MergedTable(spark, path, schema)

    def deliveries(self) -> list[str]:
        """Return the names of the merged deliveries, oldest first."""
        return self._table.deliveries()

    def merge(self, delivery_id: int | str, tickets: DataFrame) -> bool:
        """Upsert tickets by summons number, in any delivery order. Return False if already merged."""
        return self.add_winners(
            delivery_id, winners(tickets.withColumn("copies", F.lit(1)))
        )

    def add_winners(self, delivery_id: int | str, deduplicated: DataFrame) -> bool:
        """Upsert like `merge`, for tickets already deduplicated by `winners`."""
        return self._table.append(str(delivery_id), lambda _: deduplicated, winners)

    def catch_up(self, tickets: DataFrame) -> None:
        """Merge tickets one load year at a time, skipping deliveries already merged."""
        for delivery_id, batch in self.pending_winners(tickets):
            self.add_winners(delivery_id, batch)

    def pending_winners(self, tickets: DataFrame) -> list[tuple[int, DataFrame]]:
        """Return the deduplicated tickets of each unmerged load year, computed in a single pass."""
        pending = filter_pending_deliveries(tickets, self.deliveries())
        return split_deliveries(
            winners(pending.withColumn("copies", F.lit(1)), "delivery")
        )

    def stored_winners(self, tickets: DataFrame) -> DataFrame:
        """Return the current records for these tickets' summons numbers, skipping files outside their key range.

        Existing summonses are identified by key alone, so new ones do not cause a shuffle of full stored rows.
        """
        if not self.deliveries():
            return self._table.read()
        keys = tickets.select("summons_number")
        min_key, max_key = keys.agg(
            F.min("summons_number"), F.max("summons_number")
        ).first()
        in_range = self._table.read().filter(
            F.col("summons_number").between(min_key, max_key)
        )
        existing_keys = in_range.select("summons_number").join(
            prepare_lookup_side(keys), "summons_number", "semi"
        )
        return winners(
            in_range.join(prepare_lookup_side(existing_keys), "summons_number", "semi")
        )

    def read(self) -> DataFrame:
        """Read the current tickets, with their load date and the number of ``copies`` seen."""
        current = winners(self._table.read())
        return current.selectExpr(
            "summons_number", *RAW_FIELDS, "date(loaded_at) AS loaded_on", "copies"
        )


class MatchedTicketTable:
    """A table of matched tickets, partitioned by ``issue_year``."""

    def __init__(self, spark: SparkSession, path: str, matcher: SegmentMatcher):
        self._spark = spark
        self._path = path
        self._matcher = matcher

    def exists(self) -> bool:
        """Return whether any year partition exists."""
        return any(
            name.startswith("issue_year=")
            for name in StoragePath(self._spark, self._path).names()
        )

    def load(self, tickets: DataFrame) -> None:
        """Match the raw tickets and overwrite the whole table with the result."""
        overwrite_table(self._match(clean_tickets(tickets)), self._path, ["issue_year"])

    def rebuild_year(self, year: int, tickets: DataFrame) -> None:
        """Overwrite one year's partition with matches from the raw tickets, leaving other partitions untouched."""
        matched, observation = observe(
            self._match(clean_tickets(tickets, range(year, year + 1))),
            rows=F.count("*"),
        )
        writer = matched.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._path, mode="overwrite", partitionBy="issue_year")
        # Dynamic overwrite replaces the partition only once its new files are complete, but skips it if it has no rows.
        if not observation.get["rows"]:
            empty_df = self._spark.createDataFrame(
                [], matched.drop("issue_year").schema
            )
            overwrite_table(empty_df, f"{self._path}/issue_year={year}")

    def read(self) -> DataFrame:
        """Read the matched tickets for all years."""
        return (
            self._spark.read.schema(MATCHED_TICKET_SCHEMA)
            .parquet(self._path)
            .select(*CLEAN_TICKET_COLUMNS, "physicalid")
        )

    def _match(self, tickets: DataFrame) -> DataFrame:
        return self._matcher.matched(tickets.select(CLEAN_TICKET_COLUMNS))


def winners(tickets: DataFrame, *also_per: str) -> DataFrame:
    """Deduplicate by summons number and any ``also_per`` columns, keeping the latest record and summing ``copies``."""
    latest = F.min(_dedup_order_key()).dropFields("age").alias("winner")
    grouped = tickets.groupBy("summons_number", *also_per).agg(
        latest, F.sum("copies").alias("copies")
    )
    return grouped.select("summons_number", *also_per, "winner.*", "copies")


def build_changelog(versions: DataFrame) -> DataFrame:
    """Emit the before image (``sign`` -1) and after image (``sign`` +1) for each ``delivery`` of a summons.

    ``versions`` must be deduplicated per delivery by `winners`. A row with a null delivery is the initial state.
    """
    delivery_window = Window.partitionBy("summons_number").orderBy(
        F.asc_nulls_first("delivery")
    )
    changelog = (
        versions.withColumn(
            "after", F.min(_dedup_order_key()).over(delivery_window).dropFields("age")
        )
        .withColumn("before", F.lag("after").over(delivery_window))
        .filter("delivery IS NOT NULL")
        .selectExpr(
            "summons_number",
            "delivery",
            "stack(2, -1, before, 1, after) AS (sign, ticket)",
        )
    )
    return changelog.filter("ticket IS NOT NULL").select(
        "summons_number", "delivery", "sign", "ticket.*"
    )


def _dedup_order_key() -> Column:
    """Build a struct that sorts the most recently loaded record first, breaking ties by the raw fields."""
    age = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' - loaded_at AS age")
    return F.struct(age, *RAW_FIELDS, "loaded_at")


def split_deliveries(df: DataFrame) -> list[tuple[int, DataFrame]]:
    """Split the rows by ``delivery`` into (delivery id, DataFrame) pairs, in ascending order.

    Writing them partitioned by delivery scans the input once, whereas filtering would scan it once per delivery.
    """
    spark = df.sparkSession
    scratch_path = f"{create_scratch_dir(spark, 'deliveries')}/rows"
    df.write.parquet(scratch_path, partitionBy="delivery")
    reader = spark.read.schema(df.drop("delivery").schema)
    delivery_ids = sorted(
        int(name.removeprefix("delivery="))
        for name in StoragePath(spark, scratch_path).names()
    )
    return [
        (delivery_id, reader.parquet(f"{scratch_path}/delivery={delivery_id}"))
        for delivery_id in delivery_ids
    ]


def filter_pending_deliveries(
    tickets: DataFrame, merged_deliveries: Iterable[str]
) -> DataFrame:
    """Return the tickets whose ``delivery`` (their load year) is not in ``merged_deliveries``.

    Years are excluded with plain range predicates on ``loaded_at``. These are pushed down to the scan, so earlier
    deliveries in a staged table are not read.
    """
    loaded_at = F.col("loaded_at")
    for year in (
        int(name)
        for name in merged_deliveries
        if name.isdigit() and int(name) <= MAXYEAR
    ):
        start, end = (
            F.expr(f"make_timestamp_ntz({boundary_year}, 1, 1, 0, 0, 0)")
            for boundary_year in (year, year + 1)
        )
        tickets = tickets.filter((loaded_at < start) | (loaded_at >= end))
    return tickets.withColumn("delivery", F.year(loaded_at))


def report_incremental_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the report incrementally, merging one load year at a time into a persisted table.

    A rerun on the same ``output`` merges only new deliveries. ``last_delivery`` is the latest one that added a ticket
    to the segment.
    """
    report = IncrementalReport(
        output or create_scratch_dir(spark, "report"), read_segments(spark, data_dir)
    )
    report.catch_up(read_table(spark, data_dir, "parking_tickets"))
    return report.read()


def ticket_corrections_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each load year's tickets into a persisted table and return the latest record per summons.

    The most recently loaded row is kept, and ``copies`` counts all rows seen for the summons.
    """
    current = CurrentTickets(
        spark, output or create_scratch_dir(spark, "current-tickets")
    )
    current.catch_up(read_table(spark, data_dir, "parking_tickets"))
    return current.read()


def matched_year_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    year: int = 2018,
    loaded_before: date = date(2019, 1, 1),
) -> DataFrame:
    """Backfill one ``year`` of the matched ticket table with late-arriving tickets, leaving other partitions untouched.

    If ``output`` has no table yet, it is first initialized from the tickets loaded before the ``loaded_before`` date.
    """
    tickets = read_table(spark, data_dir, "parking_tickets")
    table = MatchedTicketTable(
        spark,
        output or create_scratch_dir(spark, "matched"),
        read_matcher(spark, data_dir),
    )
    if not table.exists():
        table.load(tickets.filter(F.col("loaded_at") < F.lit(loaded_before)))
    table.rebuild_year(year, tickets)
    return table.read()
