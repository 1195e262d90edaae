"""A persisted report that counts each summons once, at the location given by its latest correction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbtally.operators.materialize import checkpoint, prepare_lookup_side
from curbtally.operators.yearly import (
    pivot_ticket_columns,
    with_trend,
    year_columns,
    year_sums,
)
from curbtally.plans.deliveries import CurrentTickets, build_changelog, split_deliveries
from curbtally.plans.matching import SegmentMatcher
from curbtally.plans.report import SEGMENT_YEAR_KEY, report_schema
from curbtally.plans.segments import read_segments
from curbtally.plans.tickets import CLEAN_TICKET_COLUMNS, RAW_FIELDS, clean_tickets
from curbtally.sources.filesystem import create_scratch_dir
from curbtally.sources.merged_table import MergedTable
from curbtally.sources.tables import read_table


class CorrectedReport:
    """Maintains the report and the current record of each summons, which determines what a correction retracts."""

    def __init__(self, path: str, segments: DataFrame):
        self._matcher = SegmentMatcher(segments)
        self._tickets = CurrentTickets(segments.sparkSession, f"{path}/tickets")
        self._report = MergedTable(
            segments.sparkSession,
            f"{path}/report",
            f"{report_schema()}, withdrawn bigint",
        )
        zero_counts = segments.select(
            "physicalid",
            *(F.lit(0).alias(name) for name in (*year_columns(), "withdrawn")),
        )
        self._report.merge("segments", zero_counts, self._add_up)

    def catch_up(self, tickets: DataFrame) -> None:
        """Apply raw tickets one load year at a time, in ascending order, skipping deliveries already applied.

        Each delivery is committed to the report first and to the current tickets second. If a run stops in between,
        the next run completes that delivery before any other, without reapplying it to the report.

        Deltas for all pending deliveries are computed up front, so the stored ticket lookup and segment matching
        run only once, regardless of the number of deliveries.
        """
        applied_deliveries = self._report.deliveries()
        pending = {}
        for delivery_id, batch in self._tickets.pending_winners(tickets):
            if str(delivery_id) in applied_deliveries:
                self._tickets.add_winners(delivery_id, batch)
            else:
                pending[delivery_id] = batch
        if not pending:
            return

        batches = (
            batch.withColumn("delivery", F.lit(delivery_id))
            for delivery_id, batch in pending.items()
        )
        deltas = self._changes(reduce(DataFrame.unionByName, batches))
        deltas_by_delivery = dict(split_deliveries(deltas))
        for delivery_id, batch in pending.items():
            self._report.merge(
                str(delivery_id),
                deltas_by_delivery.get(delivery_id, deltas.drop("delivery").limit(0)),
                self._add_up,
            )
            self._tickets.add_winners(delivery_id, batch)

    def read(self) -> DataFrame:
        """Read the report. ``withdrawn`` is the number of retractions from each segment's yearly counts."""
        return self._report.read()

    def _changes(self, incoming: DataFrame) -> DataFrame:
        """Compute deltas per ``delivery``: -1 at a summons's old segment and year, +1 at the new, 0 if unchanged."""
        cleaned = clean_tickets(self._signed(incoming)).select(
            *CLEAN_TICKET_COLUMNS, "delivery", "sign"
        )
        matched = self._matcher.matched(cleaned)
        deltas = matched.groupBy("delivery", "summons_number", *SEGMENT_YEAR_KEY).agg(
            F.sum("sign").alias("tickets")
        )
        return deltas.select(
            "delivery",
            "physicalid",
            *pivot_ticket_columns(),
            F.expr("if(tickets < 0, 1, 0) AS withdrawn"),
        )

    def _signed(self, incoming: DataFrame) -> DataFrame:
        """Build a changelog per ``delivery``, with ``sign`` +1 for new current records and -1 for superseded ones.

        A summons that appears in only one delivery and is not yet stored needs no retraction. Its number is left
        null, so that all such tickets of a segment and year aggregate into one row.
        """
        existing = checkpoint(self._tickets.stored_winners(incoming))
        versions = incoming.unionByName(existing, allowMissingColumns=True)
        duplicate_keys = prepare_lookup_side(
            versions.groupBy("summons_number").count().filter("count > 1").drop("count")
        )
        changelog = checkpoint(
            build_changelog(versions.join(duplicate_keys, "summons_number", "semi"))
        )
        inserts = incoming.join(duplicate_keys, "summons_number", "anti").selectExpr(
            "delivery", "1 AS sign", *RAW_FIELDS
        )
        return changelog.unionByName(inserts, allowMissingColumns=True)

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return with_trend(
            df.groupBy("physicalid").agg(
                *year_sums(), F.sum("withdrawn").alias("withdrawn")
            )
        )


def restate_after_ticket_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the deduplicated report, moving each corrected ticket from its old segment and year to its new ones.

    The report is persisted in ``output``, and a rerun applies only new load years. ``withdrawn`` counts the
    retractions per segment.
    """
    report = CorrectedReport(
        output or create_scratch_dir(spark, "corrected-report"),
        read_segments(spark, data_dir),
    )
    report.catch_up(read_table(spark, data_dir, "parking_tickets"))
    return report.read()
