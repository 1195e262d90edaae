"""Streaming jobs that match incoming tickets against a static set of street segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbtally.plans.matching import MATCHED_TICKET_SCHEMA, SegmentMatcher
from curbtally.plans.report import SegmentCountTable
from curbtally.plans.tickets import ADDRESS_COLUMNS, CLEAN_TICKET_COLUMNS, clean_tickets
from curbtally.sources.merged_table import MergedTable, PartialAggregateTable
from curbtally.streaming.runner import build_batch_writer, start


class MatchedTicketSink:
    """Appends matched tickets to a table exactly once. Matching runs per micro-batch to detect skewed addresses."""

    def __init__(self, spark: SparkSession, folder: str, matcher: SegmentMatcher):
        self._folder = folder
        self._matcher = matcher
        self._table = MergedTable(spark, f"{folder}/table", MATCHED_TICKET_SCHEMA)

    def start(
        self, tickets: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of raw tickets; see `runner.start` for ``trigger_interval``."""
        cleaned = clean_tickets(tickets).select(CLEAN_TICKET_COLUMNS)
        return start(
            build_batch_writer(cleaned, self._add), self._folder, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the matched tickets from all batches processed so far."""
        return self._table.read()

    def _add(self, batch_id: int, tickets: DataFrame) -> bool:
        return self._table.append(
            batch_id, lambda _: self._matcher.matched(tickets), compact=lambda df: df
        )


class DistinctTicketCounts:
    """Counts distinct tickets per segment and year, ignoring duplicates no matter how late they arrive.

    Previously seen tickets are kept in Spark's streaming state, keyed by all columns to avoid segment or street skew.
    Deduplication uses an aggregation because ``dropDuplicates`` would shuffle all copies of a ticket to one task.
    """

    def __init__(self, spark: SparkSession, folder: str, matcher: SegmentMatcher):
        self._folder = folder
        self._matcher = matcher
        self._counts = SegmentCountTable(spark, f"{folder}/table")

    def start(
        self, tickets: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of raw tickets; see `runner.start` for ``trigger_interval``."""
        # In a stream, current_timestamp() is the batch timestamp, which is preserved on replay after a restart.
        timestamped = (
            clean_tickets(tickets)
            .filter("house_no IS NOT NULL")
            .withColumn("batch", F.current_timestamp())
        )
        seen_tickets = timestamped.groupBy(CLEAN_TICKET_COLUMNS).agg(
            F.min("batch").alias("first_seen"), F.max("batch").alias("last_seen")
        )
        new_tickets = seen_tickets.filter("first_seen = last_seen")
        return start(
            build_batch_writer(new_tickets, self._add).outputMode("update"),
            self._folder,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the distinct ``tickets`` count per segment and year as of the last completed batch."""
        return self._counts.read()

    def _add(self, batch_id: int, tickets: DataFrame) -> bool:
        # Count unmatched tickets as 0. A filter would let Spark skip the batch and its state if no segment can match.
        segment_counts = self._matcher.count(tickets, "issue_year")
        return self._counts.add(
            batch_id,
            segment_counts.withColumn(
                "tickets", F.expr("if(physicalid IS NULL, 0, tickets)")
            ),
        )


class WeeklyMatchRate:
    """Tracks total and matched ticket counts per borough and ingestion week."""

    _KEY = ("week_start", "borocode")

    def __init__(self, spark: SparkSession, folder: str, matcher: SegmentMatcher):
        self._folder = folder
        self._matcher = matcher
        schema = "week_start date, borocode bigint, tickets bigint, matched bigint"
        self._table = PartialAggregateTable(
            spark, f"{folder}/table", schema, self._add_up
        )

    def start(
        self, tickets: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of raw tickets; see `runner.start` for ``trigger_interval``."""
        week_start = F.trunc(F.col("loaded_at").cast("date"), "week")
        weekly_tickets = clean_tickets(tickets).select(
            *ADDRESS_COLUMNS, week_start.alias("week_start")
        )
        return start(
            build_batch_writer(weekly_tickets, self._add),
            self._folder,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return the counts and match rates as of the last completed batch. Weeks start on Monday."""
        return self._table.read().withColumn(
            "match_rate", F.col("matched") / F.col("tickets")
        )

    def _add(self, batch_id: int, tickets: DataFrame) -> bool:
        segment_counts = self._matcher.count(tickets, *self._KEY)
        match_counts = segment_counts.selectExpr(
            *self._KEY, "tickets", "if(physicalid IS NULL, 0, tickets) AS matched"
        )
        return self._table.add(batch_id, match_counts)

    def _add_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._KEY).agg(
            F.sum("tickets").alias("tickets"), F.sum("matched").alias("matched")
        )
