"""Incremental report updates from a directory of incoming raw ticket files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from curbtally.operators.yearly import count_by_year, join_counts_to_spine, with_trend
from curbtally.plans.ingest import ingest_tickets
from curbtally.plans.matching import SegmentMatcher
from curbtally.plans.report import SegmentCountTable
from curbtally.streaming.runner import build_batch_writer, start, read_line_stream


class FileStreamReport:
    """Ingests each micro-batch of new files, quarantines invalid lines and adds the tickets to the stored counts.

    A stream has no first file to take a header from, so header lines are rejected by date validation instead.
    """

    def __init__(self, folder: str, segments: DataFrame):
        self._spark = segments.sparkSession
        self._folder = folder
        self._segment_ids = segments.select("physicalid")
        self._matcher = SegmentMatcher(segments)
        self._counts = SegmentCountTable(self._spark, f"{folder}/table")

    def start(
        self,
        input_dir: str,
        trigger_interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start or resume watching ``input_dir``. See `runner.start` for the trigger interval."""
        lines = read_line_stream(self._spark, input_dir, files_per_batch)
        return start(
            build_batch_writer(lines, self._add), self._folder, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the report as of the last committed batch, with one row per segment."""
        counts = count_by_year(self._counts.read(), ["physicalid"]).drop("tickets")
        return with_trend(
            join_counts_to_spine(self._segment_ids, counts, ["physicalid"])
        )

    def quarantined(self) -> DataFrame:
        """Return the quarantined lines from all batches."""
        schema = "file_name string, line_text string, reason string, delivery string, outcome string, issue_year int"
        lines = self._spark.read.schema(schema).parquet(f"{self._folder}/ingest")
        return lines.filter("outcome = 'quarantined'").drop("outcome", "issue_year")

    def _add(self, batch_id: int, lines: DataFrame) -> bool:
        ingest_result = ingest_tickets(
            lines, None, f"{self._folder}/ingest/delivery=batch-{batch_id}"
        )
        return self._counts.add(batch_id, self._matcher.tally(ingest_result.accepted))
