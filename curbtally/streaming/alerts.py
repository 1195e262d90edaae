"""Streaming hotspot alerts on tagged tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbtally.operators.materialize import checkpoint_with_metrics
from curbtally.plans.tickets import clean_tagged_tickets
from curbtally.plans.time_series import month_start, count_by_month
from curbtally.sources.merged_table import MergedTable
from curbtally.streaming.runner import start

_KEY = ["issue_month", "physicalid"]


class HotspotAlerts:
    """Emits one alert per segment and month, in the micro-batch where its ticket count reaches ``threshold``.

    Counts use a streaming aggregation, so skewed segments are partially aggregated before the shuffle. Stored alerts
    are sorted by month during compaction, and each batch deduplicates only against alerts for its own months.
    """

    _SCHEMA = "physicalid bigint, issue_month date, tickets_at_alert bigint"

    def __init__(self, spark: SparkSession, folder: str, threshold: int = 10):
        self._folder = folder
        self._alerts = MergedTable(spark, f"{folder}/table", self._SCHEMA)
        self._threshold = threshold

    def start(
        self, tagged_tickets: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of tagged tickets. See `runner.start` for the trigger interval."""
        hotspots = count_by_month(clean_tagged_tickets(tagged_tickets)).filter(
            F.col("tickets") >= self._threshold
        )
        hotspots_with_month = hotspots.withColumn(
            "issue_month", month_start(F.col("month_no"))
        )
        candidates = hotspots_with_month.selectExpr(
            "physicalid", "issue_month", "tickets AS tickets_at_alert"
        )
        return start(
            candidates.writeStream.outputMode("update").foreachBatch(self._append_new),
            self._folder,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        """Return all alerts, each with the ticket count that triggered it."""
        return self._alerts.read()

    def _append_new(self, candidates: DataFrame, batch_id: int) -> None:
        # The set of months is safe to collect because it is bounded by the report years.
        hotspots, metrics = checkpoint_with_metrics(
            candidates, months=F.collect_set("issue_month")
        )

        def find_new_alerts(existing_alerts: DataFrame) -> DataFrame:
            return hotspots.join(
                existing_alerts.filter(F.col("issue_month").isin(metrics["months"])),
                _KEY,
                "anti",
            )

        self._alerts.append(
            batch_id, find_new_alerts, compact=lambda alerts: alerts.orderBy(_KEY)
        )
