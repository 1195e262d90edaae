"""Street map edits: upserts and deletes, version history, and their effect on ticket counts."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbtally.functions.dates import parse_date
from curbtally.operators.concurrency import run_concurrently
from curbtally.operators.lookups import HotKeys, Lookup
from curbtally.operators.materialize import checkpoint
from curbtally.operators.ranges import AllRangesIndex, MinValueRangeIndex
from curbtally.plans.matching import (
    STREET_SIDE_KEY,
    SegmentMatcher,
    get_known_streets,
    with_side,
)
from curbtally.plans.report import SEGMENT_YEAR_KEY, SegmentCountTable, to_long_counts
from curbtally.plans.segments import (
    SEGMENT_SCHEMA,
    SEGMENT_VALUE_COLUMNS,
    build_address_ranges,
    parse_segments,
    house_number_to_position,
    read_segments,
    segment_dimension,
)
from curbtally.plans.sensitivity import find_reassigned_tickets
from curbtally.plans.tickets import (
    ADDRESS_COLUMNS,
    STREET_KEY,
    count_by_address,
    read_clean_tickets,
)
from curbtally.sources.filesystem import create_scratch_dir
from curbtally.sources.merged_table import MergedTable
from curbtally.sources.tables import SCHEMAS, read_table

_VALID_EDIT_CONDITION = "change_type = 'delete' OR bad_field IS NULL"


def get_valid_edits(updates: DataFrame) -> DataFrame:
    """Return the deletes and valid upserts, with parsed values and a ``removed`` flag."""
    valid_edits = (
        parse_segments(updates)
        .filter(_VALID_EDIT_CONDITION)
        .withColumn("removed", F.col("change_type") == "delete")
    )
    return valid_edits.select(
        "physicalid", "effective_on", "update_id", "removed", "segment.*"
    )


def get_rejected_edits(updates: DataFrame) -> DataFrame:
    """Return the raw upserts that fail to parse, with their ``bad_field``."""
    return (
        parse_segments(updates).filter(f"NOT ({_VALID_EDIT_CONDITION})").drop("segment")
    )


def apply_edits(segments: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply edits from `get_valid_edits` and return the resulting segments with the winning ``update_id``, if any."""
    return _drop_tombstones(
        _get_latest_changes(segments.unionByName(edits, allowMissingColumns=True))
    )


class StreetMapTable:
    """Persisted segments, updated incrementally by deliveries of edits.

    A deleted segment is kept as a dated tombstone so that an older, late-arriving edit cannot restore it.
    """

    def __init__(self, path: str, initial_segments: DataFrame):
        spark = initial_segments.sparkSession
        quarantine_fields = "bad_field string, delivery string"
        self._quarantine = MergedTable(
            spark,
            f"{path}/quarantine",
            f"{SCHEMAS['segment_updates']}, {quarantine_fields}",
        )
        schema = (
            f"{SEGMENT_SCHEMA}, effective_on date, update_id bigint, removed boolean"
        )
        self._table = MergedTable(spark, f"{path}/segments", schema)
        self._table.merge("initial", initial_segments, lambda df: df)

    def apply(self, delivery: str, updates: DataFrame) -> bool:
        """Apply raw updates and quarantine the invalid ones. Return False if the delivery was already applied."""
        rejects = (
            get_rejected_edits(updates)
            .distinct()
            .withColumn("delivery", F.lit(delivery))
        )
        self._quarantine.append(
            delivery,
            lambda existing: rejects.join(existing, "update_id", "anti"),
            lambda df: df,
        )
        return self._table.merge(
            delivery, get_valid_edits(updates), _get_latest_changes
        )

    def read(self) -> DataFrame:
        """Return the current segments with the winning ``update_id``, if any."""
        return _drop_tombstones(self._table.read())

    def quarantined(self) -> DataFrame:
        """Return the deduplicated rejected updates, each with the first ``delivery`` that contained it."""
        return self._quarantine.read()


def split_feed(
    updates: DataFrame, num_deliveries: int
) -> Iterator[tuple[str, DataFrame]]:
    """Split the feed into deliveries covering consecutive ``update_id`` ranges.

    Each delivery id includes a content hash, so a range that has received a late-arriving update since an earlier run
    is treated as a new delivery.
    """
    min_id, max_id = updates.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is None:
        return
    bucket = F.expr(
        f"(update_id::decimal(20) - {min_id}) DIV {(max_id - min_id) // num_deliveries + 1}"
    )
    digest = F.hex(F.bit_xor(F.xxhash64(F.to_json(F.struct(updates.columns)))))
    ranges = (
        updates.distinct()
        .groupBy(bucket)
        .agg(F.min("update_id"), F.max("update_id"), digest)
    )
    for _, start, end, content_hash in sorted(ranges.collect()):
        yield f"{start}-to-{end}-{content_hash}", updates.filter(
            F.col("update_id").between(start, end)
        )


def build_version_history(segments: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 segment history. ``valid_from`` is inclusive, ``valid_to`` exclusive, and null unbounded."""
    # Deduplicating to one change per segment and day bounds the window partition size.
    changes = _get_latest_changes(
        segments.unionByName(edits, allowMissingColumns=True), "effective_on"
    )
    history_window = Window.partitionBy("physicalid").orderBy(
        F.asc_nulls_first("effective_on")
    )
    is_version = F.expr("removed IS NOT TRUE")
    return (
        changes.withColumns(
            {
                "version_no": F.count_if(is_version).over(history_window).cast("int"),
                "valid_to": F.lead("effective_on").over(history_window),
            }
        )
        .filter(is_version)
        .selectExpr(
            "physicalid",
            "version_no",
            "effective_on AS valid_from",
            "valid_to",
            *SEGMENT_VALUE_COLUMNS,
        )
    )


def count_as_of(tickets: DataFrame, versions: DataFrame) -> DataFrame:
    """Count ``tickets`` per segment and year, matching each against `build_version_history` as of its issue date.

    An address's preferred version is the earliest one with the smallest id among all versions that ever covered it.
    It always wins while it is valid, so only tickets issued on other days are joined to the address's full history.
    """
    version_cols = ["physicalid", "valid_from", "valid_to"]
    ranges = build_address_ranges(checkpoint(versions)).select(
        *STREET_SIDE_KEY, "low", "high", *version_cols
    )
    never_edited = F.isnull("valid_from") & F.isnull("valid_to")
    history_index, preferred_index = run_concurrently(
        tickets.sparkSession,
        lambda: AllRangesIndex(
            ranges, STREET_SIDE_KEY, least="physicalid", unconditional=never_edited
        ),
        lambda: MinValueRangeIndex(
            ranges.withColumn("version", F.struct(version_cols)),
            STREET_SIDE_KEY,
            "version",
        ),
    )
    counts = checkpoint(_count_by_preferred_version(tickets, preferred_index))
    preferred_matches = counts.filter("physicalid IS NOT NULL")
    fallback_matches = _match_by_day(
        counts.filter("physicalid IS NULL").drop("physicalid"), history_index
    )
    return to_long_counts(preferred_matches.unionByName(fallback_matches))


def _count_by_preferred_version(
    tickets: DataFrame, preferred_index: MinValueRangeIndex
) -> DataFrame:
    """Count ``tickets`` by ``physicalid`` and year if the preferred version is valid, else by address and ``day``."""
    dated_tickets = tickets.filter("house_no IS NOT NULL").select(
        *ADDRESS_COLUMNS, parse_date(F.col("issue_date")).alias("day")
    )
    if preferred_index.is_broadcast:
        return count_by_address(
            _resolve_preferred_versions(dated_tickets, preferred_index),
            "day",
            *SEGMENT_YEAR_KEY,
        )
    # Pre-aggregate before the shuffle to limit skew: a hot address contributes at most one row per day.
    resolved = _resolve_preferred_versions(
        count_by_address(dated_tickets, "day"), preferred_index
    )
    return resolved.groupBy(*ADDRESS_COLUMNS, "day", *SEGMENT_YEAR_KEY).agg(
        F.sum("tickets").alias("tickets")
    )


def _resolve_preferred_versions(
    address_days: DataFrame, preferred_index: MinValueRangeIndex
) -> DataFrame:
    """Keep rows with a preferred version. Where it is valid, set ``physicalid`` and null the address and ``day``."""
    candidates = preferred_index.lookup(
        with_side(address_days),
        house_number_to_position("house_no"),
        "favourite",
        added_up=True,
    )
    is_valid = F.expr(
        "day BETWEEN coalesce(favourite.valid_from, day) AND coalesce(favourite.valid_to - 1, day)"
    )
    return candidates.filter("favourite IS NOT NULL").withColumns(
        {
            "physicalid": F.when(is_valid, F.col("favourite.physicalid")),
            "issue_year": F.year("day"),
            **{
                name: F.when(~is_valid, F.col(name))
                for name in (*ADDRESS_COLUMNS, "day")
            },
        }
    )


def _match_by_day(address_days: DataFrame, history_index: AllRangesIndex) -> DataFrame:
    """Match each distinct address and ``day`` to the winning ``physicalid`` for that day, dropping unmatched rows.

    Each distinct address is first joined to the versions that cover its house number. A second range index over their
    validity intervals then resolves the segment for each day, which avoids a fan-out of days by versions.
    """
    addresses = address_days.groupBy(ADDRESS_COLUMNS).agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    validity_intervals = history_index.join(
        with_side(addresses), house_number_to_position("house_no")
    ).selectExpr(
        *ADDRESS_COLUMNS,
        "physicalid",
        "bigint(unix_date(greatest(valid_from, first_day))) AS low",
        "bigint(unix_date(least(valid_to - 1, last_day))) AS high",
    )
    date_index = MinValueRangeIndex(validity_intervals, ADDRESS_COLUMNS, "physicalid")
    matches = date_index.lookup(
        address_days, F.unix_date("day").cast("bigint"), "physicalid", added_up=True
    )
    return matches.filter("physicalid IS NOT NULL")


def compute_count_deltas(
    tickets: DataFrame, segments: DataFrame, matcher: SegmentMatcher, edits: DataFrame
) -> DataFrame:
    """Compute yearly count deltas for edits from `get_valid_edits`. Only tickets on edited streets are rematched."""
    old_versions = segments.join(
        edits.select("physicalid").distinct(), "physicalid", "semi"
    )
    edited_segments = old_versions.unionByName(
        edits.filter("NOT removed").select(segments.columns)
    )
    street_lookup, new_matcher = run_concurrently(
        tickets.sparkSession,
        lambda: Lookup.of(get_known_streets(edited_segments)),
        lambda: SegmentMatcher(apply_edits(segments, edits)),
    )
    affected_tickets = street_lookup.join(
        tickets, STREET_KEY, "semi", HotKeys(tickets, STREET_KEY)
    )
    reassigned = find_reassigned_tickets(
        affected_tickets, matcher, new_matcher, "issue_year"
    )
    deltas = reassigned.selectExpr(
        "issue_year",
        "stack(2, old_physicalid, -tickets, new_physicalid, tickets) AS (physicalid, tickets)",
    )
    return to_long_counts(deltas.filter("physicalid IS NOT NULL")).filter(
        "tickets != 0"
    )


def restate_counts(
    count_table: SegmentCountTable,
    tickets: DataFrame,
    segments: DataFrame,
    edits: DataFrame,
) -> DataFrame:
    """Write the pre-edit counts, overwrite them with the post-edit counts, and return the counts that changed.

    Both are computed from the tickets rather than read from the table, so rerunning with more edits gives the same
    result and table state as running from scratch.
    """
    matcher = SegmentMatcher(segments)
    baseline_counts, deltas = run_concurrently(
        tickets.sparkSession,
        lambda: checkpoint(matcher.tally(tickets)),
        lambda: checkpoint(compute_count_deltas(tickets, segments, matcher, edits)),
    )
    count_table.replace(baseline_counts, "before-edits")
    count_table.replace(baseline_counts.unionByName(deltas))
    return (
        deltas.withColumnRenamed("tickets", "change")
        .join(baseline_counts, SEGMENT_YEAR_KEY, "left")
        .join(
            edits.selectExpr("physicalid", "true AS edited").distinct(),
            "physicalid",
            "left",
        )
        .fillna({"tickets": 0, "edited": False})
        .selectExpr(
            *SEGMENT_YEAR_KEY,
            "tickets AS tickets_before",
            "tickets + change AS tickets_after",
            "edited",
        )
    )


def _get_latest_changes(changes: DataFrame, *also_per: str) -> DataFrame:
    """Return each segment's latest change by date, then update id. Original rows have neither, so any edit wins."""
    sort_cols = [
        name
        for name in ("effective_on", "update_id", "removed", *SEGMENT_VALUE_COLUMNS)
        if name not in also_per
    ]
    latest = changes.groupBy("physicalid", *also_per).agg(
        F.max(F.struct(sort_cols)).alias("latest")
    )
    return latest.select("physicalid", *also_per, "latest.*")


def _drop_tombstones(latest_changes: DataFrame) -> DataFrame:
    return latest_changes.filter("removed IS NOT TRUE").select(
        "physicalid", *SEGMENT_VALUE_COLUMNS, "update_id"
    )


def read_valid_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged update feed and apply `get_valid_edits`."""
    return get_valid_edits(read_table(spark, data_dir, "segment_updates"))


def segment_updates_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, deliveries: int = 3
) -> DataFrame:
    """Merge the edits into the persisted street map in several ``deliveries`` and return the current segments.

    The edit with the latest effective date wins, regardless of arrival order. Unparseable edits are quarantined.
    """
    street_map = StreetMapTable(
        output or create_scratch_dir(spark, "street-map"),
        segment_dimension(spark, data_dir),
    )
    for delivery_id, updates in split_feed(
        read_table(spark, data_dir, "segment_updates"), deliveries
    ):
        street_map.apply(delivery_id, updates)
    return street_map.read()


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each segment with its validity interval.

    ``valid_to`` is exclusive, a null bound is open-ended, and a delete leaves a gap.
    """
    return build_version_history(
        segment_dimension(spark, data_dir), read_valid_edits(spark, data_dir)
    )


def match_as_of_issue_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per segment and year, matching each ticket against the street map as of its issue date."""
    return count_as_of(
        read_clean_tickets(spark, data_dir), segment_history(spark, data_dir)
    )


def rematch_after_segment_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the yearly counts that differ between the original and the edited street map.

    Also updates the counts in ``output``. ``edited`` is false for a segment that gains or loses tickets only because
    another segment was edited.
    """
    segments, edits = run_concurrently(
        spark,
        lambda: read_segments(spark, data_dir),
        lambda: checkpoint(read_valid_edits(spark, data_dir)),
    )
    count_table = SegmentCountTable(
        spark, output or create_scratch_dir(spark, "counts")
    )
    return restate_counts(
        count_table, read_clean_tickets(spark, data_dir), segments, edits
    )
