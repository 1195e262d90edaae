"""Tests that sketch- and sample-based estimates stay within their documented error bounds."""

import pytest

from curbtally import plain_sql
from curbtally.plans import estimates
from tests.support import collect_sorted_rows, run_sql

STATEMENTS = plain_sql.load_sql_statements()


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def exact(data_dir, columns, statement_name):
    return run_sql(
        data_dir, f"SELECT {columns} FROM ({STATEMENTS[statement_name]}) GROUP BY ALL"
    )[1]


def test_approx_distinct_plates_within_error_bounds(spark, data_dir):
    rows = exact(
        data_dir,
        "physicalid, count(*), count(DISTINCT nullif(plate_id, ''))",
        "located_tickets",
    )
    expected = sorted(row for row in rows if row[0] is not None)
    assert collect_sorted_rows(estimates.approx_segment_plates(spark, data_dir)) == [
        (physicalid, ticket_count, pytest.approx(plate_count, rel=0.05))
        for physicalid, ticket_count, plate_count in expected
    ]


def test_approx_quantiles_within_error_bounds(spark, data_dir):
    counts = dict(exact(data_dir, "issue_year, list(tickets)", "tagged_year_counts"))
    actual = collect_sorted_rows(
        estimates.approx_segment_count_quantiles(spark, data_dir)
    )
    assert [row[:2] for row in actual] == [
        (year, pct) for year in sorted(counts) for pct in (25, 50, 75, 90, 99)
    ]
    for year, pct, segment_count, estimate in actual:
        assert segment_count == len(counts[year]) and estimate in counts[year]
        assert (
            100 * sum(count < estimate for count in counts[year])
            <= (pct + 0.5) * segment_count
        )
        assert (
            100 * sum(count <= estimate for count in counts[year])
            >= (pct - 0.5) * segment_count
        )


def assert_top_street_estimates(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {
        street for street, count in exact_counts.items() if count >= 0.002 * total
    } <= {row[:2] for row in actual}
    for borocode, street, estimated_count, reported_total in actual:
        assert (
            reported_total == total and exact_counts[borocode, street] >= 0.001 * total
        )
        assert abs(estimated_count - exact_counts[borocode, street]) <= 0.001 * total


def test_approx_busiest_streets_within_error_bounds(spark, data_dir):
    counts = {
        row[:2]: row[2]
        for row in exact(data_dir, "borocode, street, count(*)", "ticket_addresses")
    }
    assert_top_street_estimates(
        collect_sorted_rows(estimates.approx_busiest_streets(spark, data_dir)), counts
    )


def test_busiest_streets_when_cardinality_exceeds_sketch_capacity(spark):
    street_expr = (
        "if(id % 2 = 0, concat('busy: ', int(sqrt(id div 2))), concat('quiet ', id))"
    )
    tickets_df = spark.range(200_000, numPartitions=7).selectExpr(
        "1L AS borocode", f"{street_expr} AS street"
    )
    counts = {
        row[:2]: row[2]
        for row in tickets_df.groupBy("borocode", "street").count().collect()
    }
    assert_top_street_estimates(
        collect_sorted_rows(estimates.estimate_busiest_streets(tickets_df)), counts
    )
