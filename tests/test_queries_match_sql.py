"""Test that every query with a plain SQL equivalent returns the same result as that SQL.

Comparisons run on the sample tables, on empty tables, and on edge-case rows using the large-data plans.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from curbtally import catalog, plain_sql
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql, settings

STATEMENTS = plain_sql.load_sql_statements()
QUERIES = catalog.queries()


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Compare each selected query with its SQL and return the completed futures by query name.

    Comparisons run concurrently because small jobs leave most cores idle.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    }

    def compare_with_sql(name):
        assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, STATEMENTS[name])

    with settings(
        spark, LARGE_DATA_SETTINGS if request.param == "awkward_dir" else {}
    ), ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compare_with_sql, name) for name in sorted(selected_names)
        }


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - STATEMENTS.keys()))
def test_query_without_sql_handles_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == (
        25 if name == "sampled_borough_preview" else 0
    )
