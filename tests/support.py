"""Test data builders and assertion helpers. All tickets, plates and streets in the tests are synthetic."""

from __future__ import annotations

import csv
import io
from contextlib import contextmanager
from datetime import datetime
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curbtally.operators.graph import ROWS_PER_TASK_SETTING
from curbtally.sources.layouts import SEGMENT_HEADER_NAMES, TICKET_HEADER_NAMES
from curbtally.sources.tables import SCHEMAS, table_path

# Force small inputs through the large-data code paths: no broadcast joins, multiple partitions and graph passes.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    ROWS_PER_TASK_SETTING: "60",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_TICKET_FIELD_POSITIONS = {
    "summons_number": 0,
    "issue_date": 4,
    "violation_county": 21,
    "house_number": 23,
    "street_name": 24,
}
_SEGMENT_FIELD_POSITIONS = {
    "physicalid": 0,
    "the_geom": 1,
    "l_low_hn": 2,
    "l_high_hn": 3,
    "r_low_hn": 4,
    "r_high_hn": 5,
    "st_label": 10,
    "borocode": 13,
    "full_stree": 28,
}


def ticket(house="3", street="ELM ST", year=2016, **fields):
    defaults = {
        "summons_number": 1,
        "issue_date": f"6/15/{year}",
        "loaded_at": datetime(year, 7, 1),
    }
    return {
        **defaults,
        "violation_county": "NY",
        "house_number": house,
        "street_name": street,
        **fields,
    }


def segment(physicalid, left=("1", "99"), right=("2", "98"), name="ELM ST", **fields):
    bounds = dict(
        zip(("l_low_hn", "l_high_hn", "r_low_hn", "r_high_hn"), (*left, *right))
    )
    return {
        "physicalid": physicalid,
        **bounds,
        "st_label": name,
        "full_stree": name,
        "borocode": "1",
        **fields,
    }


def linestring(*points):
    return f"LINESTRING ({', '.join(f'{x} {y}' for x, y in points)})"


def ticket_line(row, width=43, quoting=csv.QUOTE_MINIMAL):
    return _format_csv_line(row, _TICKET_FIELD_POSITIONS, width, quoting)


def segment_line(row, width=32, quoting=csv.QUOTE_MINIMAL):
    return _format_csv_line(row, _SEGMENT_FIELD_POSITIONS, width, quoting)


def _format_csv_line(row, field_positions, width, quoting):
    values = {position: row.get(name) for name, position in field_positions.items()}
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(
        [values.get(position) for position in range(width)]
    )
    return buffer.getvalue()


TICKET_HEADER = ticket_line(TICKET_HEADER_NAMES)
SEGMENT_HEADER = segment_line(SEGMENT_HEADER_NAMES)


def write_lines(path, lines, line_ending="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode())
    return str(path)


def create_arrow_table(name, rows):
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def table(spark, name, rows):
    """Create a DataFrame with the schema of a staged table, filling missing columns with null."""
    return spark.createDataFrame(create_arrow_table(name, rows), SCHEMAS[name])


def create_dataframe(spark, schema, rows):
    """Create a DataFrame from tuples and a DDL schema such as ``key string, low bigint``."""
    fields = [column.split() for column in schema.split(", ")]
    columns = {
        name: pa.array([row[n] for row in rows], _ARROW_TYPES[dtype])
        for n, (name, dtype) in enumerate(fields)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def write_tables(folder, **rows):
    """Write all staged tables as Parquet. Tables without supplied rows are empty."""
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, rows.get(name, [])), table_path(folder, name)
        )
    return str(folder)


def run_sql(data_dir, query):
    """Run a DuckDB query against the staged tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def collect_sorted_rows(df, *columns):
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def count_rows_per_partition(df):
    return [
        count
        for _, count in df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]


def assert_matches_sql(df, data_dir, query):
    columns, expected_rows = run_sql(data_dir, query)
    assert df.columns == columns
    for actual, expected in zip(
        collect_sorted_rows(df), _sort_rows(expected_rows), strict=True
    ):
        if actual != expected:
            assert actual == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if type(v) is float else v
                for v in expected
            )


def _sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_final_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def checkpoints(spark):
    """Yield a list that records an (input, checkpointed) DataFrame pair for each checkpoint in the context."""
    dataframe_cls, calls = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def record_checkpoint(rows):
        checkpointed_df = original_checkpoint(rows)
        calls.append((rows, checkpointed_df))
        return checkpointed_df

    with mock.patch.object(dataframe_cls, "checkpoint", record_checkpoint):
        yield calls


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
