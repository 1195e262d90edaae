"""Test the generic operators against brute-force reference implementations."""

import csv
import itertools
import random
import threading
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from curbtally.operators.concurrency import run_concurrently
from curbtally.operators.graph import connected_components, nearest_source
from curbtally.operators.groups import (
    max_aggregate,
    least,
    sum_aggregate,
    with_group_totals,
    with_row_numbers,
    with_running_aggregates,
)
from curbtally.operators.lookups import lookup_join
from curbtally.operators.materialize import BROADCAST_LIMIT_SETTING, prepare_lookup_side
from curbtally.operators.ranges import (
    SLOT_WIDTHS,
    SLOTS_PER_CELL,
    AllRangesIndex,
    MinValueRangeIndex,
)
from curbtally.operators.records import parse_multiline_records
from curbtally.operators.similarity import edit_distance_join
from curbtally.plans.file_audit import ticket_multiline_records
from tests.support import (
    get_final_plan,
    create_dataframe,
    collect_sorted_rows,
    run_sql,
    settings,
)


@pytest.fixture
def rng():
    return random.Random(7)


@pytest.fixture
def ranges_and_points(spark, rng):
    """Generate ranges of every width with bounds near cell and slot boundaries, and points near those bounds."""
    max_position = 2**62 - 1
    units = [
        *SLOT_WIDTHS,
        *(SLOTS_PER_CELL * width for width in SLOT_WIDTHS),
        *(2**n for n in range(0, 63, 6)),
    ]

    def random_position():
        return min(
            max(rng.randint(0, 3) * rng.choice(units) + rng.randint(-2, 2), 0),
            max_position,
        )

    ranges = [
        (rng.choice("abcdefgh"), random_position(), random_position(), value)
        for value in rng.sample(range(999), 90)
    ]
    ranges += [("whole", 0, max_position, 1000), ("aligned", 1000, 1999, 1001)]
    offsets = (-1001, -50, -1, 0, 1, 49, 1000)
    points = {
        (key, bound + offset)
        for key, *bounds, _ in ranges
        for bound in bounds
        for offset in offsets
    }
    points = [(key, pos) for key, pos in points if 0 <= pos <= max_position] + [
        ("a", None),
        (None, 1),
        ("unknown", 1),
    ]
    values_by_point = {
        (key, pos): [
            value
            for range_key, low, high, value in ranges
            if range_key == key and pos in range(low, high + 1)
        ]
        for key, pos in points
        if pos is not None
    } | {("a", None): []}
    schema = "key string, low bigint, high bigint, value bigint"
    return (
        create_dataframe(spark, schema, ranges),
        create_dataframe(spark, "key string, at bigint", points),
        values_by_point,
    )


def test_range_lookup_returns_min_matching_value(ranges_and_points, at_either_size):
    ranges_df, points_df, values_by_point = ranges_and_points
    actual = (
        MinValueRangeIndex(ranges_df, ["key"], "value")
        .lookup(points_df, F.col("at"), "least")
        .collect()
    )
    assert len(actual) == len(values_by_point)
    assert {(key, pos): value for key, pos, value in actual} == {
        p: min(v, default=None) for p, v in values_by_point.items()
    }


def test_large_range_lookup_with_duplicate_points_uses_one_shuffle_join(
    ranges_and_points, as_if_large
):
    ranges_df, points_df, values_by_point = ranges_and_points
    duplicated_df = points_df.withColumn("copy", F.explode(F.lit([1, 2, 3])))
    result_df = MinValueRangeIndex(ranges_df, ["key"], "value").lookup(
        duplicated_df, F.col("at"), "least"
    )
    expected = [
        (*point, copy, min(values, default=None))
        for point, values in values_by_point.items()
        for copy in (1, 2, 3)
    ]
    assert Counter(map(tuple, result_df.collect())) == Counter(expected)
    assert get_final_plan(result_df).count("SortMergeJoin") == 1


def test_range_join_returns_each_matching_range_once(ranges_and_points, at_either_size):
    ranges_df, points_df, values_by_point = ranges_and_points
    result_df = AllRangesIndex(ranges_df, ["key"]).join(points_df, F.col("at"))
    assert collect_sorted_rows(result_df) == sorted(
        (*point, value) for point, values in values_by_point.items() for value in values
    )


def test_range_join_prunes_dominated_ranges(spark):
    rows = [
        ("a", 0, 9, 1, 7),
        ("a", 5, 20, 2, None),
        *(("a", 3, 30, value, value % 2) for value in range(3, 200)),
    ]
    ranges_df = create_dataframe(
        spark,
        "key string, low bigint, high bigint, value bigint, condition bigint",
        rows,
    )
    index = AllRangesIndex(
        ranges_df, ["key"], least="value", unconditional=F.isnull("condition")
    )
    result_df = index.join(
        create_dataframe(
            spark, "key string, at bigint", [("a", 6), ("a", 15), ("a", 25)]
        ),
        F.col("at"),
    )
    assert collect_sorted_rows(result_df, "at", "value") == [
        (6, 1),
        (6, 2),
        (15, 2),
        (25, 3),
        (25, 4),
    ]


def test_steps_run_concurrently_and_propagate_errors(spark):
    barrier = threading.Barrier(2, timeout=60)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


@pytest.mark.parametrize(
    ("limit", "join"), [("1000000", "BroadcastHashJoin"), ("10000", "SortMergeJoin")]
)
def test_broadcasts_only_when_measured_size_is_within_limit(spark, limit, join):
    wide_df = spark.range(10).withColumn("text", F.repeat(F.lit("x"), 2000))
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        assert join in get_final_plan(
            spark.range(99).join(prepare_lookup_side(wide_df), "id", "left")
        )


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_large_lookup_join_splits_hot_and_null_keys(spark, as_if_large, how):
    skewed_df = spark.range(30_000, numPartitions=24).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(5, 20_000).selectExpr("id AS key", "-id AS value")
    with settings(spark, {"spark.sql.shuffle.partitions": "24"}):
        joined_df = lookup_join(skewed_df, lookup_df, ["key"], how)
        max_partition_rows = max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert max_partition_rows < 6_000


def test_group_operators_with_a_hot_key(spark, rng, at_either_size):
    rows = [
        (rng.choice("ahhhhhhhz"), pos, rng.randint(0, 999)) for pos in range(200)
    ] + [("lone", 0, 5)]
    df = create_dataframe(spark, "key string, at bigint, value bigint", rows)

    def filter_values(key, predicate):
        return [
            value for row_key, pos, value in rows if row_key == key and predicate(pos)
        ]

    running_df = with_running_aggregates(
        df,
        ["key"],
        ["at"],
        before={"sum": sum_aggregate("value"), "max": max_aggregate("value")},
        after={"min": least("value")},
    )
    assert collect_sorted_rows(running_df) == sorted(
        (
            key,
            pos,
            value,
            sum(preceding),
            max(preceding, default=None),
            min(filter_values(key, pos.__lt__), default=None),
        )
        for key, pos, value in rows
        for preceding in [filter_values(key, pos.__gt__)]
    )
    totals_df = with_group_totals(df, ["key"], "at", total=sum_aggregate("value"))
    assert collect_sorted_rows(totals_df) == sorted(
        (*row, sum(filter_values(row[0], lambda pos: True))) for row in rows
    )
    assert collect_sorted_rows(with_row_numbers(df, ["key", "at"], "n")) == [
        (*row, n) for n, row in enumerate(sorted(rows), 1)
    ]


def test_connected_components_with_long_chains_hubs_and_isolated_nodes(
    spark, rng, at_either_size
):
    nodes = rng.sample(range(-999, 999), 260)
    chain = nodes[:120]
    hub = nodes[120:220]
    pairs = nodes[220:240]
    isolated = nodes[240:]
    edge_ids = rng.sample(range(999), len(chain))
    rows = [
        (node, f"link {edge_ids[n]}")
        for n in range(len(chain) - 1)
        for node in chain[n : n + 2]
    ]
    rows += [(node, "hub") for node in hub + hub[:5]] + [
        (node, f"own {node}") for node in isolated
    ]
    rows += [(node, f"pair {n // 2}") for n, node in enumerate(pairs)]

    components = defaultdict(list)
    for node, label in collect_sorted_rows(
        connected_components(
            create_dataframe(spark, "id bigint, key string", rows), "id", ["key"]
        )
    ):
        components[label].append(node)
    expected = [
        chain,
        hub,
        *zip(pairs[::2], pairs[1::2]),
        *([node] for node in isolated),
    ]
    assert sorted(components.values()) == sorted(map(sorted, expected))
    assert all(label in members for label, members in components.items())


def test_nearest_source_prefers_fewest_hops_then_smallest_label(spark):
    pairs = [(1, 2), (3, 2), (3, 4), (4, 5), (5, 6), (6, 7), (7, 8), (2, 2), (1, 2)]
    edges_df = create_dataframe(spark, "a bigint, b bigint", pairs)
    sources_df = create_dataframe(
        spark, "node bigint, source bigint", [(1, 30), (5, 20), (5, 25), (9, 1)]
    )
    assert collect_sorted_rows(nearest_source(edges_df, sources_df, 2)) == [
        (1, 0, 30),
        (2, 1, 30),
        (3, 2, 20),
        (4, 1, 20),
        (5, 0, 20),
        (6, 1, 20),
        (7, 2, 20),
        (9, 0, 1),
    ]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_edit_distance_join_returns_all_pairs_within_limit(spark, rng, limit):
    def apply_random_edits(word):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(word))
            word = (
                word[:pos]
                + rng.choice(["", *"aé😀 "])
                + word[pos + rng.randint(0, 1) :]
            )
        return word

    lengths = [0, 1, 2, 3, 4, 5, 6, 9, 38, 39, 40, 41, 42, 43, 150]
    reference_words = {"".join(rng.choices("abé😀 ", k=n)) for n in lengths * 2}
    same_suffix_words = {
        "".join(rng.choices("abcdé😀", k=4)) + "wick rd" for _ in range(90)
    }
    input_words = {
        apply_random_edits(word)
        for word in sorted(reference_words) * 9 + sorted(same_suffix_words) * 2
    }
    reference_words |= same_suffix_words
    left_df = create_dataframe(
        spark, "key bigint, a string", [(1, word) for word in input_words]
    )
    right_df = create_dataframe(
        spark,
        "key bigint, b string",
        [(1, word) for word in reference_words] + [(2, word) for word in input_words],
    )
    assert collect_sorted_rows(
        edit_distance_join(left_df, "a", right_df, "b", ["key"], limit)
    ) == sorted(
        (1, a, b, distance)
        for a in input_words
        for b in reference_words
        if abs(len(a) - len(b)) <= limit and (distance := edit_distance(a, b)) <= limit
    )


def test_edit_distance_join_on_all_short_strings(spark, rng):
    input_words = [
        "".join(letters)
        for length in range(7)
        for letters in itertools.product("abc", repeat=length)
    ]
    reference_words = rng.sample(input_words, 40)
    left_df = create_dataframe(spark, "a string", list(zip(input_words)))
    right_df = create_dataframe(spark, "b string", list(zip(reference_words)))
    assert collect_sorted_rows(
        edit_distance_join(left_df, "a", right_df, "b", [], 2)
    ) == sorted(
        (a, b, distance)
        for a in input_words
        for b in reference_words
        if (distance := edit_distance(a, b)) <= 2
    )


def parse_csv_sequentially(lines, field_indices):
    lines_by_file = defaultdict(list)
    for file_name, line_no, text in sorted(lines):
        lines_by_file[file_name].append((line_no, text))
    for file_name, file_lines in lines_by_file.items():
        reader = csv.reader(text for _, text in file_lines)
        lines_read = 0
        for fields in reader:
            if reader.line_num - lines_read > 1:
                selected_fields = (
                    fields[index] if index < len(fields) else None
                    for index in field_indices
                )
                yield file_name, file_lines[lines_read][0], file_lines[
                    reader.line_num - 1
                ][0], len(fields), *selected_fields
            lines_read = reader.line_num


def test_multiline_records_across_many_blocks(spark, rng, at_either_size):
    lines = [
        (file_name, 2 * i - 40, "".join(rng.choices('aab,,"', k=rng.randint(0, 6))))
        for file_name in ("first", "second", "third")
        for i in range(250)
    ]
    lines += [("swallowed", i, 'a,"b' if i == 3 else "c,d") for i in range(99)] + [
        ("single", 1, '"a')
    ]
    lines_df = create_dataframe(
        spark, "file_name string, line_no bigint, line_text string", lines
    )
    result_df = parse_multiline_records(
        lines_df, {"a": 0, "b": 1, "d": 3}, block_bits=3
    )
    assert collect_sorted_rows(result_df) == sorted(
        parse_csv_sequentially(lines, [0, 1, 3])
    )


def test_multiline_records_in_sample_files(spark, sample_dir):
    _, lines = run_sql(sample_dir, "SELECT * FROM ticket_lines")
    expected = sorted(parse_csv_sequentially(lines, [4, 21, 23, 24]))
    assert (
        expected
        and collect_sorted_rows(ticket_multiline_records(spark, sample_dir)) == expected
    )
