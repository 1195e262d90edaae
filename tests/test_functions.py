"""Tests comparing column expressions with known values and Python's standard library parsers."""

import csv
import itertools
from datetime import date
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from curbtally.functions import (
    addresses,
    csv_fields,
    dates,
    geometry,
    locations,
    names,
    text,
    trend,
)
from tests.support import create_dataframe, collect_sorted_rows, settings

MAX_BIGINT = 2**63 - 1


def evaluate_column_function(spark, function, values):
    df = create_dataframe(spark, "text string", [(value,) for value in values])
    return dict(df.select("text", function(F.col("text"))).collect())


EXPECTED_VALUES = {
    addresses.borough_code: {
        **dict.fromkeys(["NEW Y", "NEWY", "NY", "MH", "MAN"], 1),
        **dict.fromkeys(["BRONX", "BX"], 2),
        **dict.fromkeys(["KINGS", "KING", "K"], 3),
        **dict.fromkeys(["QUEEN", "QU", "Q"], 4),
        "R": 5,
        **dict.fromkeys(["nan", "ny", "NY ", "", None]),
    },
    addresses.house_number: {
        **{
            None: 0,
            "": 0,
            "187": 187,
            "187-09": 18709,
            "70 23": 7023,
            "007": 7,
            "+5": 5,
            "-5": 5,
        },
        **{
            "1 2\t": 12,
            "　4 ": 4,
            "- + 6": 6,
            str(MAX_BIGINT): MAX_BIGINT,
            "0" * 30 + "1": 1,
        },
        **dict.fromkeys(
            [
                "123A",
                "W",
                "-",
                "--",
                " ",
                "+",
                "12.5",
                "1e3",
                "1_000",
                "٣",
                "5\x1c",
                str(MAX_BIGINT + 1),
            ]
        ),
    },
    addresses.strict_house_number: {
        "12": 12,
        "64-05": 6405,
        **dict.fromkeys([None, "", "-", "31 18", "+5", "7\n"]),
    },
    addresses.range_bound: {
        **{
            None: 0,
            "": 0,
            "215-001": 21501,
            "187-09": 1879,
            "178-012": 17812,
            "200-004": 20004,
            "100-100": 100100,
        },
        **{" 99 ": 99, "+4": 4, "-4": 4},
        **dict.fromkeys([" ", "-0", "1O1", "22 1/2", "\t3", "9" * 22]),
    },
    addresses.ticket_style_range_bound: {
        "64-05": 6405,
        "64-005": 6405,
        "64-05 ": 645,
        "1-02-03": 123,
        None: 0,
    },
    text.integer: {
        " -7 ": -7,
        "007": 7,
        str(-MAX_BIGINT - 1): -MAX_BIGINT - 1,
        "3.0": None,
        "": None,
        "4\n": None,
    },
    names.street_key: {"ÉCU  Pl ": "écu  pl ", None: ""},
    names.tidy_name: {
        " e  534th street.": "e 534 st",
        "la la av": "ln ln ave",
        "1st.2nd": "1 2",
        "broadstreet a1st o'la": "broadstreet a1st o'la",
        " . ": "",
    },
    geometry.is_linestring: {
        "LINESTRING (0 0, -1.5 2)": True,
        "LINESTRING (" + ", ".join(["1.0 2.0"] * 20_000) + ")": True,
        **{
            f"LINESTRING {points}": False
            for points in ["(0 0)", "(0 0,1 1)", "(0 0, 1. 1)", "EMPTY"]
        },
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "function", EXPECTED_VALUES, ids=lambda function: function.__name__
)
def test_known_values(spark, function, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            evaluate_column_function(spark, function, EXPECTED_VALUES[function])
            == EXPECTED_VALUES[function]
        )


def test_parse_date_accepts_only_valid_calendar_dates(spark):
    def to_iso_date_or_none(year, month, day):
        try:
            return date(year, month, day).isoformat()
        except ValueError:
            return None

    expected = dict.fromkeys(
        [
            None,
            "",
            "1/2/15",
            "2015-01-02",
            "1/2/2015\n",
            " 1/2/2015",
            "001/2/2015",
            "١/2/2015",
        ]
    )
    for year, month, day in itertools.product(
        [0, 216, 2015, 2016], range(14), range(33)
    ):
        expected[f"{month}/{day}/{year:04}"] = expected[
            f"{month:02}/{day:02}/{year:04}"
        ] = to_iso_date_or_none(year, month, day)
    expected |= {
        f"2/29/{year:04}": to_iso_date_or_none(year, 2, 29) for year in range(2500)
    }
    assert (
        evaluate_column_function(
            spark, lambda column: dates.parse_date(column).cast("string"), expected
        )
        == expected
    )


@pytest.mark.parametrize("years", [range(2015, 2020), range(2017, 2018)])
def test_is_date_enforces_year_range(spark, years):
    expected = {
        "2/29/2017": False,
        "2/29/": False,
        "1/1/20170": False,
        "1/1/12017": False,
    }
    expected |= {f"12/31/{year}": year in years for year in range(2013, 2022)}
    expected |= {f"02/29/{year}": year in years for year in (2012, 2016, 2020)}
    assert (
        evaluate_column_function(
            spark, lambda column: dates.is_date(column, years), expected
        )
        == expected
    )


def field_count_unless_broken(line):
    outline = csv_fields.outline(line)
    return F.when(
        ~csv_fields.has_malformed_quotes(outline), csv_fields.field_count(line, outline)
    )


SHORT_LINES = [
    *(
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('a,"', repeat=length)
    ),
    *['\\",b', ' "a",b ', '😀",b', '"a\u2028b",c'],
]


def test_strict_split_matches_python_csv_reader(spark):
    def parse_with_python(line):
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return None

    def parse_with_spark(line):
        outline = csv_fields.outline(line)
        values = [
            csv_fields.field_value(
                line, index, csv_fields.outline_field(outline, index)
            )
            for index in range(8)
        ]
        return F.slice(F.array(values), 1, field_count_unless_broken(line))

    assert evaluate_column_function(spark, parse_with_spark, SHORT_LINES) == {
        line: parse_with_python(line) for line in SHORT_LINES
    }


def test_lenient_split_matches_python_csv_reader(spark):
    expected = {line: next(csv.reader([line])) for line in SHORT_LINES if line}
    assert (
        evaluate_column_function(spark, csv_fields.split_leniently, expected)
        == expected
    )


def test_long_lines_do_not_cause_regex_stack_overflow(spark):
    expected = {
        '"' + 'x""' * 100_000 + '"': 1,
        '"a",' * 50_000: 50_001,
        '"' + "y" * 300_000: None,
    }
    assert (
        evaluate_column_function(spark, field_count_unless_broken, expected) == expected
    )


def test_slope_excludes_zero_count_periods(spark):
    expected = {
        (100, 200, 300, 400, 500): 100,
        (500, 400, 300, 200, 100): -100,
        (0, 1, 2, 0, 0): 1,
        (0, 0, 3, 2, 1): -1,
        (7, 0, 0, 8, 0): 1 / 3,
        (0, 0, 9, 0, 0): 0,
        (0, 0, 0, 0, 0): 0,
        (3, 3, 0, 0, 3): 0,
    }
    series_df = create_dataframe(
        spark, "a bigint, b bigint, c bigint, d bigint, e bigint", expected
    )
    assert {
        row[:5]: row[5]
        for row in collect_sorted_rows(series_df, "*", trend.slope("abcde"))
    } == expected


def test_fit_quality_preserves_precision_for_large_counts(spark):
    base = 10**12
    series_df = create_dataframe(
        spark,
        "a bigint, b bigint, c bigint",
        [(base, base + 1, base + 3), (base, 2 * base, 3 * base), (0, 4, 4)],
    )
    assert collect_sorted_rows(series_df, *trend.fit_quality("abc")) == [
        (None, None),
        (float(Fraction(27, 28)), pytest.approx((1 / 12) ** 0.5)),
        (1.0, 0.0),
    ]


@pytest.mark.parametrize(
    ("feet", "point"),
    [(0, (0, 0)), (2.5, (1.5, 2)), (5, (3, 4)), (7, (3, 6)), (99, (3, 9))],
)
def test_interpolates_point_along_linestring(spark, feet, point):
    def interpolate(column):
        return geometry.interpolate_point(
            geometry.legs(geometry.points(column)), F.lit(float(feet))
        )

    (actual,) = evaluate_column_function(
        spark, interpolate, ["LINESTRING (0 0, 0 0, 3 4, 3 4, 3 9)"]
    ).values()
    assert tuple(actual) == point


def test_parses_camera_locations_into_components(spark):
    expected = {
        "nb elm st @ 5 ave": ("n", "elm st ", None, None, " 5 ave"),
        "(s) elm st 40ft n/o 5 ave": ("s", "elm st", 40, "n", "5 ave"),
        "w/b e 5 st at oak av": ("w", "e 5 st", None, None, "oak av"),
        "ebony st / w 9 st": (None, "ebony st", None, None, "w 9 st"),
        "flat rd": (None, "flat rd", None, None, None),
        "": (None,) * 5,
    }
    actual = evaluate_column_function(
        spark,
        lambda column: F.struct(*locations.parse_location(column).values()),
        expected,
    )
    assert {location: tuple(parts) for location, parts in actual.items()} == expected
