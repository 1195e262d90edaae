"""Geometry functions for street centerlines in WKT, ``LINESTRING (x y, x y, ...)``, with planar coordinates in feet."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"-?\d+(?:\.\d+)?"
_POINT = f"{_NUMBER} {_NUMBER}"
_LINESTRING = rf"\ALINESTRING \({_POINT}(?:, {_POINT})++\)\z"


def is_linestring(text: Column) -> Column:
    """Check whether the entire string is a linestring of two or more points, as the other functions expect."""
    return text.rlike(_LINESTRING)


def points(text: Column) -> Column:
    """Parse a linestring into an array of structs with ``x`` and ``y`` fields."""
    return F.transform(F.split(_extract_coordinates(text), ", "), _parse_point)


def end_points(text: Column) -> tuple[Column, Column]:
    """Return the first and last points without parsing the intermediate ones."""
    coords = _extract_coordinates(text)
    return _parse_point(F.substring_index(coords, ", ", 1)), _parse_point(
        F.substring_index(coords, ", ", -1)
    )


def distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two points."""
    return F.hypot(b["x"] - a["x"], b["y"] - a["y"])


def legs(vertices: Column) -> Column:
    """Return the edges between consecutive `points` as structs of ``start``, ``end`` and ``length``."""
    num_legs = F.size(vertices) - 1
    return F.zip_with(
        F.slice(vertices, 1, num_legs),
        F.slice(vertices, 2, num_legs),
        lambda a, b: F.struct(
            a.alias("start"), b.alias("end"), distance(a, b).alias("length")
        ),
    )


def length(line_legs: Column) -> Column:
    """Return the total length of the `legs`."""
    return F.aggregate(line_legs, F.lit(0.0), lambda acc, leg: acc + leg["length"])


def interpolate_point(line_legs: Column, distance_ft: Column) -> Column:
    """Interpolate the point ``distance_ft`` along the `legs`, clamped to the end of the line."""

    def make_state(x: Column, y: Column, remaining: Column) -> Column:
        return F.struct(x.alias("x"), y.alias("y"), remaining.alias("left"))

    def advance(acc: Column, leg: Column) -> Column:
        remaining = acc["left"]
        start = leg["start"]
        end = leg["end"]
        fraction = F.when(remaining >= leg["length"], 1.0).otherwise(
            remaining / leg["length"]
        )
        x, y = (start[axis] + fraction * (end[axis] - start[axis]) for axis in "xy")
        return F.when(
            remaining > 0, make_state(x, y, remaining - leg["length"])
        ).otherwise(acc)

    origin = line_legs[0]["start"]
    return F.aggregate(
        line_legs,
        make_state(origin["x"], origin["y"], distance_ft),
        advance,
        lambda acc: acc.dropFields("left"),
    )


def _extract_coordinates(text: Column) -> Column:
    return F.substring_index(F.substring_index(text, "(", -1), ")", 1)


def _parse_point(text: Column) -> Column:
    # Adding 0 normalizes -0.0 to 0.0, so that equal points are also bitwise identical.
    x, y = (
        F.substring_index(text, " ", index).try_cast("double") + 0.0
        for index in (1, -1)
    )
    return F.struct(x.alias("x"), y.alias("y"))
