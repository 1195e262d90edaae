"""Tests for camera ticket location matching on a small street network that is easy to verify by hand."""

from curbtally.plans.cameras import free_text_location_match, match_camera_locations
from curbtally.plans.shapes import clean_segments_with_geometry
from tests.support import (
    linestring,
    collect_sorted_rows,
    run_sql,
    segment,
    table,
    ticket,
)

# Larkspur runs north for two blocks. 5 Ave intersects it between them, and Quay Rd stops just short of its north end.
# Boroughs 1 and 2 each have an intersection of Mill and Pond.
STREET_SEGMENTS = [
    segment(1, name="LARKSPUR ST", the_geom=linestring((0, 0), (0, 1000))),
    segment(2, name="LARKSPUR ST", the_geom=linestring((0, 2000), (0, 1000))),
    segment(3, name="5 AV", the_geom=linestring((0, 1000), (900, 1000))),
    segment(4, name="QUAY RD", the_geom=linestring((-30, 1990), (-900, 1990))),
    segment(5, name="FAR RD", the_geom=linestring((5000, 0), (6000, 0))),
    segment(6, name="MILL LN", the_geom=linestring((9000, 0), (9000, 100))),
    segment(7, name="POND LN", the_geom=linestring((9000, 0), (9100, 0))),
    segment(
        8, name="MILL LN", borocode="2", the_geom=linestring((20000, 0), (20000, 100))
    ),
    segment(
        9, name="POND LN", borocode="2", the_geom=linestring((20000, 0), (20100, 0))
    ),
]

CASES = [
    ("NB LARKSPUR ST @ 5TH AVENUE", "NY", 1, 1, "corner"),
    ("(S) LARKSPUR ST AT 5 AVE", "NY", 1, 2, "corner"),
    ("N/B LARKSPUR ST 40FT N/O 5 AV", "MN", 1, 2, "corner"),
    ("5 AVE / LARKSPUR", "BX", 1, 3, "corner"),
    ("SB LRAKSPUR ST@5 AVE", None, 1, 2, "corner"),
    ("NB LARKSPUR ST @ QUAY RD", "NY", 1, 2, "near_corner"),
    ("NB LARKSPUR ST @ 6 AVE", "NY", 1, None, None),
    ("NB LARKSPUR ST @ FAR RD", "NY", 1, None, None),
    ("MILL LN @ POND LN", "BX", 2, 8, "corner"),
    ("MILL LN @ POND LN", "?", None, None, None),
    ("", "NY", 1, None, None),
]


def camera_ticket(summons_number, text, county="NY"):
    fields = {"intersecting_street": text[20:] or None, "violation_county": county}
    return ticket(
        None,
        text[:20],
        summons_number=summons_number,
        violation_precinct="0",
        issuer_code="0",
        **fields,
    )


def place(spark, tickets, segments):
    segments_df = clean_segments_with_geometry(
        table(spark, "street_segments", segments)
    )
    matched_df = match_camera_locations(
        table(spark, "parking_tickets", tickets), segments_df
    )
    return collect_sorted_rows(
        matched_df, "summons_number", "borocode", "physicalid", "placed_by"
    )


def test_matches_locations_by_intersection_and_direction(spark, at_either_size):
    rows = [
        camera_ticket(n, text, county) for n, (text, county, *_) in enumerate(CASES)
    ]
    officer_ticket = ticket(
        None, "MILL LN @ POND LN", violation_precinct="0", issuer_code="77"
    )
    expected = [(n, *case[2:]) for n, case in enumerate(CASES)]
    assert place(spark, [*rows, rows[0], officer_ticket], STREET_SEGMENTS) == [
        expected[0],
        *expected,
    ]


def test_officer_tickets_disambiguate_segments_and_fill_map_gaps(spark):
    segments = [
        STREET_SEGMENTS[0],
        STREET_SEGMENTS[1] | {"l_low_hn": "101", "l_high_hn": "199"},
        *STREET_SEGMENTS[2:],
    ]
    officer_tickets = [
        ticket("101", "LARKSPUR ST", intersecting_street="5TH AVE"),
        ticket("3", "LARKSPUR ST", intersecting_street="FAR RD"),
        ticket("3", "LARKSPUR ST", intersecting_street="QUAY RD"),
    ]
    texts = [
        "NB LARKSPUR ST @ 5 AV",
        "LARKSPUR ST 40FT S/O 5 AV",
        "LARKSPUR ST @ FAR RD",
        "LARKSPUR ST @ QUAY RD",
    ]
    assert place(
        spark,
        [*officer_tickets, *(camera_ticket(n, text) for n, text in enumerate(texts))],
        segments,
    ) == [
        (0, 1, 2, "corner"),
        (1, 1, 1, "corner"),
        (2, 1, 1, "officer_tickets"),
        (3, 1, 2, "near_corner"),
    ]


def test_resolves_truncated_street_name_when_unambiguous(spark):
    segments = [
        segment(1, name="OLD LARKSPUR WAY", the_geom=linestring((0, 0), (0, 1000))),
        segment(2, name="OLD LARKSPUR WAY", the_geom=linestring((0, 1000), (0, 2000))),
        segment(
            3, name="WINTERBOURNE TERRACE", the_geom=linestring((0, 1000), (900, 1000))
        ),
        segment(
            4, name="WINTERBOURNE PLAZA", the_geom=linestring((9000, 0), (9900, 0))
        ),
        segment(5, name="ASH BLVD", the_geom=linestring((0, 0), (900, 0))),
        segment(
            6, name="SUMMERFIELD NORTH RD", the_geom=linestring((0, 2000), (900, 2000))
        ),
        segment(7, name="SUMMERFIELD SOUTH RD", the_geom=linestring((0, 0), (-900, 0))),
    ]
    names = ["WINTERBOURNE TERRACE", "ASH  BOULEVARD", "SUMMERFIELD NORTH RD", "WINTER"]
    tickets = [
        camera_ticket(n, f"N/B OLD LARKSPUR WAY 40FT N/O {name}"[:40])
        for n, name in enumerate(names)
    ]
    assert [row[2] for row in place(spark, tickets, segments)] == [2, 1, None, None]


def test_most_sample_camera_tickets_match_correct_borough_for_unmapped_counties(
    spark, sample_dir
):
    boroughs = {
        "MN": 1,
        "N Y": 1,
        "BRX": 2,
        "B X": 2,
        "BK": 3,
        "KNGS": 3,
        "QN": 4,
        "QNS": 4,
        "RICH": 5,
        "ST": 5,
    }
    counties = dict(
        run_sql(
            sample_dir, "SELECT summons_number, violation_county FROM parking_tickets"
        )[1]
    )
    rows = free_text_location_match(spark, sample_dir).collect()
    matched = [row for row in rows if row.physicalid]
    is_correct = [
        row.borocode == boroughs[county]
        for row in matched
        if (county := counties[row.summons_number]) in boroughs
    ]
    assert len(matched) > 0.6 * len(rows) and sum(is_correct) > 0.97 * len(is_correct)
