"""CSV layouts for the ticket and segment exports."""

from __future__ import annotations

from curbtally.sources.csv_files import NamedLayout, PositionalLayout

# Number of fields in the standard ticket export.
STANDARD_FIELD_COUNT = 43

# Positions of the fields required for matching, and the minimum field count of a valid line.
TICKET_LAYOUT = PositionalLayout(
    {"issue_date": 4, "violation_county": 21, "house_number": 23, "street_name": 24},
    min_fields=25,
)
SEGMENT_LAYOUT = PositionalLayout(
    {
        "physicalid": 0,
        "l_low_hn": 2,
        "l_high_hn": 3,
        "r_low_hn": 4,
        "r_high_hn": 5,
        "st_label": 10,
        "borocode": 13,
        "full_stree": 28,
    },
    min_fields=30,
)

# Mappings from staged table columns to header names in the exports.
TICKET_HEADER_NAMES = {
    "summons_number": "Summons Number",
    "plate_id": "Plate ID",
    "registration_state": "Registration State",
    "plate_type": "Plate Type",
    "issue_date": "Issue Date",
    "violation_code": "Violation Code",
    "vehicle_make": "Vehicle Make",
    "violation_precinct": "Violation Precinct",
    "issuer_code": "Issuer Code",
    "violation_time": "Violation Time",
    "violation_county": "Violation County",
    "house_number": "House Number",
    "street_name": "Street Name",
    "intersecting_street": "Intersecting Street",
    "violation_description": "Violation Description",
}
SEGMENT_HEADER_NAMES = {
    "physicalid": "PHYSICALID",
    "the_geom": "the_geom",
    "l_low_hn": "L_LOW_HN",
    "l_high_hn": "L_HIGH_HN",
    "r_low_hn": "R_LOW_HN",
    "r_high_hn": "R_HIGH_HN",
    "st_label": "ST_LABEL",
    "borocode": "BOROCODE",
    "full_stree": "FULL_STREE",
    "st_width": "ST_WIDTH",
    "trafdir": "TRAFDIR",
}

NAMED_TICKET_LAYOUT = NamedLayout(
    {
        column: TICKET_HEADER_NAMES[column]
        for column in ("summons_number", *TICKET_LAYOUT.positions)
    }
)
NAMED_SEGMENT_LAYOUT = NamedLayout(
    {column: SEGMENT_HEADER_NAMES[column] for column in SEGMENT_LAYOUT.positions}
)


def tagged_layout(field_count: int | None = None) -> PositionalLayout:
    """Return the tagged ticket layout (segment ID, then issue date), optionally requiring an exact field count."""
    return PositionalLayout(
        {"physicalid": 0, "issue_date": 1},
        min_fields=field_count or 2,
        max_fields=field_count,
    )
