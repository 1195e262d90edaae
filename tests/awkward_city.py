"""A small city dataset in which nearly every row is an edge case. All data, including malformed text, is synthetic."""

from __future__ import annotations

import csv
import random
from datetime import date, datetime

from tests.support import (
    SEGMENT_HEADER,
    TICKET_HEADER,
    linestring,
    segment_line,
    ticket_line,
    write_tables,
)

MAX_LONG_TEXT = str(2**63 - 1)
LONG_NAME = "Upper Lantern Hill Memorial Gardens Service Road"

STREET_NAMES = [
    "ELM ST",
    "ELM ST",
    "Elm St",
    "ELM AVE",
    "OAK AV",
    "5 ST",
    "ÉCU PL",
    'THE "OLD", RD',
    LONG_NAME,
    "",
    None,
]
STREET_NAME_VARIANTS = [
    "ELM STREET",
    " elm  st.",
    "5TH ST",
    "OAK AVENUE",
    "ELN ST",
    "ECU PL",
    ".",
    "X",
    LONG_NAME[1:-1],
]
EDGE_CASE_BOUNDS = [
    None,
    "",
    "0",
    " 7 ",
    "+9",
    "1-05",
    "1-005",
    "-3",
    "9999999",
    MAX_LONG_TEXT,
    str(2**63 - 2),
    "70000",
]
INVALID_BOUNDS = ["4A", " ", "-", "1.5", "\t3", str(2**63)]
EDGE_CASE_HOUSE_NUMBERS = [
    None,
    "",
    "0",
    "1-05",
    "1 05",
    "+7",
    "007",
    " 8\t",
    "12B",
    " ",
    "-",
    "٣",
    "69999",
    "5000001",
]
LARGE_HOUSE_NUMBERS = [MAX_LONG_TEXT, str(2**63 - 2), str(2**63), str(2**40 + 1)]
EDGE_CASE_DATES = [
    None,
    "",
    "2016-02-03",
    "2/29/2016",
    "2/29/2017",
    "13/1/2016",
    "1/1/0000",
    "12/31/2014",
    "1/1/2016 ",
]
COUNTIES = ["NY"] * 9 + ["MAN", "BX", "BX", "BX", "R", "ny", "NY ", "", None]
RAW_BOROUGH_CODES = ["1"] * 12 + ["2", "2", "2", " 2", "02", "0", "-7", "X", "", None]
LOAD_TIMESTAMPS = [
    datetime(2017, 1, 1),
    datetime(2018, 12, 31, 23, 59, 59, 999999),
    datetime(2019, 1, 1),
]
MALFORMED_LINES = [
    "",
    "a,b",
    '"never closed,1',
    'x,"closed"late,y',
    '"',
    '""',
    'a"b,"c""d",',
    'tail",,"again',
]


def write_edge_case_tables(folder, seed=0):
    rng = random.Random(seed)
    tickets = [_random_ticket(rng) for _ in range(900)]
    updates = [_random_update(rng, update_id) for update_id in range(-3, 70)]
    return write_tables(
        folder,
        parking_tickets=tickets + tickets[:40],
        street_segments=[_random_segment(rng) for _ in range(190)],
        tagged_tickets=[_random_tagged_ticket(rng) for _ in range(1500)],
        segment_updates=updates + updates[::9],
        ticket_lines=_files(
            rng,
            ["b.csv", "B,[1].csv", "é.csv"],
            TICKET_HEADER,
            _random_ticket_line,
            150,
        ),
        segment_lines=_files(
            rng, ["s1.csv", "s2.csv"], SEGMENT_HEADER, _random_segment_line, 80
        ),
    )


def _maybe_edge_case(rng, default, edge_cases, probability=0.25):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_issue_date(rng):
    valid_date = f"{rng.choice([1, 1, 1, 6, 12])}/{rng.choice([1, 15])}/{rng.randint(2015, 2019)}"
    return _maybe_edge_case(rng, valid_date, EDGE_CASE_DATES, 0.15)


def _random_ticket(rng):
    return {
        "summons_number": rng.randint(-5, 500) * 2**20,
        "plate_id": rng.choice([None, "", *(f"TEST{n}" for n in range(9))]),
        "issue_date": _random_issue_date(rng),
        "violation_code": rng.choice(["7", "07", "21", "", None]),
        "violation_precinct": rng.choice(["0", "1", "2", None]),
        "issuer_code": rng.choice(["0", "11", "12", ""]),
        "violation_county": rng.choice(COUNTIES),
        "house_number": _maybe_edge_case(
            rng,
            str(rng.randint(1, 900)),
            EDGE_CASE_HOUSE_NUMBERS + LARGE_HOUSE_NUMBERS + [""] * 6,
            0.4,
        ),
        "street_name": _maybe_edge_case(
            rng, rng.choice(STREET_NAMES), STREET_NAME_VARIANTS
        ),
        "intersecting_street": rng.choice(STREET_NAMES),
        "loaded_at": rng.choice(LOAD_TIMESTAMPS),
    }


def _random_segment_values(rng):
    low = rng.randint(0, 800)
    bounds = {
        "l_low_hn": low,
        "l_high_hn": low + rng.randint(-9, 150),
        "r_low_hn": low + 1,
        "r_high_hn": low + 40,
    }
    label = _maybe_edge_case(
        rng, rng.choice(STREET_NAMES), [f"ALIAS {n}" for n in range(30)]
    )
    return {
        **{
            name: _maybe_edge_case(
                rng,
                _maybe_edge_case(rng, str(n), EDGE_CASE_BOUNDS, 0.2),
                INVALID_BOUNDS,
                0.02,
            )
            for name, n in bounds.items()
        },
        "st_label": label,
        "full_stree": _maybe_edge_case(
            rng, label, STREET_NAMES + [f"ALIAS {n}" for n in range(30)], 0.4
        ),
        "borocode": rng.choice(RAW_BOROUGH_CODES),
    }


def _random_segment(rng):
    x, y = rng.randint(-12, 12), rng.randint(0, 1)
    valid_wkt = linestring(
        (x, y), *[(x + 0.5, y + 7.25)] * rng.randint(0, 2), (f"{x + 1}.0", y)
    )
    edge_cases = [
        None,
        "LINESTRING EMPTY",
        valid_wkt[:-1],
        linestring((x, y), (x, y)),
        linestring(("-0.0", 0), (0, 1)),
    ]
    return {
        "physicalid": _maybe_edge_case(
            rng, rng.randint(1, 130), [None, 0, -4, 2**63 - 1], 0.05
        ),
        "the_geom": _maybe_edge_case(rng, valid_wkt, edge_cases, 0.15),
        **_random_segment_values(rng),
    }


def _random_tagged_ticket(rng):
    physicalid = _maybe_edge_case(
        rng, int(rng.paretovariate(0.6)), [None, 0, -1, 2**63 - 1], 0.05
    )
    return {"physicalid": physicalid, "issue_date": _random_issue_date(rng)}


def _random_update(rng, update_id):
    change_type = rng.choice(["upsert", "upsert", "delete", "DELETE"])
    return {
        "update_id": update_id,
        "physicalid": rng.choice([*range(-1, 25), 500, 501]),
        "change_type": change_type,
        "effective_on": date(rng.randint(2015, 2019), rng.choice([1, 6]), 15),
        **({} if change_type == "delete" else _random_segment_values(rng)),
    }


def _random_ticket_line(rng):
    quoting = _maybe_edge_case(rng, csv.QUOTE_MINIMAL, [csv.QUOTE_ALL])
    return ticket_line(
        _random_ticket(rng), _maybe_edge_case(rng, 43, [24, 25, 42, 44]), quoting
    )


def _random_segment_line(rng):
    row = _random_segment(rng)
    row["physicalid"] = _maybe_edge_case(
        rng, row["physicalid"], ["007", "+7", " 8", "P9", "-2", str(2**63)], 0.15
    )
    return segment_line(
        row,
        _maybe_edge_case(rng, 32, [28, 29, 30, 40]),
        _maybe_edge_case(rng, csv.QUOTE_MINIMAL, [csv.QUOTE_ALL]),
    )


def _files(rng, file_names, header, make_line, rows_per_file):
    return [
        {"file_name": file_name, "line_no": 3 * line_index - 5, "line_text": text}
        for file_name in file_names
        for line_index, text in enumerate(
            [
                header,
                *(
                    _maybe_edge_case(
                        rng, make_line(rng), [header, *MALFORMED_LINES], 0.15
                    )
                    for _ in range(rows_per_file)
                ),
            ]
        )
    ]
