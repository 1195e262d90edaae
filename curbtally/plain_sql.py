"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than scale.

Each file in ``plans/sql`` is a single SELECT over the staged tables. It can select from another file by name
and reference the shared `SQL_FRAGMENTS` below as ``$name``.
"""

from __future__ import annotations

import re
from pathlib import Path
from string import Template

SQL_DIR = Path(__file__).parent / "plans" / "sql"

_WHITE_SPACE = r"\pZ\t-\r\x{85}"
_CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",][^,]*|)'
_ISSUE_DATE_SQL = """CASE WHEN regexp_full_match(issue_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND issue_date NOT LIKE '%0000' THEN try_strptime(issue_date, '%m/%d/%Y')::DATE END"""


def _parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast({expr} AS BIGINT) END"


def _strip_and_parse_integer_sql(pattern: str, expr: str) -> str:
    stripped_expr = f"regexp_replace({expr}, '{pattern}', '', 'g')"
    return f"if(coalesce({expr}, '') = '', 0, {_parse_integer_sql(stripped_expr)})"


_HOUSE_NO_SQL = _strip_and_parse_integer_sql(f"[-{_WHITE_SPACE}]", "house_number")

SQL_FRAGMENTS = {
    "white_space": _WHITE_SPACE,
    "house_no": _HOUSE_NO_SQL,
    "house_number_as_bound": _strip_and_parse_integer_sql("-0?", "house_number"),
    "issued_on": _ISSUE_DATE_SQL,
    # The unquoted fields of line_text, or null if the line is malformed.
    "fields": f"""CASE
        WHEN line_text = '' THEN []
        WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*') THEN [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(',' || line_text, ',({_CSV_FIELD_PATTERN})', 1)
        ] END""",
    "ticket_values": f"""{_ISSUE_DATE_SQL} AS issued_on,
        year(issued_on)::INTEGER AS issue_year,
        CASE
            WHEN violation_county IN ('NEW Y', 'NEWY', 'NY', 'MH', 'MAN') THEN 1
            WHEN violation_county IN ('BRONX', 'BX') THEN 2
            WHEN violation_county IN ('KINGS', 'KING', 'K') THEN 3
            WHEN violation_county IN ('QUEEN', 'QU', 'Q') THEN 4
            WHEN violation_county = 'R' THEN 5
        END::BIGINT AS borocode,
        lower(coalesce(street_name, '')) AS street,
        {_HOUSE_NO_SQL} AS house_no""",
    "segment_id": _parse_integer_sql("id_text"),
    # The parsed columns of a segment row aliased as raw.
    "segment_values": f"""{_strip_and_parse_integer_sql("-0?", "raw.l_low_hn")} AS l_low,
        {_strip_and_parse_integer_sql("-0?", "raw.l_high_hn")} AS l_high,
        {_strip_and_parse_integer_sql("-0?", "raw.r_low_hn")} AS r_low,
        {_strip_and_parse_integer_sql("-0?", "raw.r_high_hn")} AS r_high,
        lower(coalesce(raw.st_label, '')) AS st_label,
        {_parse_integer_sql("raw.borocode")} AS borocode,
        lower(coalesce(raw.full_stree, '')) AS full_stree""",
    "least_of_its_id": """1 = row_number() OVER (
        PARTITION BY physicalid ORDER BY l_low, l_high, r_low, r_high, st_label, borocode, full_stree)""",
    # Join condition: segment s is a candidate match for ticket t.
    "segment_fits_ticket": """s.physicalid > 0 AND s.borocode = t.borocode AND t.street IN (s.st_label, s.full_stree)
        AND if(t.house_no % 2 = 0, t.house_no BETWEEN s.r_low AND s.r_high, t.house_no BETWEEN s.l_low AND s.l_high)""",
    # These aggregates expect one (issue_year, tickets) row for each year that has tickets.
    "yearly_counts": ", ".join(
        f"coalesce(sum(tickets) FILTER (issue_year = {year}), 0)::BIGINT AS y{year}"
        for year in range(2015, 2020)
    ),
    "slope": """coalesce((count(*) * sum(issue_year * tickets) - sum(issue_year) * sum(tickets))
        / nullif(count(*) * sum(issue_year * issue_year) - sum(issue_year) * sum(issue_year), 0), 0)""",
}


def load_sql_statements(*extra_dirs: Path) -> dict[str, str]:
    """Return a self-contained statement for each SQL file, keyed by name, with its dependencies included as CTEs."""
    paths = (
        path for sql_dir in (SQL_DIR, *extra_dirs) for path in sql_dir.glob("*.sql")
    )
    queries = {
        path.stem: Template(path.read_text(encoding="utf-8")).substitute(SQL_FRAGMENTS)
        for path in paths
    }

    def resolve_dependencies(name: str) -> list[str]:
        sources = (
            source
            for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", queries[name])
            if source in queries
        )
        return [
            *(
                dependency
                for source in dict.fromkeys(sources)
                for dependency in resolve_dependencies(source)
            ),
            name,
        ]

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{queries[cte]})"
            for cte in dict.fromkeys(resolve_dependencies(name))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sorted(queries)}
