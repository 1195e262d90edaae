SELECT *,
    CASE
        WHEN is_header THEN 'header'
        WHEN fields IS NULL THEN 'broken'
        WHEN len(fields) < 25 THEN 'short'
        WHEN NOT contains(issue_date, '/') THEN 'no_slash'
        WHEN issued_on IS NULL THEN 'bad_date'
        WHEN issue_year NOT BETWEEN 2015 AND 2019 THEN 'out_of_years'
        WHEN borocode IS NULL THEN 'unknown_county'
    END AS reason
FROM (
    SELECT *, $ticket_values
    FROM (
        SELECT *, fields[5] AS issue_date, fields[22] AS violation_county, fields[24] AS house_number,
            fields[25] AS street_name
        FROM split_ticket_lines
    )
)
