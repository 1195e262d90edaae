WITH homeless AS (
    SELECT summons_number, issue_year, street, house_no
    FROM converted_tickets
    WHERE issue_year BETWEEN 2015 AND 2019 AND borocode IS NULL
),
fits AS (
    SELECT t.street, t.house_no, count(DISTINCT t.borocode) AS n, min(t.borocode) AS borough, min(s.physicalid) AS id
    FROM (SELECT DISTINCT street, house_no, unnest(range(1, 6)) AS borocode FROM homeless) t
    JOIN segment_dimension s ON $segment_fits_ticket
    GROUP BY ALL
)
SELECT homeless.*, coalesce(n, 0)::INTEGER AS boroughs,
    if(n = 1, borough, NULL) AS borocode, if(n = 1, id, NULL) AS physicalid
FROM homeless
LEFT JOIN fits USING (street, house_no)
