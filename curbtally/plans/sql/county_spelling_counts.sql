SELECT *, tickets / sum(tickets) OVER () AS share
FROM (
    SELECT coalesce(violation_county, '') AS violation_county, coalesce(borocode, -1) AS borocode, count(*) AS tickets
    FROM converted_tickets
    GROUP BY 1, 2
)
