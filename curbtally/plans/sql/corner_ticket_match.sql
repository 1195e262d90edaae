WITH corners AS (
    SELECT borocode, street, lower(intersecting_street) AS cross_street, count(*) AS tickets
    FROM clean_tickets
    WHERE coalesce(house_number, '') = '' AND intersecting_street != ''
    GROUP BY ALL
),
crossings AS (
    SELECT a.borocode, a.street, b.street AS cross_street, a.physicalid AS id
    FROM touching_segments t
    JOIN segment_names a ON a.physicalid = t.physicalid
    JOIN segment_names b ON b.physicalid = t.neighbour AND b.borocode = a.borocode
)
SELECT borocode, street, cross_street, tickets, count(DISTINCT id) AS candidates, min(id) AS physicalid
FROM corners
LEFT JOIN crossings USING (borocode, street, cross_street)
GROUP BY ALL
