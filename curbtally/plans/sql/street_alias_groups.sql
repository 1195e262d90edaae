WITH RECURSIVE carried AS (
    SELECT * FROM (SELECT physicalid, borocode, unnest([st_label, full_stree]) AS street FROM segment_dimension)
    WHERE street != ''
),
links AS (
    SELECT DISTINCT a.borocode, a.street, b.street AS other FROM carried a JOIN carried b USING (physicalid)
),
reached AS (
    SELECT * FROM links
    UNION
    SELECT r.borocode, r.street, l.other FROM reached r JOIN links l ON l.borocode = r.borocode AND l.street = r.other
)
SELECT r.borocode, r.street, min(other) AS group_name, count(DISTINCT other) AS group_size,
    count(DISTINCT physicalid) AS segment_count
FROM reached r
JOIN carried c ON c.borocode = r.borocode AND c.street = r.other
GROUP BY ALL
