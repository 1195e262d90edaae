-- DuckDB's levenshtein counts bytes, so the characters of a pair are first replaced by one byte each.
WITH unknown AS (
    SELECT borocode, street, count(*) AS tickets
    FROM unmatched_tickets
    WHERE reason = 'unknown_street' AND street != ''
    GROUP BY ALL
),
distances AS (
    SELECT u.borocode, u.street, k.street AS suggestion,
        CASE
            WHEN strlen(u.street || k.street) = length(u.street || k.street) THEN levenshtein(u.street, k.street)
            ELSE levenshtein(
                array_to_string([chr(instr(u.street || k.street, c)::INTEGER) FOR c IN string_split(u.street, '')], ''),
                array_to_string([chr(instr(u.street || k.street, c)::INTEGER) FOR c IN string_split(k.street, '')], '')
            )
        END::INTEGER AS distance
    FROM unknown u
    JOIN (SELECT DISTINCT borocode, street FROM segment_names WHERE street != '') k
        ON k.borocode = u.borocode AND abs(length(k.street) - length(u.street)) <= 2
)
SELECT borocode, street, tickets, suggestion, distance
FROM unknown
LEFT JOIN (SELECT * FROM distances WHERE distance <= 2) USING (borocode, street)
QUALIFY row_number() OVER (PARTITION BY borocode, street ORDER BY distance, suggestion) = 1
