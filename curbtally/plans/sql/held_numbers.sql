-- The first and last house number above 0 that each side of a segment really holds.
SELECT *
FROM (
    SELECT borocode, street, physicalid, 'L' AS side,
        l_low::HUGEINT + 1 - l_low % 2 AS first_no, l_high::HUGEINT - 1 + l_high % 2 AS last_no
    FROM segment_names
    UNION ALL
    SELECT borocode, street, physicalid, 'R', greatest(r_low::HUGEINT + r_low % 2, 2), r_high - r_high % 2
    FROM segment_names
)
WHERE first_no <= last_no
