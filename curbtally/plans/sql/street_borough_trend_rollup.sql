WITH members AS (
    SELECT physicalid, 'street' AS grain, borocode, full_stree FROM segment_dimension
    UNION ALL
    SELECT physicalid, 'borough', borocode, '' FROM segment_dimension
    UNION ALL
    SELECT physicalid, 'city', 0, '' FROM segment_dimension
    UNION ALL
    SELECT NULL, 'city', 0, ''
)
SELECT grain, borocode, full_stree, segment_count, $yearly_counts, $slope AS ols_coef
FROM (SELECT grain, borocode, full_stree, count(physicalid) AS segment_count FROM members GROUP BY ALL)
LEFT JOIN (
    SELECT grain, borocode, full_stree, issue_year, count(*) AS tickets
    FROM members
    JOIN (SELECT physicalid, issue_year FROM ticket_segment_match) USING (physicalid)
    GROUP BY ALL
) USING (grain, borocode, full_stree)
GROUP BY grain, borocode, full_stree, segment_count
