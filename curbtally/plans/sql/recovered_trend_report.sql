WITH left_over AS (
    SELECT row_number() OVER () AS ticket, *
    FROM (
        SELECT issue_year, [borocode] AS boroughs, street, house_no FROM unmatched_tickets
        UNION ALL
        SELECT issue_year, range(1, 6), street, house_no FROM borough_from_address WHERE boroughs = 0
    )
),
attempts AS (
    SELECT ticket, issue_year, unnest(boroughs) AS borocode, tidy AS street, house_no
    FROM left_over
    JOIN tidied_names ON name = left_over.street AND tidy != ''
),
counted AS (
    SELECT physicalid, issue_year, 0 AS recovered FROM ticket_segment_match
    UNION ALL
    SELECT physicalid, issue_year, 1 FROM borough_from_address WHERE boroughs = 1
    UNION ALL
    SELECT min(s.physicalid), issue_year, 1
    FROM attempts t
    JOIN tidy_segments s ON $segment_fits_ticket
    GROUP BY ticket, issue_year
    HAVING count(DISTINCT t.borocode) = 1
)
SELECT physicalid, $yearly_counts, coalesce(sum(recovered), 0)::BIGINT AS recovered, $slope AS ols_coef
FROM segment_dimension
LEFT JOIN (
    SELECT physicalid, issue_year, count(*) AS tickets, sum(recovered) AS recovered FROM counted GROUP BY ALL
) USING (physicalid)
GROUP BY physicalid
