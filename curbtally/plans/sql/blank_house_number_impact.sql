WITH matches AS (SELECT physicalid, issue_year, coalesce(house_number, '') = '' AS blank FROM located_tickets),
numbered AS (
    SELECT physicalid, $slope AS slope
    FROM (SELECT physicalid, issue_year, count(*) AS tickets FROM matches WHERE NOT blank GROUP BY ALL)
    GROUP BY physicalid
)
SELECT physicalid, tickets, blank_tickets, ols_coef, coalesce(slope, 0) AS ols_without_blanks
FROM counted_segments
JOIN (SELECT physicalid, count(*) AS blank_tickets FROM matches WHERE blank GROUP BY ALL) USING (physicalid)
LEFT JOIN numbered USING (physicalid)
