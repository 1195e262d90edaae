SELECT physicalid, side, $yearly_counts, $slope AS ols_coef
FROM (SELECT physicalid, unnest(['L', 'R']) AS side FROM segment_dimension)
LEFT JOIN (
    SELECT physicalid, if(house_no % 2 = 1, 'L', 'R') AS side, issue_year, count(*) AS tickets
    FROM ticket_segment_match
    GROUP BY ALL
) USING (physicalid, side)
GROUP BY physicalid, side
