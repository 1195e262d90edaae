SELECT physicalid, violation_code, $yearly_counts, $slope AS ols_coef,
    sum(tickets) / sum(sum(tickets)) OVER (PARTITION BY physicalid) AS share
FROM (
    SELECT physicalid, coalesce(violation_code, '') AS violation_code, issue_year, count(*) AS tickets
    FROM located_tickets
    WHERE physicalid IS NOT NULL
    GROUP BY 1, 2, 3
)
GROUP BY physicalid, violation_code
