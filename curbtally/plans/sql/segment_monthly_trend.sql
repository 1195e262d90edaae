SELECT physicalid, sum(n)::BIGINT AS tickets, count(*)::INTEGER AS active_months,
    coalesce((count(*) * sum(m * n) - sum(m) * sum(n)) / nullif(count(*) * sum(m * m) - sum(m) * sum(m), 0), 0)
        AS monthly_slope,
    first(issue_month ORDER BY n DESC, issue_month) AS peak_month, max(n) AS peak_tickets
FROM (
    SELECT physicalid, issue_month, date_diff('month', DATE '2015-01-01', issue_month) AS m, tickets AS n
    FROM tagged_month_counts
)
GROUP BY physicalid
