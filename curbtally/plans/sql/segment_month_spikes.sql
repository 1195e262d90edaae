SELECT a.physicalid, a.issue_month, a.tickets, coalesce(sum(b.tickets), 0) / 12 AS baseline
FROM tagged_month_counts a
LEFT JOIN tagged_month_counts b
    ON b.physicalid = a.physicalid AND date_diff('month', b.issue_month, a.issue_month) BETWEEN 1 AND 12
WHERE year(a.issue_month) >= 2016 AND a.tickets >= 10
GROUP BY a.physicalid, a.issue_month, a.tickets
HAVING 12 * a.tickets > 3 * coalesce(sum(b.tickets), 0)
