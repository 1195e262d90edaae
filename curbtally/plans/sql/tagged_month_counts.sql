SELECT physicalid, date_trunc('month', issued_on)::DATE AS issue_month, count(*) AS tickets
FROM placed_tickets
GROUP BY ALL
