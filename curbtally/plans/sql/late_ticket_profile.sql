SELECT *,
    sum(tickets) OVER (PARTITION BY issue_year ORDER BY load_month) / sum(tickets) OVER (PARTITION BY issue_year)
        AS arrived_share
FROM (
    SELECT issue_year, date_trunc('month', loaded_at)::DATE AS load_month, count(*) AS tickets,
        max(loaded_at::DATE - issued_on)::INTEGER AS max_lag_days
    FROM converted_tickets
    WHERE issue_year BETWEEN 2015 AND 2019
    GROUP BY 1, 2
)
