SELECT physicalid, n::INTEGER AS active_years, total / n AS mean_tickets, coalesce(xy / nullif(xx, 0), 0) AS ols_coef,
    xy * xy / nullif(xx * yy, 0) AS r_squared,
    CASE WHEN n > 2 THEN sqrt((xx * yy - xy * xy) / ((n - 2) * xx * xx)) END AS slope_error,
    zero_filled_slope
FROM (
    SELECT physicalid, count(*) AS n, sum(tickets) AS total,
        count(*) * sum(issue_year * issue_year) - sum(issue_year) * sum(issue_year) AS xx,
        count(*) * sum(issue_year * tickets) - sum(issue_year) * sum(tickets) AS xy,
        count(*) * sum(tickets * tickets) - sum(tickets) * sum(tickets) AS yy,
        sum((issue_year - 2017) * tickets) / 10 AS zero_filled_slope
    FROM tagged_year_counts
    GROUP BY physicalid
)
