SELECT physicalid, issue_year, tickets, tickets - lag(tickets) OVER years AS difference,
    (tickets - lag(tickets) OVER years) / nullif(lag(tickets) OVER years, 0) AS growth,
    rank() OVER (PARTITION BY issue_year ORDER BY tickets DESC) AS city_rank
FROM (
    SELECT physicalid, unnest([2015, 2016, 2017, 2018, 2019]) AS issue_year,
        unnest([y2015, y2016, y2017, y2018, y2019]) AS tickets
    FROM tagged_trend_report
)
WINDOW years AS (PARTITION BY physicalid ORDER BY issue_year)
