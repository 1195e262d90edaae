SELECT physicalid,
    list(issue_year ORDER BY issue_year) AS issue_years,
    list(tickets ORDER BY issue_year) AS counts,
    sum(tickets)::BIGINT AS tickets
FROM tagged_year_counts
GROUP BY physicalid
