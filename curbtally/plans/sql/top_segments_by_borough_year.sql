SELECT borocode, issue_year,
    (row_number() OVER (PARTITION BY borocode, issue_year ORDER BY tickets DESC, physicalid))::INTEGER AS place,
    physicalid, full_stree, tickets, tickets / sum(tickets) OVER (PARTITION BY borocode, issue_year) AS share
FROM segment_year_counts
JOIN segment_dimension USING (physicalid)
QUALIFY place <= 10
