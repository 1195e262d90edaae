SELECT physicalid, issue_year, count(*) AS tickets, row_number() OVER (ORDER BY physicalid, issue_year) AS row_no
FROM ticket_segment_match
GROUP BY physicalid, issue_year
