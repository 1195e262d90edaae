SELECT physicalid, issue_year, count(*) AS tickets FROM placed_tickets GROUP BY ALL
