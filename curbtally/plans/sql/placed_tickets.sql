-- The tagged tickets that count.
SELECT physicalid, issued_on, year(issued_on)::INTEGER AS issue_year
FROM (SELECT physicalid, $issued_on AS issued_on FROM tagged_tickets)
WHERE physicalid > 0 AND year(issued_on) BETWEEN 2015 AND 2019
