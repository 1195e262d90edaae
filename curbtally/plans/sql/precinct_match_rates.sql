SELECT coalesce(violation_precinct, '') AS violation_precinct, issue_year, count(*) AS tickets,
    count(physicalid) AS matched,
    count(*) FILTER (known IS NULL) AS unknown_street,
    count(*) FILTER (known AND house_no IS NULL) AS unreadable_number,
    count(*) FILTER (known AND house_no IS NOT NULL AND physicalid IS NULL) AS out_of_range,
    count(physicalid) / count(*) AS match_rate
FROM located_tickets
LEFT JOIN (SELECT DISTINCT borocode, street, true AS known FROM segment_names) USING (borocode, street)
GROUP BY 1, 2
