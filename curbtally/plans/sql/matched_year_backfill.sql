SELECT summons_number, issue_year, borocode, street, house_no, physicalid
FROM located_tickets
WHERE physicalid IS NOT NULL AND (issue_year = 2018 OR loaded_at < TIMESTAMP '2019-01-01')
