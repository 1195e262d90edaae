SELECT * FROM converted_tickets WHERE issue_year BETWEEN 2015 AND 2019 AND borocode IS NOT NULL
