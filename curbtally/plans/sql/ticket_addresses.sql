SELECT summons_number, issue_year, borocode, street, house_no FROM clean_tickets
