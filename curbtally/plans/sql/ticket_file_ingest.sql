SELECT file_name, line_no, issue_year, borocode, street, house_no FROM judged_ticket_lines WHERE reason IS NULL
