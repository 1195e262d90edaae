SELECT file_name, line_no,
    fields[len(names) + 1 - list_position(list_reverse(names), 'Summons Number')] AS summons_number,
    fields[len(names) + 1 - list_position(list_reverse(names), 'Issue Date')] AS issue_date,
    fields[len(names) + 1 - list_position(list_reverse(names), 'Violation County')] AS violation_county,
    fields[len(names) + 1 - list_position(list_reverse(names), 'House Number')] AS house_number,
    fields[len(names) + 1 - list_position(list_reverse(names), 'Street Name')] AS street_name
FROM (
    SELECT *, first_value(fields) OVER in_file AS names, first_value(line_text) OVER in_file AS own_header
    FROM split_ticket_lines
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
)
WHERE line_text != '' AND line_text != own_header AND fields IS NOT NULL
