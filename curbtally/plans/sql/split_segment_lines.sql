SELECT *, $fields AS fields,
    line_text = (SELECT line_text FROM segment_lines ORDER BY file_name, line_no LIMIT 1) AS is_header
FROM segment_lines
