SELECT file_name, field_count,
    CASE
        WHEN field_count = -1 THEN 'broken'
        WHEN field_count <= 24 THEN 'short'
        WHEN field_count <= 42 THEN 'cut'
        WHEN field_count = 43 THEN 'standard'
        ELSE 'long'
    END AS layout,
    count(*) AS line_count,
    min(line_no) AS first_line_no
FROM (SELECT *, coalesce(len(fields), -1)::INTEGER AS field_count FROM split_ticket_lines)
GROUP BY file_name, field_count
