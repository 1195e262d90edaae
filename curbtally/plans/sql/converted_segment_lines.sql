-- The segment lines with enough fields; a value that cannot be read is null.
SELECT file_name, line_no, id_text, $segment_id AS physicalid, $segment_values
FROM (
    SELECT file_name, line_no, fields[1] AS id_text, fields[3] AS l_low_hn, fields[4] AS l_high_hn,
        fields[5] AS r_low_hn, fields[6] AS r_high_hn, fields[11] AS st_label, fields[14] AS borocode,
        fields[29] AS full_stree
    FROM split_segment_lines
    WHERE NOT is_header AND len(fields) >= 30
) AS raw
