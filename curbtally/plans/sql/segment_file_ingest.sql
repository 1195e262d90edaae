SELECT * EXCLUDE (file_name, line_no, id_text), count(*) OVER (PARTITION BY physicalid) AS copies
FROM readable_segment_lines
QUALIFY $least_of_its_id
