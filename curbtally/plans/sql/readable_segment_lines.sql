SELECT * FROM converted_segment_lines WHERE COLUMNS(*) IS NOT NULL
