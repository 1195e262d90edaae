SELECT * FROM converted_segments WHERE COLUMNS(*) IS NOT NULL
