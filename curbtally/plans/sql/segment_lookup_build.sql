SELECT street, borocode, physicalid, l_low, l_high, r_low, r_high,
    count(*) OVER (PARTITION BY street, borocode) AS candidates
FROM (SELECT *, st_label AS street FROM segment_file_ingest UNION SELECT *, full_stree FROM segment_file_ingest)
