SELECT file_name,
    count(*) AS all_lines,
    count(*) FILTER (NOT is_header) AS not_header,
    count(*) FILTER (NOT is_header AND fields IS NOT NULL) AS well_formed,
    count(*) FILTER (NOT is_header AND len(fields) >= 25) AS enough_fields,
    count(*) FILTER (NOT is_header AND len(fields) >= 25 AND issued_on IS NOT NULL) AS valid_date,
    count(*) FILTER (NOT is_header AND len(fields) >= 25 AND issue_year BETWEEN 2015 AND 2019) AS in_years,
    count(*) FILTER (reason IS NULL) AS known_borough,
    count(*) FILTER (reason IS NULL AND has_street) AS known_street,
    count(*) FILTER (reason IS NULL AND has_street AND house_no IS NOT NULL) AS readable_number,
    count(*) FILTER (reason IS NULL AND has_segment) AS matched
FROM (
    SELECT *,
        EXISTS (
            SELECT 1 FROM segment_file_ingest s
            WHERE s.physicalid > 0 AND s.borocode = t.borocode AND t.street IN (s.st_label, s.full_stree)
        ) AS has_street,
        EXISTS (SELECT 1 FROM segment_file_ingest s WHERE $segment_fits_ticket) AS has_segment
    FROM judged_ticket_lines t
)
GROUP BY file_name
