SELECT summons_number, issue_year, borocode, name AS street, house_no, tidy AS tidy_street, physicalid
FROM (
    SELECT *, (SELECT min(s.physicalid) FROM tidy_segments s WHERE $segment_fits_ticket) AS physicalid
    FROM (SELECT * REPLACE (tidy AS street) FROM unmatched_tickets u JOIN tidied_names ON name = u.street) t
)
WHERE tidy != '' AND physicalid IS NOT NULL
