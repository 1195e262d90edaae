SELECT physicalid, issue_year, count(*) AS tickets
FROM (
    SELECT issue_year, (
        SELECT min(s.physicalid) FROM segment_history s
        WHERE $segment_fits_ticket
            AND coalesce(s.valid_from <= t.issued_on, true) AND coalesce(t.issued_on < s.valid_to, true)
    ) AS physicalid
    FROM clean_tickets t
)
WHERE physicalid IS NOT NULL
GROUP BY ALL
