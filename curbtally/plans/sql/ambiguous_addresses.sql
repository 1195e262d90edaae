SELECT t.borocode, t.street, t.house_no, s.physicalid,
    CASE WHEN t.street != s.full_stree THEN 'label' WHEN t.street != s.st_label THEN 'full' ELSE 'both' END
        AS matched_on,
    s.physicalid = min(s.physicalid) OVER address AS chosen,
    t.tickets
FROM (SELECT borocode, street, house_no, count(*) AS tickets FROM ticket_addresses GROUP BY ALL) t
JOIN segment_dimension s ON $segment_fits_ticket
WINDOW address AS (PARTITION BY t.borocode, t.street, t.house_no)
QUALIFY count(*) OVER address > 1
