WITH restated AS (
    SELECT physicalid, issue_year, count(*) AS tickets
    FROM (
        SELECT issue_year,
            (SELECT min(s.physicalid) FROM segment_updates_upsert s WHERE $segment_fits_ticket) AS physicalid
        FROM clean_tickets t
    )
    WHERE physicalid IS NOT NULL
    GROUP BY ALL
)
SELECT physicalid, issue_year, coalesce(a.tickets, 0) AS tickets_before, coalesce(b.tickets, 0) AS tickets_after,
    physicalid IN (SELECT physicalid FROM segment_changes WHERE update_id IS NOT NULL) AS edited
FROM segment_year_counts a
FULL JOIN restated b USING (physicalid, issue_year)
WHERE a.tickets IS DISTINCT FROM b.tickets
