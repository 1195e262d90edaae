WITH reread AS (
    SELECT physicalid, $segment_values
    FROM (
        SELECT physicalid, st_label, borocode, full_stree,
            regexp_replace(COLUMNS('.*_hn'), '\A([0-9]+)-([0-9]{2})\z', '\1\2') AS "\0"
        FROM street_segments
    ) AS raw
),
new_segments AS (SELECT * FROM reread WHERE COLUMNS(*) IS NOT NULL QUALIFY $least_of_its_id)
SELECT old_physicalid, new_physicalid, count(*) AS tickets
FROM (
    SELECT coalesce(t.physicalid, -1) AS old_physicalid,
        coalesce((SELECT min(s.physicalid) FROM new_segments s WHERE $segment_fits_ticket), -1) AS new_physicalid
    FROM located_tickets t
)
WHERE old_physicalid != new_physicalid
GROUP BY ALL
