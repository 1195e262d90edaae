WITH twice AS (
    SELECT NOT coalesce(regexp_full_match(house_number, '-*[0-9][0-9-]*'), false) AS refused,
        (SELECT min(s.physicalid) FROM segment_file_ingest s WHERE $segment_fits_ticket) AS old_id,
        (SELECT min(s.physicalid) FROM strict_versions s WHERE $segment_fits_ticket) AS new_id
    FROM judged_ticket_lines t
    WHERE reason IS NULL
),
changes AS (
    SELECT old_id AS physicalid, 'number' AS kind FROM twice WHERE refused
    UNION ALL
    SELECT unnest([old_id, new_id]), unnest(['map', 'gain'])
    FROM twice
    WHERE NOT refused AND old_id IS DISTINCT FROM new_id
)
SELECT physicalid, count(*) FILTER (kind = 'number') AS lost_by_number,
    count(*) FILTER (kind = 'map') AS lost_by_map, count(*) FILTER (kind = 'gain') AS gained
FROM changes
WHERE physicalid IS NOT NULL
GROUP BY physicalid
