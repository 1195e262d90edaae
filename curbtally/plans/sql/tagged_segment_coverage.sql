SELECT physicalid,
    CASE WHEN s.borocode IS NULL THEN 'unlisted' WHEN t.n IS NULL THEN 'no_tickets' ELSE 'ticketed' END AS status,
    coalesce(t.n, 0) AS tickets
FROM segment_dimension s
FULL JOIN (SELECT physicalid, count(*) AS n FROM placed_tickets GROUP BY ALL) t USING (physicalid)
