SELECT physicalid, count(*) AS copies,
    count(DISTINCT (l_low, l_high, r_low, r_high, st_label, borocode, full_stree)) AS versions,
    count(DISTINCT (l_low, l_high, r_low, r_high)) > 1 AS ranges_differ,
    count(DISTINCT (st_label, full_stree)) > 1 AS names_differ,
    count(DISTINCT borocode) > 1 AS borough_differs
FROM readable_segments
GROUP BY physicalid
HAVING versions > 1
