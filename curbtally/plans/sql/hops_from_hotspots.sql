WITH RECURSIVE walks AS (
    SELECT physicalid, 0 AS hops, physicalid AS hotspot_id
    FROM counted_segments
    WHERE tickets * (SELECT count(*) FROM counted_segments) > 4 * (SELECT sum(tickets) FROM counted_segments)
    UNION
    SELECT neighbour, hops + 1, hotspot_id FROM walks JOIN touching_segments USING (physicalid) WHERE hops < 10
)
SELECT physicalid, tickets, hops, hotspot_id
FROM counted_segments
LEFT JOIN walks USING (physicalid)
QUALIFY row_number() OVER (PARTITION BY physicalid ORDER BY hops, hotspot_id) = 1
