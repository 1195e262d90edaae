WITH RECURSIVE rising AS (SELECT physicalid FROM segment_trend_report WHERE ols_coef > 0),
spread AS (
    SELECT physicalid, physicalid AS origin FROM rising
    UNION
    SELECT neighbour, origin
    FROM spread
    JOIN touching_segments USING (physicalid)
    WHERE neighbour > origin AND neighbour IN (SELECT physicalid FROM rising)
),
members AS (SELECT physicalid, min(origin) AS corridor_id FROM spread GROUP BY physicalid),
trends AS (
    SELECT corridor_id, sum(tickets)::BIGINT AS corridor_tickets, $slope AS corridor_slope
    FROM (
        SELECT corridor_id, issue_year, count(*) AS tickets
        FROM members
        JOIN ticket_segment_match USING (physicalid)
        GROUP BY ALL
    )
    GROUP BY corridor_id
)
SELECT physicalid, corridor_id, count(*) OVER (PARTITION BY corridor_id) AS corridor_size, corridor_tickets,
    corridor_slope
FROM members
JOIN trends USING (corridor_id)
