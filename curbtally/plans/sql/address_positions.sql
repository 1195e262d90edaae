WITH addresses AS (
    SELECT t.borocode, street, house_no, physicalid, count(*) AS tickets, length_ft,
        if(house_no % 2 = 1, l_low, r_low) AS low, if(house_no % 2 = 1, l_high, r_high) AS high
    FROM ticket_segment_match t
    JOIN segment_dimension USING (physicalid)
    JOIN segment_shapes USING (physicalid)
    WHERE house_no > 0
    GROUP BY ALL
)
SELECT borocode, street, house_no, physicalid, tickets,
    from_x + coalesce((walk - feet_before) / nullif(feet, 0), 0) * (to_x - from_x) AS x,
    from_y + coalesce((walk - feet_before) / nullif(feet, 0), 0) * (to_y - from_y) AS y
FROM (SELECT *, if(low = high, 0.5, (house_no - low) / nullif(high - low, 0)) * length_ft AS walk FROM addresses)
JOIN segment_legs USING (physicalid)
WHERE feet_before <= walk
QUALIFY row_number() OVER (PARTITION BY borocode, street, house_no ORDER BY leg_no DESC) = 1
