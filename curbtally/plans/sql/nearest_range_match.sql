WITH outside AS (
    SELECT borocode, street, house_no, house_no % 2 AS parity, count(*) AS tickets
    FROM unmatched_tickets
    WHERE reason = 'out_of_range' AND house_no > 0
    GROUP BY ALL
),
sides AS (
    SELECT borocode, street, physicalid, 1 AS parity, l_low AS low, l_high AS high FROM segment_names
    UNION ALL
    SELECT borocode, street, physicalid, 0, r_low, r_high FROM segment_names
)
SELECT borocode, street, house_no, tickets, physicalid, least(abs(house_no - low), abs(house_no - high)) AS distance
FROM outside
LEFT JOIN (SELECT * FROM sides WHERE low <= high AND high != 0) USING (borocode, street, parity)
QUALIFY row_number() OVER (PARTITION BY borocode, street, house_no ORDER BY distance, physicalid) = 1
