SELECT physicalid, borocode, tickets, 100 * tickets / length_ft AS per_100_ft,
    per_100_ft / nullif(100 * sum(tickets) OVER borough / sum(length_ft) OVER borough, 0) AS borough_ratio
FROM counted_segments
JOIN segment_shapes USING (physicalid)
WHERE length_ft > 0
WINDOW borough AS (PARTITION BY borocode)
