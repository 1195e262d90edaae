SELECT physicalid, side, range_low, range_high,
    range_low > range_high AS inverted,
    (range_low != 0 AND range_low % 2 != parity) OR (range_high != 0 AND range_high % 2 != parity) AS wrong_parity,
    (range_low = 0) != (range_high = 0) AS half_blank
FROM (
    SELECT physicalid, 'L' AS side, 1 AS parity, l_low AS range_low, l_high AS range_high FROM segment_dimension
    UNION ALL
    SELECT physicalid, 'R', 0, r_low, r_high FROM segment_dimension
)
WHERE inverted OR wrong_parity OR half_blank
