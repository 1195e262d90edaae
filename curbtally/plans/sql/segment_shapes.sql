SELECT physicalid, arg_min(from_x, leg_no) AS start_x, arg_min(from_y, leg_no) AS start_y,
    arg_max(to_x, leg_no) AS end_x, arg_max(to_y, leg_no) AS end_y,
    (count(*) + 1)::INTEGER AS point_count, sum(feet ORDER BY leg_no) AS length_ft
FROM segment_legs
GROUP BY physicalid
