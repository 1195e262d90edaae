-- The straight pieces of each segment, with the length of those before.
SELECT *, sum(feet) OVER (PARTITION BY physicalid ORDER BY leg_no) - feet AS feet_before
FROM (
    SELECT a.physicalid, a.point_no AS leg_no, a.x AS from_x, a.y AS from_y, b.x AS to_x, b.y AS to_y,
        sqrt(pow(b.x - a.x, 2) + pow(b.y - a.y, 2)) AS feet
    FROM segment_points a
    JOIN segment_points b ON b.physicalid = a.physicalid AND b.point_no = a.point_no + 1
)
