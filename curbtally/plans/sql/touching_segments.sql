-- The ordered pairs of different segments that share an end point.
WITH ends AS (
    SELECT physicalid, start_x AS x, start_y AS y FROM segment_shapes
    UNION
    SELECT physicalid, end_x, end_y FROM segment_shapes
)
SELECT DISTINCT a.physicalid, b.physicalid AS neighbour
FROM ends a
JOIN ends b USING (x, y)
WHERE a.physicalid != b.physicalid
