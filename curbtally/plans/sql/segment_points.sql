-- The points of each segment's geometry, numbered from 1.
SELECT physicalid, point_no, split_part(point, ' ', 1)::DOUBLE AS x, split_part(point, ' ', 2)::DOUBLE AS y
FROM (
    SELECT physicalid, unnest(points) AS point, generate_subscripts(points, 1) AS point_no
    FROM (
        SELECT physicalid, string_split(min(the_geom)[13:-2], ', ') AS points
        FROM street_segments
        SEMI JOIN segment_dimension USING (physicalid)
        WHERE regexp_full_match(the_geom, 'LINESTRING \(-?\d+(\.\d+)? -?\d+(\.\d+)?(, -?\d+(\.\d+)? -?\d+(\.\d+)?)+\)')
        GROUP BY physicalid
    )
)
