-- Clips every leg to each cell of its bounding box. The leg is inside from the share "enters" to the share "leaves".
WITH by_column AS (
    SELECT *, unnest(generate_series(
        floor(least(from_x, to_x) / cell_ft)::BIGINT, floor(greatest(from_x, to_x) / cell_ft)::BIGINT)) AS cell_x
    FROM (SELECT *, unnest([500, 2000, 8000]) AS cell_ft FROM segment_legs WHERE feet > 0)
),
by_cell AS (
    SELECT *, unnest(generate_series(
        floor(least(from_y, to_y) / cell_ft)::BIGINT, floor(greatest(from_y, to_y) / cell_ft)::BIGINT)) AS cell_y
    FROM by_column
),
clipped AS (
    SELECT *,
        [((cell_x + side) * cell_ft - from_x) / nullif(to_x - from_x, 0) FOR side IN [0, 1]] AS at_x,
        [((cell_y + side) * cell_ft - from_y) / nullif(to_y - from_y, 0) FOR side IN [0, 1]] AS at_y,
        greatest(0, list_min(at_x), list_min(at_y)) AS enters, least(1, list_max(at_x), list_max(at_y)) AS leaves,
        greatest(0, leaves - enters) * feet AS inside_ft
    FROM by_cell
)
SELECT cell_ft, cell_x, cell_y, sum(inside_ft) AS street_ft, sum(COLUMNS('^y20') * inside_ft / length_ft)
FROM clipped
JOIN segment_shapes USING (physicalid)
JOIN segment_trend_report USING (physicalid)
GROUP BY cell_ft, cell_x, cell_y
HAVING street_ft > 0.01
