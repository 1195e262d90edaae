-- Every id spreads over the greater ids that it can reach; the least id of a component reaches all of it.
WITH RECURSIVE spread AS (
    SELECT physicalid, physicalid AS origin FROM segment_dimension
    UNION
    SELECT neighbour, origin FROM spread JOIN touching_segments USING (physicalid) WHERE neighbour > origin
)
SELECT physicalid, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM spread
GROUP BY physicalid
