-- The original segments, undated, and the usable updates.
SELECT *, NULL::DATE AS effective_on, NULL::BIGINT AS update_id, false AS removed FROM segment_dimension
UNION ALL
SELECT *
FROM (
    SELECT physicalid, $segment_values, effective_on, update_id, change_type = 'delete' AS removed
    FROM segment_updates AS raw
)
WHERE removed OR list_count([l_low, l_high, r_low, r_high, borocode]) = 5
