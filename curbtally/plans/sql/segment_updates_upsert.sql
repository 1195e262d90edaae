SELECT * EXCLUDE (effective_on, removed)
FROM segment_changes
QUALIFY row_number() OVER (PARTITION BY physicalid ORDER BY effective_on DESC NULLS LAST, update_id DESC) = 1
    AND NOT removed
