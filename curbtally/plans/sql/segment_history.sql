SELECT physicalid,
    (row_number() OVER (PARTITION BY physicalid ORDER BY effective_on NULLS FIRST))::INTEGER AS version_no,
    effective_on AS valid_from, valid_to, l_low, l_high, r_low, r_high, st_label, borocode, full_stree
FROM (
    SELECT *, lead(effective_on) OVER (PARTITION BY physicalid ORDER BY effective_on NULLS FIRST) AS valid_to
    FROM (
        SELECT * FROM segment_changes
        QUALIFY row_number() OVER (PARTITION BY physicalid, effective_on ORDER BY update_id DESC) = 1
    )
)
WHERE NOT removed
