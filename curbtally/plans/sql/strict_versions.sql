-- The readable segment lines when columns are found by name.
WITH named AS (
    SELECT
        fields[len(names) + 1 - list_position(list_reverse(names), 'PHYSICALID')] AS id_text,
        fields[len(names) + 1 - list_position(list_reverse(names), 'L_LOW_HN')] AS l_low_hn,
        fields[len(names) + 1 - list_position(list_reverse(names), 'L_HIGH_HN')] AS l_high_hn,
        fields[len(names) + 1 - list_position(list_reverse(names), 'R_LOW_HN')] AS r_low_hn,
        fields[len(names) + 1 - list_position(list_reverse(names), 'R_HIGH_HN')] AS r_high_hn,
        fields[len(names) + 1 - list_position(list_reverse(names), 'ST_LABEL')] AS st_label,
        fields[len(names) + 1 - list_position(list_reverse(names), 'BOROCODE')] AS borocode,
        fields[len(names) + 1 - list_position(list_reverse(names), 'FULL_STREE')] AS full_stree
    FROM (
        SELECT *, first_value(fields) OVER (PARTITION BY file_name ORDER BY line_no) AS names FROM split_segment_lines
    )
)
SELECT *
FROM (SELECT $segment_id AS physicalid, $segment_values FROM named AS raw WHERE COLUMNS(*) IS NOT NULL)
WHERE COLUMNS(*) IS NOT NULL
