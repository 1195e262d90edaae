WITH versions AS (
    SELECT summons_number, year(loaded_at) AS delivery, issue_year, (
        SELECT min(s.physicalid) FROM segment_dimension s
        WHERE $segment_fits_ticket AND t.issue_year BETWEEN 2015 AND 2019
    ) AS physicalid
    FROM converted_tickets t
    QUALIFY 1 = row_number() OVER (
        PARTITION BY summons_number, delivery
        ORDER BY loaded_at DESC, issue_date NULLS FIRST, violation_county NULLS FIRST, house_number NULLS FIRST,
            street_name NULLS FIRST
    )
),
fates AS (
    SELECT *, lead(delivery) OVER in_time IS NULL AS is_current,
        lead((physicalid, issue_year)) OVER in_time IS DISTINCT FROM (physicalid, issue_year) AS is_left
    FROM versions
    WINDOW in_time AS (PARTITION BY summons_number ORDER BY delivery)
),
counts AS (SELECT physicalid, issue_year, count(*) AS tickets FROM fates WHERE is_current GROUP BY ALL),
withdrawals AS (SELECT physicalid, count(*) AS times FROM fates WHERE is_left AND NOT is_current GROUP BY ALL)
SELECT physicalid, $yearly_counts, $slope AS ols_coef, coalesce(min(times), 0) AS withdrawn
FROM segment_dimension
LEFT JOIN counts USING (physicalid)
LEFT JOIN withdrawals USING (physicalid)
GROUP BY physicalid
