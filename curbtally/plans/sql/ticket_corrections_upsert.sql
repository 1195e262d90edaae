SELECT summons_number, issue_date, violation_county, house_number, street_name, loaded_at::DATE AS loaded_on,
    count(*) OVER (PARTITION BY summons_number) AS copies
FROM parking_tickets
QUALIFY 1 = row_number() OVER (
    PARTITION BY summons_number
    ORDER BY loaded_at DESC, issue_date NULLS FIRST, violation_county NULLS FIRST, house_number NULLS FIRST,
        street_name NULLS FIRST
)
