SELECT summons_number, issue_year, borocode, street, house_no,
    CASE
        WHEN NOT EXISTS (SELECT 1 FROM segment_names s WHERE s.borocode = t.borocode AND s.street = t.street)
            THEN 'unknown_street'
        WHEN house_no IS NULL THEN 'unreadable_number'
        ELSE 'out_of_range'
    END AS reason
FROM located_tickets t
WHERE physicalid IS NULL
