SELECT regexp_replace(regexp_replace(coalesce(issue_date, ''), '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
    CASE
        WHEN issue_year BETWEEN 2015 AND 2019 THEN 'accepted'
        WHEN issue_year IS NOT NULL THEN 'out_of_years'
        WHEN issue_date LIKE '%/%' THEN 'bad_date'
        ELSE 'no_slash'
    END AS verdict,
    count(*) AS tickets, count(DISTINCT coalesce(issue_date, '')) AS spellings
FROM converted_tickets
GROUP BY ALL
