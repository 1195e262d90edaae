-- Every street name of a ticket or segment with its tidy form.
SELECT name, coalesce(array_to_string([
    CASE
        WHEN word = 'street' THEN 'st'
        WHEN word IN ('avenue', 'av') THEN 'ave'
        WHEN word = 'road' THEN 'rd'
        WHEN word IN ('boulevard', 'bl') THEN 'blvd'
        WHEN word IN ('lane', 'la') THEN 'ln'
        WHEN word = 'place' THEN 'pl'
        WHEN word = 'court' THEN 'ct'
        WHEN word = 'drive' THEN 'dr'
        ELSE regexp_replace(word, '\A([0-9]+)(st|nd|rd|th)\z', '\1')
    END
    FOR word IN regexp_extract_all(name, '[^.$white_space]+')
], ' '), '') AS tidy
FROM (SELECT street AS name FROM converted_tickets UNION SELECT street FROM segment_names)
