SELECT physicalid, fault.field AS bad_field, fault.text AS bad_value,
    NOT EXISTS (SELECT 1 FROM segment_dimension s WHERE s.physicalid = r.physicalid) AS segment_lost
FROM (
    SELECT physicalid,
        CASE
            WHEN physicalid IS NULL THEN {'field': 'physicalid', 'text': NULL}
            WHEN l_low IS NULL THEN {'field': 'l_low_hn', 'text': l_low_hn}
            WHEN l_high IS NULL THEN {'field': 'l_high_hn', 'text': l_high_hn}
            WHEN r_low IS NULL THEN {'field': 'r_low_hn', 'text': r_low_hn}
            WHEN r_high IS NULL THEN {'field': 'r_high_hn', 'text': r_high_hn}
            WHEN borocode IS NULL THEN {'field': 'borocode', 'text': borough_text}
        END AS fault
    FROM (
        SELECT physicalid, l_low_hn, l_high_hn, r_low_hn, r_high_hn, raw.borocode AS borough_text, $segment_values
        FROM street_segments AS raw
    )
) r
WHERE fault IS NOT NULL
