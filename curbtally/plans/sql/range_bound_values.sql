SELECT house_number AS bound, $house_number_as_bound AS bound_no, $house_no AS house_no, uses
FROM (
    SELECT coalesce(written, '') AS house_number, count(*) AS uses
    FROM (SELECT unnest([l_low_hn, l_high_hn, r_low_hn, r_high_hn]) AS written FROM street_segments)
    GROUP BY 1
)
