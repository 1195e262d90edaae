SELECT coalesce(house_number, '') AS house_number, coalesce(t.house_no, -1) AS house_no,
    CASE t.house_no % 2 WHEN 0 THEN 'R' WHEN 1 THEN 'L' END AS side, count(*) AS tickets
FROM converted_tickets t
GROUP BY 1, 2, 3
