SELECT borocode, street, side, (a.last_no + 2)::BIGINT AS first_no, (min(b.first_no) - 2)::BIGINT AS last_no
FROM held_numbers a
JOIN held_numbers b USING (borocode, street, side)
WHERE b.last_no > a.last_no
GROUP BY borocode, street, side, a.last_no
HAVING min(b.first_no) > a.last_no + 2
