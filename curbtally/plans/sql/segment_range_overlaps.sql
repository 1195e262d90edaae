SELECT DISTINCT a.physicalid AS physicalid_a, b.physicalid AS physicalid_b, side,
    greatest(a.first_no, b.first_no)::BIGINT AS first_no, least(a.last_no, b.last_no)::BIGINT AS last_no
FROM held_numbers a
JOIN held_numbers b USING (borocode, street, side)
WHERE a.physicalid < b.physicalid AND a.first_no <= b.last_no AND b.first_no <= a.last_no
