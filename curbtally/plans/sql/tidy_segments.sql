-- The segments with both their names tidied.
SELECT s.* REPLACE (a.tidy AS st_label, b.tidy AS full_stree)
FROM segment_dimension s
JOIN tidied_names a ON a.name = s.st_label
JOIN tidied_names b ON b.name = s.full_stree
