-- Every segment that can receive tickets, once under each of its distinct names.
SELECT *, st_label AS street FROM segment_dimension WHERE physicalid > 0
UNION
SELECT *, full_stree FROM segment_dimension WHERE physicalid > 0
