-- Every clean ticket with its segment, or null.
SELECT t.*, (SELECT min(s.physicalid) FROM segment_dimension s WHERE $segment_fits_ticket) AS physicalid
FROM clean_tickets t
