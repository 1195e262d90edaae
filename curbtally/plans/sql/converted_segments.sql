-- Every segment row with its values converted; a value that cannot be read is null.
SELECT physicalid, $segment_values
FROM street_segments AS raw
