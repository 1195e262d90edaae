-- Every ticket row with its date, year and address, each null where it cannot be read.
SELECT *, $ticket_values
FROM parking_tickets
