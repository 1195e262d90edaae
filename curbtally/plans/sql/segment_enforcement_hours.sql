WITH calendar AS (
    SELECT isodow(range)::INTEGER AS weekday, count(*) AS all_days
    FROM range(DATE '2015-01-01', DATE '2020-01-01', INTERVAL 1 DAY)
    GROUP BY 1
),
timed AS (
    SELECT physicalid, issued_on, isodow(issued_on)::INTEGER AS weekday,
        CASE WHEN regexp_full_match(violation_time, '(0[1-9]|1[0-2])[0-5][0-9][AP]')
            THEN hour(try_strptime(violation_time || 'M', '%I%M%p')) ELSE -1 END::INTEGER AS hour_of_day
    FROM located_tickets
    WHERE physicalid IS NOT NULL
)
SELECT physicalid, weekday, hour_of_day, count(*) AS tickets, count(DISTINCT issued_on) AS ticket_days,
    ticket_days / min(all_days) AS day_share
FROM timed
JOIN calendar USING (weekday)
GROUP BY physicalid, weekday, hour_of_day
