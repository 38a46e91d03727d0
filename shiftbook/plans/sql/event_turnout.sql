-- Sign-ups and outcomes per event title and day.
SELECT event, date, CAST(count(*) AS BIGINT) AS signups,
       CAST(count(*) FILTER (WHERE status = 'Completed') AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE status = 'No Show') AS BIGINT) AS no_shows,
       CAST(count(*) FILTER (WHERE status = 'Declined') AS BIGINT) AS declined,
       CAST(count(*) FILTER (WHERE status = 'Cancelled') AS BIGINT) AS cancelled
FROM event_participants GROUP BY event, date
