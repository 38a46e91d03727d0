-- Sign-ups and late entries per status.
SELECT status, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE date IS NOT NULL AND signup_date IS NOT NULL AND signup_date > date) AS BIGINT) AS late
FROM event_participants GROUP BY status
