-- Two or more different events at one person's day and start time.
SELECT vanid, date, time, CAST(count(*) AS BIGINT) AS bookings, list_sort(list(DISTINCT event)) AS events
FROM event_participants
WHERE vanid IS NOT NULL AND date IS NOT NULL AND time IS NOT NULL AND event IS NOT NULL
  AND status <> 'Cancelled' AND status <> 'Declined'
GROUP BY vanid, date, time HAVING count(DISTINCT event) >= 2
