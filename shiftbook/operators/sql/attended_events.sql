-- Completed sign-ups whose title lacks 'Cancelled' (case-sensitive).
SELECT vanid, event, date, time
FROM event_participants
WHERE status = 'Completed' AND event NOT LIKE '%Cancelled%'
