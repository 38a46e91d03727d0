-- Eligible completed sign-ups, any date.
SELECT vanid, event, date, time, name, role
FROM event_participants
WHERE status = 'Completed'
  AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker'
