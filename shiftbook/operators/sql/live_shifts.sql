-- Sign-ups that still stand; the title is ignored.
SELECT vanid, event, date, time, status, role
FROM event_participants
WHERE status <> 'Cancelled' AND status <> 'Declined' AND role <> 'Textbanker'
