-- Sign-ups that count toward engagement.
SELECT *
FROM event_participants
WHERE event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker'
