-- Every declined sign-up plus the eligible no-shows.
SELECT vanid, event, date, name, status, role
FROM event_participants
WHERE status = 'Declined'
   OR (status = 'No Show'
       AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker')
