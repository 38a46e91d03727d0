-- Sign-ups credited to a recruiter, outside text banking.
SELECT vanid, date, time, role, recruited_by
FROM event_participants
WHERE recruited_by IS NOT NULL AND role <> 'Textbanker'
