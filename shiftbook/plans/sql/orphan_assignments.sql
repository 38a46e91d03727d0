-- Assignment rows of people who never signed up.
SELECT DISTINCT vanid, organizer, region FROM region_assignment a
WHERE NOT EXISTS (SELECT 1 FROM event_participants p WHERE p.vanid = a.vanid)
