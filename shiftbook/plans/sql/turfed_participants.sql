-- Every sign-up with the run's anchors and turf organizer.
SELECT p.vanid, p.date, p.name, p.phone, p.status, p.recruited_by, p.signup_date,
       TIMESTAMP '2026-10-01 09:00:00' AS today, TIMESTAMP '2026-09-17 09:00:00' AS today14,
       TIMESTAMP '2026-09-01 09:00:00' AS today30, r.vanid AS assigned_vanid, r.organizer
FROM event_participants p LEFT JOIN region_assignment r ON p.vanid = r.vanid
