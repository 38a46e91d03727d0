-- Sign-up rows repeated identically, with their copies.
SELECT vanid, event, date, time, name, phone, cell_phone, status, role, recruited_by, signup_date,
       CAST(count(*) AS BIGINT) AS copies
FROM event_participants
GROUP BY ALL HAVING count(*) > 1
