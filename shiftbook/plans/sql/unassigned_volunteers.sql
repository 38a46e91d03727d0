-- People who signed up without an assigned organizer.
SELECT vanid, CAST(count(*) AS BIGINT) AS signups, max(date) AS last_date
FROM event_participants p WHERE vanid IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM region_assignment a WHERE a.vanid = p.vanid AND a.organizer IS NOT NULL)
GROUP BY vanid
