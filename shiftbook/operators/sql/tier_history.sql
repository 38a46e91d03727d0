-- Documented tier of each engaged person on every day from 2026-09-02 to 2026-10-01.
WITH people AS (
  SELECT DISTINCT vanid FROM event_participants
  WHERE vanid IS NOT NULL
    AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker'
), days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-09-02', DATE '2026-10-02', INTERVAL 1 DAY) r(d)
), comp AS (
  SELECT vanid, date FROM event_participants
  WHERE vanid IS NOT NULL AND status = 'Completed'
    AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker'
), counted AS (
  SELECT p.vanid, d.day,
         (SELECT count(*) FROM comp c WHERE c.vanid = p.vanid AND c.date BETWEEN d.day - 13 AND d.day) AS c14,
         (SELECT count(*) FROM comp c WHERE c.vanid = p.vanid AND c.date BETWEEN d.day - 29 AND d.day) AS c30
  FROM people p, days d
)
SELECT vanid, day, CAST(c14 AS BIGINT) AS c14, CAST(c30 AS BIGINT) AS c30,
       CASE WHEN c14 >= 2 THEN 'super_active' WHEN c30 >= 2 THEN 'active'
            WHEN c30 = 1 THEN 'almost_active' ELSE 'drop_off' END AS tier
FROM counted
