-- Distinct completing volunteers on each of the last 30 days and overall.
WITH q AS (
  SELECT vanid, date FROM event_participants
  WHERE vanid IS NOT NULL AND date IS NOT NULL AND status = 'Completed' AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker' AND date BETWEEN DATE '2026-09-02' AND DATE '2026-10-01'
), days AS (
  SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-09-02', DATE '2026-10-02', INTERVAL 1 DAY) r(d)
)
SELECT day, CAST((SELECT count(DISTINCT vanid) FROM q WHERE q.date = days.day) AS BIGINT) AS volunteers FROM days
UNION ALL
SELECT NULL, CAST(count(DISTINCT vanid) AS BIGINT) FROM q
