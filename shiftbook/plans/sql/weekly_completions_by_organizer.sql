-- Completions and volunteers per turf organizer and week.
WITH q AS (
  SELECT vanid, CAST(date_trunc('week', date) AS DATE) AS week FROM event_participants WHERE vanid IS NOT NULL AND date IS NOT NULL AND status = 'Completed' AND event NOT ILIKE '_Cancelled%' AND event NOT ILIKE '%1:1%' AND role <> 'Textbanker'
), o AS (
  SELECT DISTINCT vanid, organizer FROM region_assignment WHERE organizer IS NOT NULL
)
SELECT o.organizer, q.week, CAST(count(*) AS BIGINT) AS completions, CAST(count(DISTINCT q.vanid) AS BIGINT) AS volunteers
FROM q LEFT JOIN o ON q.vanid = o.vanid GROUP BY o.organizer, q.week
